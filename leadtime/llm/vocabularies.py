"""Wrappers for public tokenizer vocabularies that encode each distinct word once, not once per occurrence."""

from __future__ import annotations

import base64
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from leadtime.llm.arrays import lengths_to_bounds, split_by_size, concat_ranges
from leadtime.llm.batches import to_binary_array, map_texts
from leadtime.llm.documents import select_texts
from leadtime.llm.words import RANKS_PATTERN, Words, pretokenize_words
from leadtime.llm.workers import get_or_load_resource

MEMO_BYTES = 56 << 20
SLICE_BYTES = 6 << 20

_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's 2024,  they'll say:\n\n\tÉté ΟΔΟΣ é ́x.\r\n  中文　 a  b!\nso-and-so (x_y) end  "


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` (default ``$TOKENIZER_DIR``), which must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(ABC):
    """Encodes words and caches their token ids. The cache is cleared once it exceeds ``MEMO_BYTES``."""

    size: int

    def __init__(self) -> None:
        self._forget()

    @abstractmethod
    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with the underlying tokenizer, bypassing the cache."""

    @abstractmethod
    def _is_fallback(self, token: int) -> bool: ...

    @cached_property
    def fallbacks(self) -> np.ndarray:
        """Boolean mask of the token ids that are byte fallbacks for out-of-vocabulary characters."""
        return np.fromiter(map(self._is_fallback, range(self.size)), bool, self.size)

    def encode_words(
        self, words: Words, cache_fraction: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently, and return the flattened token ids and each text's bounds.

        Vocabularies used together should each take a ``cache_fraction`` of the ``MEMO_BYTES`` budget.
        """
        if (
            self._known.nbytes + self._ids.nbytes + self._bounds.nbytes
            > MEMO_BYTES * cache_fraction
        ):
            self._forget()
        cache_indices = self._entries(words.distinct)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        return self._ids[
            concat_ranges(starts[words.codes], lengths[words.codes])
        ], lengths_to_bounds(words.totals(lengths))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids that the tokenizer produces for whole texts, and each text's bounds."""
        if self._merges_within_words:
            return self.encode_words(pretokenize_words(texts))
        ids, lengths = self._encode_flat(texts)
        return ids, lengths_to_bounds(lengths)

    @cached_property
    def _merges_within_words(self) -> bool:
        return (
            self.encode_words(pretokenize_words(pa.array([_PROBE_TEXT])))[0].tolist()
            == self.encode_each([_PROBE_TEXT])[0]
        )

    def _entries(self, distinct: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        word_indices = (
            pc.index_in(self._known, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if not len(misses):
            return cache_indices
        is_plain = pc.match_substring_regex(distinct.take(misses), r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        misses = np.append(misses[is_plain], misses[~is_plain])
        n_plain = np.count_nonzero(is_plain)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_words = distinct.take(misses)
        ids, lengths = zip(
            self._encode_plain(new_words[:n_plain]),
            self._encode_flat(new_words[n_plain:]),
        )
        self._known = pa.chunked_array([*self._known.chunks, new_words])
        self._bounds = np.append(
            self._bounds,
            len(self._ids) + np.cumsum(np.concatenate(lengths), dtype=np.int32),
        )
        self._ids = np.concatenate([self._ids, *ids])
        return cache_indices

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for words made of a space followed by letters."""
        return self._encode_flat(words)

    def _encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start, end in split_by_size(pc.binary_length(texts).to_numpy(), 1 << 14):
            encoded = self.encode_each(
                texts[start:end].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _forget(self) -> None:
        self._known = pa.chunked_array([], pa.string())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int32)


class _JsonVocabulary(Vocabulary):
    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Treat special-token strings as plain text so documents cannot inject them into the training data.
        self._tokenizer.encode_special_tokens = True
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.size = self._tokenizer.get_vocab_size()

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Call overhead is as high as encoding a word, so concatenate the words and split their tokens by offset.
        strings = words.to_numpy(zero_copy_only=False)
        bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy())
        ids, offsets, counts = [], [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            text = "".join(strings[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            offsets += map(itemgetter(0), encoding.offsets)
            counts.append(len(encoding))
        starts = np.repeat(bounds[:-1:_WORDS_PER_CALL], counts) + np.array(
            offsets, np.int64
        )
        return np.array(ids, np.uint32), np.diff(np.searchsorted(starts, bounds))

    def _is_fallback(self, token: int) -> bool:
        return "\N{REPLACEMENT CHARACTER}" in self._tokenizer.decode([token])


class _SentencePieceVocabulary(Vocabulary):
    def __init__(self, path: str) -> None:
        super().__init__()
        self._processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._processor.get_piece_size()

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def _is_fallback(self, token: int) -> bool:
        return self._processor.is_byte(token) or self._processor.is_unknown(token)


class _TiktokenVocabulary(Vocabulary):
    def __init__(self, path: str) -> None:
        super().__init__()
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            path, pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.size = self._encoding.n_vocab

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))

    def _is_fallback(self, token: int) -> bool:
        return "\N{REPLACEMENT CHARACTER}" in self._encoding.decode([token])


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers``, ``sentencepiece`` or ``tiktoken`` vocabulary file, cached per worker while in use."""
    loaders = {
        ".json": _JsonVocabulary,
        ".model": _SentencePieceVocabulary,
        ".tiktoken": _TiktokenVocabulary,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(
            f"{path} is no vocabulary file: its name must end in one of {', '.join(loaders)}."
        )
    return get_or_load_resource(path, loaders[Path(path).suffix])


def tokenize(
    docs: DataFrame, vocabulary: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize each row into ``(doc_id, ids)``, and also return the smallest unsigned dtype, used to pack ``ids``.

    ``end_id`` is appended to each document, so a null or empty text yields only that id.
    """
    token_dtype = np.dtype(
        "<u2" if max(load_vocabulary(vocabulary).size - 1, end_id) < 1 << 16 else "<u4"
    )

    def encode_texts(batch: pa.RecordBatch) -> dict:
        ids, bounds = load_vocabulary(vocabulary).encode_texts(batch["text"])
        terminated_ids = np.insert(ids.astype(token_dtype), bounds[1:], end_id)
        return {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(terminated_ids, bounds + np.arange(len(bounds))),
        }

    return (
        map_texts(
            select_texts(docs), encode_texts, "doc_id long, ids binary", SLICE_BYTES
        ),
        token_dtype,
    )
