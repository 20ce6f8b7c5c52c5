"""Split a batch of texts into dictionary-encoded words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadtime.llm.arrays import segment_sums
from leadtime.llm.batches import to_binary_array, flatten_bytes

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Pre-tokenization regex that tiktoken rank-file vocabularies apply before BPE merges.
RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()
_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    lookup = np.zeros(256, bool)
    lookup[list(byte_set)] = True
    return np.frombuffer(bytearray(data).translate(lookup.tobytes()), bool)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``distinct[codes[bounds[i]:bounds[i + 1]]]`` are the words of text ``i``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts on the given ASCII separators, dropping the separators and empty words."""
        data, bounds = flatten_bytes(pc.utf8_lower(texts) if lower else texts)
        is_word_byte = ~is_in_byte_set(data, separators)
        return cls.cut(
            data, bounds, np.diff(is_word_byte, prepend=False), keep=is_word_byte
        )

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        split_mask: np.ndarray,
        keep: np.ndarray | None = None,
    ) -> Words:
        """Split texts before each byte set in ``split_mask``, keeping segments whose first byte is set in ``keep``."""
        is_boundary = np.append(split_mask, True)
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, offsets).view(pa.string())
        starts = offsets[:-1]
        if keep is not None:
            keep_indices = np.flatnonzero(keep[starts])
            segments = segments.take(keep_indices)
            starts = starts[keep_indices]
        encoded = segments.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per distinct word) over the words of each text."""
        return segment_sums(values[self.codes], self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def pretokenize_words(texts: pa.Array) -> Words:
    """Split texts losslessly where whitespace begins and where punctuation follows a letter."""
    data, bounds = flatten_bytes(texts)
    split_mask = is_in_byte_set(data, WHITESPACE)
    split_mask[1:] &= data[:-1] > ord(" ")
    split_mask[2:] &= ~is_in_byte_set(data[:-2], _WIDE_SPACE_BYTES)
    split_mask[1:] |= is_in_byte_set(data[:-1], _LETTERS) & is_in_byte_set(
        data[1:], _PUNCTUATION
    )
    return Words.cut(data, bounds, split_mask)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each n-gram of consecutive word hashes, indexed by its start position."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        ngram_hashes += word_hashes[offset : offset + count]
        ngram_hashes *= _GRAM_MULTIPLIER
    return ngram_hashes
