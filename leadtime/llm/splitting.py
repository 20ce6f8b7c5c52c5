"""Pre-tokenize text with a tokenizer's split pattern, using the same Unicode character classes as tiktoken.

Each Unicode version adds letters and digits, and the ``regex`` module supports them long before tiktoken does.
Until then they must be split like unassigned characters, or token ids would differ between training and serving.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import regex
import tiktoken

_UNASSIGNED_CODE_POINT = 0xFFFF
_ALPHANUMERIC = r"[\p{L}\p{N}]"


def find_matches(pattern: str, texts: Iterable[str]) -> list[list[str]]:
    """For each text, the leftmost matches that do not overlap, of a pattern without capturing groups."""
    compiled = regex.compile(pattern)
    placeholders = _build_placeholder_map()

    def split(text: str) -> list[str]:
        if text.isascii() or (masked := text.translate(placeholders)) == text:
            return compiled.findall(text)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return list(map(split, texts))


@cache
def _build_placeholder_map() -> dict[int, int]:
    """Map the letters and digits that tiktoken does not recognize to an unassigned code point."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    alphanumerics = "".join(regex.findall(f"{_ALPHANUMERIC}+", characters))
    # With no BPE merges, tiktoken returns exactly the bytes that the pattern matches.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=f"[^{_ALPHANUMERIC}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return dict.fromkeys(
        map(ord, bytes(probe.encode_ordinary(alphanumerics)).decode()),
        _UNASSIGNED_CODE_POINT,
    )
