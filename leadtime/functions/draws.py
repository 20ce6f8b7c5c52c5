"""Deterministic pseudorandom numbers derived from row keys, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 1234

_MANTISSA_BITS = 53


def uniform_draw(key: Column | str, seed: int, salt: str) -> Column:
    """Hash the row key to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across task retries and input reordering. Different seeds
    or salts give independent draws, so one seed can be reused for successive sampling steps.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
