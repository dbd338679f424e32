"""Seeded, partition-independent pseudo-random numbers.

``seeded_hash(seed, key)`` is the first 15 hex digits of ``md5(seed + ":" + key)`` read as a
non-negative 60-bit integer. The same value is easy to compute in other SQL engines, so random
draws and shuffles can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, key: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_pick(seed: int | str, key: Column, modulus: Column) -> Column:
    """A seeded draw in ``0 .. modulus - 1``; raises when ``modulus`` is zero (an empty pool)."""
    return (F.when(modulus <= 0, F.raise_error(F.lit("cannot draw from an empty pool")).cast("bigint"))
            .otherwise(F.pmod(seeded_hash(seed, key), modulus)))
