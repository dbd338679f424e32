"""Enrichment joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_enrich(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                null_safe: bool = False) -> DataFrame:
    """Left equi-join that keeps every left row and drops the right key.

    With ``null_safe`` a NULL key matches a NULL key; by default it matches nothing. The join
    strategy is left to the planner: adaptive execution turns it into a broadcast join when the
    right side is measured to be small, and keeps a shuffled join otherwise.
    """
    rk = "__right_key"
    r = right.withColumnRenamed(right_key, rk)
    cond = left[left_key].eqNullSafe(r[rk]) if null_safe else left[left_key] == r[rk]
    return left.join(r, cond, "left").drop(rk)
