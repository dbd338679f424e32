"""Per-group profiles: row counts and non-NULL counts, and the eligibility rule built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nonnull_profile(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str],
                    rows_name: str = "rows") -> DataFrame:
    """``groupBy(keys)`` with ``count(*)`` and ``count(column)`` for each ``{out: column}``."""
    aggs = [F.count(F.lit(1)).alias(rows_name)]
    aggs += [F.count(F.col(src)).alias(out) for out, src in columns.items()]
    return df.groupBy(*keys).agg(*aggs)


def any_value(count_columns: Sequence[str]) -> Column:
    """True when at least one of the counted columns holds a value."""
    total = F.lit(0)
    for c in count_columns:
        total = total + F.col(c)
    return total >= 1


def all_values(count_columns: Sequence[str]) -> Column:
    """True when every counted column holds at least one value."""
    cond = F.lit(True)
    for c in count_columns:
        cond = cond & (F.col(c) >= 1)
    return cond


def empty_columns(profile: DataFrame, keys: Sequence[str], count_columns: Mapping[str, str],
                  label: str = "column") -> DataFrame:
    """Unpivot a profile to one row per ``(keys, column)`` whose count is zero.

    ``count_columns`` maps a count column of the profile to the data column it counts.
    """
    pairs = [F.struct(F.lit(name).alias(label), F.col(cnt).alias("_n"))
             for cnt, name in count_columns.items()]
    return (profile.select(*keys, F.explode(F.array(*pairs)).alias("_p"))
            .where(F.col("_p._n") == 0)
            .select(*keys, F.col(f"_p.{label}").alias(label)))


def column_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """``(position, rows, missing, distinct_values)`` of every column, all exact, from one pass over ``df``.

    Each row becomes one cell per column. Cells are first counted by column and value, on the mappers
    already, and the counts are then added up, so a frequent value never meets in one task row by row.
    With ``weight``, a column that isn't described itself, a row stands for that many.
    """
    def text(name: str, kind: str) -> Column:
        c = F.col(name) + F.lit(0.0) if kind in ("double", "float") else F.col(name)  # -0.0 is 0.0
        return c.cast("string")

    cells = F.array(*[text(c, kind) for c, kind in df.dtypes if c != weight])
    n = F.lit(1) if weight is None else F.col(weight)
    counted = (df.select(n.cast("bigint").alias("n"), F.posexplode(cells).alias("position", "value")).where("n > 0")
               .groupBy("position", "value").agg(F.sum("n").alias("n")))
    return counted.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"))
