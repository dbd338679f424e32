"""Frequency tables ``(value, count)`` that stand for rasters: correction and expansion.

A histogram record can stand for millions of cells. ``expand_counts`` never builds one array
per record: it first explodes *chunk starts* (``CHUNK`` cells apart), spreads the chunks over a
fixed number of partitions, and only then explodes the cells of each chunk. No task holds more
than its share of chunks, however skewed the histogram is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystage.session import shuffle_partitions

CELL_M2 = 900
M2_PER_KM2 = 1_000_000
CHUNK = 100_000


def cell_excess(total_cells: Column, area_km2: Column) -> Column:
    """Area of the cells beyond the county's land area, in whole km² (truncated)."""
    return ((total_cells * CELL_M2 - F.pmod(total_cells * CELL_M2, F.lit(M2_PER_KM2))) / M2_PER_KM2).cast("bigint") \
        - area_km2


def km2_to_cells(excess_km2: Column) -> Column:
    """Whole 900 m² cells in an area given in km² (truncated)."""
    m2 = excess_km2 * M2_PER_KM2
    return ((m2 - F.pmod(m2, F.lit(CELL_M2))) / CELL_M2).cast("bigint")


def expand_counts(df: DataFrame, count_col: str, keep: Sequence[str], ordinal: str = "ordinal",
                  chunk: int = CHUNK, partitions: int | None = None) -> DataFrame:
    """Repeat each row ``count`` times with ``ordinal`` = 1 .. count; a count of 0 gives no rows.

    A negative count raises. ``keep`` are the columns carried to every cell; together with
    ``ordinal`` and a record key among them they address each cell.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cnt = F.col(count_col)
    checked = F.when(cnt < 0, F.raise_error(F.lit("negative count in histogram")).cast("bigint")).otherwise(cnt)
    rows = df.select(*keep, checked.alias("_n")).where(F.col("_n") > 0)
    last_chunk = ((F.col("_n") - 1 - F.pmod(F.col("_n") - 1, F.lit(chunk))) / chunk).cast("bigint")
    chunks = rows.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    chunks = chunks.repartition(n, *keep, "_c")
    first = F.col("_c") * chunk + 1
    last = F.least((F.col("_c") + 1) * chunk, F.col("_n"))
    return chunks.select(*keep, F.explode(F.sequence(first, last)).alias(ordinal))


def weighted_rank_pick(df: DataFrame, group: Sequence[str], value: str, weight: str,
                       fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact weighted quantiles of a histogram, without expanding it.

    ``fractions`` maps an output name to ``(num, den)``; each output is the smallest value whose
    cumulative weight reaches ``num / den`` of the group's total weight. The window runs over
    one group's distinct values only.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group)
    cum = (df.where(F.col(weight) > 0)
           .withColumn("_cum", F.sum(weight).over(w))
           .withColumn("_tot", F.sum(weight).over(total)))
    aggs = [F.min(F.when(F.col("_cum") * den >= F.col("_tot") * num, F.col(value))).alias(name)
            for name, (num, den) in fractions.items()]
    return cum.groupBy(*group).agg(*aggs)
