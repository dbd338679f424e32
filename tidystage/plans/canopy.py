"""Tree-canopy cells: correct each county's tree-cover histogram and expand it to raster cells.

The attribute table of a county raster is a histogram ``(Value, Count)`` of percent tree cover
over 900 m² cells. Its zero bucket also counts the padding cells outside the county, so the
job first removes the excess: the cells' total area beyond the county's land area. The default
correction (unit ``km2``) subtracts that excess *in km²* from the count of cells, as the
published extracts were made; unit ``cells`` converts it to whole cells first. The corrected histogram is then expanded to one
row per cell and put in a seeded random order, so that a plain uniform sample of rows is a
uniform sample of land.

Histograms are small (at most 101 records per county), so the correction is cheap. The
expansion is the large step and is spread over partitions in fixed-size chunks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.operators.histogram import cell_excess, expand_counts, km2_to_cells, weighted_rank_pick
from tidystage.operators.permutation import shuffled_counts
from tidystage.operators.quality import guard, problems, require_empty
from tidystage.sources.tables import read_table

SHEET_ROWS = 1_000_001
#: Corrected records (a few MB) that may be sent to every task; 10,000 counties have about as many.
LOOKUP_RECORDS = 1_000_000
DEFAULT_SEED = 42
DEFAULT_SAMPLE = 1000


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def county_of_path(path: Column | str) -> Column:
    """County of a canopy file: its file name without the ``_canopy.dbf`` suffix."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(file_name(p), r"_canopy\.dbf$", "")


def source_label(path: Column | str) -> Column:
    """County named by a file: last path component, extension removed, then ``_canopy`` removed."""
    p = F.col(path) if isinstance(path, str) else path
    return F.replace(F.regexp_replace(file_name(p), r"\.[^.]*$", ""), F.lit("_canopy"), F.lit(""))


def label_sources(hist: DataFrame) -> DataFrame:
    return (hist.groupBy("path").agg(F.count(F.lit(1)).alias("records"))
            .select("path", source_label("path").alias("county"), "records"))


def label_source(spark: SparkSession, root: str) -> DataFrame:
    return label_sources(read_table(spark, root, "canopy_histogram"))


def standardize_histogram(hist: DataFrame) -> DataFrame:
    """``(county, row_no, value, count)`` with lower-case names and integer types."""
    return hist.select(county_of_path("path").alias("county"), F.col("row_no").cast("int"),
                       F.col("Value").cast("bigint").alias("value"), F.col("Count").cast("bigint").alias("count"))


def county_figures(hist: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """Per county: total cells, smallest count, Value-0 records and count, area and excess."""
    per = hist.groupBy("county").agg(
        F.sum("count").alias("total_cells"), F.min("count").alias("min_count"),
        F.count_if(F.col("value") == 0).alias("zero_records"),
        F.sum(F.when(F.col("value") == 0, F.col("count"))).alias("zero_count"))
    a = areas.select("county", F.col("area_km2").cast("bigint"))
    joined = per.join(a, "county", how)
    return joined.withColumn("excess_km2", cell_excess(F.col("total_cells"), F.col("area_km2")))


def deflate_zeros(hist: DataFrame, areas: DataFrame, unit: str = "km2") -> tuple[DataFrame, DataFrame]:
    """``(records, violations)`` of the zero-bucket correction.

    ``records`` are the histogram records with the Value-0 count reduced by the county's
    excess (``km2``) or by the excess converted to cells (``cells``). ``violations`` lists each
    county that has no area, a non-positive excess, no Value-0 record, a negative count, or a
    corrected zero count that is not positive.
    """
    if unit not in ("km2", "cells"):
        raise ValueError(f"unit must be 'km2' or 'cells', not {unit!r}")
    figs = county_figures(hist, areas, "left")
    cut = F.col("excess_km2") if unit == "km2" else km2_to_cells(F.col("excess_km2"))
    figs = figs.withColumn("_cut", cut)
    reason = (F.when(F.col("area_km2").isNull(), "no area for county")
              .when(F.col("min_count") < 0, "negative count")
              .when(F.col("excess_km2") <= 0, "excess area is not positive")
              .when(F.col("zero_records") == 0, "no Value-0 record")
              .when(F.col("zero_count") - F.col("_cut") <= 0, "deflated zero count is not positive"))
    violations = figs.select("county", reason.alias("reason")).where(F.col("reason").isNotNull())
    name = "excess" if unit == "km2" else "excess_cells"
    records = (hist.join(figs.select("county", "_cut"), "county")
               .select("county", "row_no", "value",
                       F.when(F.col("value") == 0, F.col("count") - F.col("_cut")).otherwise(F.col("count"))
                       .alias("count"),
                       F.col("_cut").alias(name)))
    return records, violations


def read_canopy(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (standardize_histogram(read_table(spark, root, "canopy_histogram")),
            read_table(spark, root, "county_area"))


def correction_problems(violations: DataFrame) -> DataFrame:
    return problems(violations, F.concat(F.lit("canopy correction failed for "), F.col("county"),
                                         F.lit(": "), F.col("reason")))


def corrected(spark: SparkSession, root: str, unit: str = "km2") -> tuple[DataFrame, DataFrame]:
    """``(records, problems)`` of the corrected histograms under ``root``."""
    records, violations = deflate_zeros(*read_canopy(spark, root), unit)
    return records, correction_problems(violations)


def guarded_histogram(hist: DataFrame, areas: DataFrame, unit: str = "km2") -> DataFrame:
    """The corrected records, failing when any county fails the correction (a final output)."""
    records, violations = deflate_zeros(hist, areas, unit)
    return guard(records, correction_problems(violations))


def deflated_histogram(spark: SparkSession, root: str) -> DataFrame:
    return guarded_histogram(*read_canopy(spark, root), unit="km2")


def deflated_histogram_cells(spark: SparkSession, root: str) -> DataFrame:
    return guarded_histogram(*read_canopy(spark, root), unit="cells")


def check_deflation(hist: DataFrame, areas: DataFrame) -> DataFrame:
    """The correction's figures for every county of either table, and whether it passes."""
    figs = county_figures(hist, areas, "full_outer")
    zero = F.when(F.col("zero_records") > 0, F.col("zero_count"))
    deflated = zero - F.col("excess_km2")
    ok = (F.col("total_cells").isNotNull() & F.col("area_km2").isNotNull() & zero.isNotNull()
          & (F.col("excess_km2") > 0) & (deflated > 0) & (F.col("min_count") >= 0))
    return figs.select("county", "total_cells", "area_km2", "excess_km2", zero.alias("zero_count"),
                       deflated.alias("deflated_zero"), F.coalesce(ok, F.lit(False)).alias("ok"))


def deflation_check(spark: SparkSession, root: str) -> DataFrame:
    return check_deflation(*read_canopy(spark, root))


# ---------------------------------------------------------------- cells

def cells_of(records: DataFrame) -> DataFrame:
    """One row per cell: ``(county, row_no, ordinal, value)``."""
    return expand_counts(records, "count", ["county", "row_no", "value"]).select(
        "county", "row_no", "ordinal", "value")


def expanded_cells(spark: SparkSession, root: str) -> DataFrame:
    records, bad = corrected(spark, root)
    return guard(cells_of(records), bad)


def cell_hash(seed: int | str) -> Column:
    """Seeded 64-bit hash of a cell's address, computed natively (xxHash64) for every cell."""
    return F.xxhash64(F.lit(str(seed)), F.col("county"), F.col("row_no"), F.col("ordinal"))


def shuffled_cells(cells: DataFrame, seed: int | str) -> DataFrame:
    """Cells in a seeded random order: a distributed sort on the cell hash, ties by address."""
    keyed = cells.withColumn("_h", cell_hash(seed))
    return keyed.orderBy("_h", "county", "row_no", "ordinal").select("value", "county")


def cells_in_order(records: DataFrame, seed: int | str, first: int | None = None) -> DataFrame:
    """All cells, or the ``first`` ones, in a seeded random order: ``value``, ``county`` and ``_position``.

    Tasks look cells up in the corrected histogram. Beyond ``LOOKUP_RECORDS`` records, which no
    country's counties reach, the cells are sorted by a hash instead.
    """
    if records.count() <= LOOKUP_RECORDS:
        return shuffled_counts(records, "count", ["value", "county"], seed, first)
    cells = cells_of(records).withColumn("_position", cell_hash(seed)) if first is None else head_keys(records, seed, first)
    return cells.withColumnRenamed("_h", "_position").orderBy("_position", "county", "row_no", "ordinal").select(
        "value", "county", "_position")


def canopy_cells(spark: SparkSession, root: str, seed: int | str = DEFAULT_SEED, unit: str = "km2") -> DataFrame:
    records, bad = corrected(spark, root, unit)
    return guard(cells_in_order(records, seed).select("value", "county"), bad)


def head_of_shuffle(records: DataFrame, seed: int | str, cap: int = SHEET_ROWS) -> DataFrame:
    """The first ``cap`` cells of the seeded permutation, without sorting every cell into one task.

    Cell hashes are uniform over the 64-bit range, and the number of cells is known exactly from
    the histogram, so a hash threshold can be set that keeps about ``cap`` plus ten standard
    deviations of cells. A scalar check counts the cells under the threshold and drops the
    threshold if they are too few, so the result is always exactly the head of the full order.
    """
    return head_keys(records, seed, cap).select("value", "county")


def head_keys(records: DataFrame, seed: int | str, cap: int = SHEET_ROWS) -> DataFrame:
    """:func:`head_of_shuffle` with the sort keys ``_h``, ``county``, ``row_no``, ``ordinal`` kept."""
    cells = cells_of(records).withColumn("_h", cell_hash(seed))
    total = records.agg(F.sum(F.when(F.col("count") > 0, F.col("count")).otherwise(0))).scalar()
    wanted = float(cap) + 10.0 * cap ** 0.5 + 1000.0
    share = F.least(F.lit(1.0), F.lit(wanted) / F.greatest(total.cast("double"), F.lit(1.0)))
    top = F.lit((1 << 63) - 1).cast("bigint")
    threshold = F.when(share >= 1.0, top).otherwise(
        (F.lit(-9.223372036854775e18) + share * F.lit(1.8446744073709552e19)).cast("bigint"))
    kept = cells.where(F.col("_h") <= threshold).agg(F.count(F.lit(1))).scalar()
    cut = F.when(kept >= F.least(total, F.lit(cap).cast("bigint")), threshold).otherwise(top)
    return cells.where(F.col("_h") <= cut).orderBy("_h", "county", "row_no", "ordinal").limit(cap)


def canopy_sheet_rows(spark: SparkSession, root: str, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """The first 1,000,001 rows of the shuffled cells, the capped extract for one workbook."""
    records, bad = corrected(spark, root)
    return guard(cells_in_order(records, seed, SHEET_ROWS).select("value", "county"), bad)


def write_canopy(spark: SparkSession, root: str, out_dir: str, seed: int | str = DEFAULT_SEED,
                 unit: str = "km2", single_file: bool = True) -> dict:
    """Gate, then write every shuffled cell as headed CSV and the capped extract as a workbook.

    One task writes all cells to ``canopy.csv``. Without ``single_file``, every task writes its own stretch
    of the order as a headed part of ``out_dir/canopy``; read in file-name order, the parts hold the same
    rows. The workbook holds positions 0 to 1,000,000.
    """
    from tidystage.sinks.csv import csv_sink
    from tidystage.sinks.xlsx import write_workbook_table
    records, violations = deflate_zeros(*read_canopy(spark, root), unit)
    require_empty(violations, "canopy correction failed")
    csv_out = csv_sink(cells_in_order(records, seed).select("value", "county"), f"{out_dir}/canopy", single_file=single_file,
                       file_name="canopy.csv")
    manifest = write_workbook_table(cells_in_order(records, seed, SHEET_ROWS), f"{out_dir}/canopy.xlsx", order_by=("_position",))
    return {"csv": csv_out, "xlsx": manifest}


# ---------------------------------------------------------------- distribution summaries

def county_stats(records: DataFrame) -> DataFrame:
    """Exact weighted summaries of each corrected histogram."""
    base = records.groupBy("county").agg(
        F.sum("count").alias("cells"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean_value"),
        (F.sum(F.when(F.col("value") == 0, F.col("count")).otherwise(0)) / F.sum("count")).alias("zero_share"),
        F.max(F.when(F.col("count") > 0, F.col("value"))).alias("max_value"))
    median = weighted_rank_pick(records, ["county"], "value", "count", {"median_value": (1, 2)})
    return base.join(median, "county").select("county", "cells", "mean_value", "zero_share",
                                              "median_value", "max_value")


def canopy_county_stats(spark: SparkSession, root: str) -> DataFrame:
    records, bad = corrected(spark, root)
    return guard(county_stats(records), bad)


def county_quantiles(records: DataFrame) -> DataFrame:
    cells = records.groupBy("county").agg(F.sum("count").alias("cells"))
    q = weighted_rank_pick(records, ["county"], "value", "count",
                           {"p10": (1, 10), "p50": (1, 2), "p90": (9, 10)})
    return cells.join(q, "county").select("county", "cells", "p10", "p50", "p90")


def canopy_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of cell tree cover per county, computed exactly from the histogram."""
    records, bad = corrected(spark, root)
    return guard(county_quantiles(records), bad)


# ---------------------------------------------------------------- sampling straight from the histogram

def _group_seed(seed: int | str, group: str) -> int:
    return int(hashlib.md5(f"{seed}:{group}".encode()).hexdigest()[:15], 16)


def sample_cells(records: DataFrame, k: int, seed: int | str) -> DataFrame:
    """Per county, ``min(k, cells)`` cells drawn uniformly without replacement.

    Each county's histogram (at most one record per value) is one group. Inside it, ``k``
    distinct cell positions are drawn with a generator seeded by ``(seed, county)`` and mapped
    to values through the cumulative counts, so cells are never materialised.
    """
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        county = str(pdf["county"].iloc[0])
        pdf = pdf.sort_values("row_no")
        counts = pdf["count"].to_numpy(dtype=np.int64)
        counts = np.where(counts > 0, counts, 0)
        cum = np.cumsum(counts)
        total = int(cum[-1]) if len(cum) else 0
        m = min(k, total)
        rng = np.random.default_rng(_group_seed(seed, county))
        pos = rng.choice(total, size=m, replace=False) if m else np.empty(0, dtype=np.int64)
        idx = np.searchsorted(cum, pos, side="right")
        return pd.DataFrame({"county": county, "draw_no": np.arange(1, m + 1, dtype=np.int32),
                             "value": pdf["value"].to_numpy(dtype=np.int64)[idx]})

    return (records.select("county", "row_no", "value", "count")
            .groupBy("county").applyInPandas(draw, "county string, draw_no int, value bigint"))


def canopy_cell_sample(spark: SparkSession, root: str, k: int = DEFAULT_SAMPLE,
                       seed: int | str = DEFAULT_SEED) -> DataFrame:
    records, bad = corrected(spark, root)
    return guard(sample_cells(records, k, seed), bad)


# ---------------------------------------------------------------- statements of the results in DuckDB SQL

_HIST_SQL = r"""
SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '_canopy\.dbf$', '') AS county,
       row_no, Value AS value, Count AS count
FROM canopy_histogram
"""


def _deflated_sql(unit: str = "km2") -> str:
    cut = "e.excess" if unit == "km2" else "(e.excess * 1000000) // 900"
    name = "excess" if unit == "km2" else "excess_cells"
    return f"""
    WITH h AS ({_HIST_SQL}),
    c AS (SELECT county, CAST(sum(count) AS BIGINT) AS total FROM h GROUP BY county),
    e AS (SELECT c.county, (c.total * 900) // 1000000 - a.area_km2 AS excess
          FROM c JOIN county_area a USING (county))
    SELECT h.county, h.row_no, h.value,
           CASE WHEN h.value = 0 THEN h.count - {cut} ELSE h.count END AS count, CAST({cut} AS BIGINT) AS {name}
    FROM h JOIN e USING (county)
    """


DEFLATED_HISTOGRAM_SQL = _deflated_sql("km2")
DEFLATED_HISTOGRAM_CELLS_SQL = _deflated_sql("cells")

LABEL_SOURCE_SQL = r"""
SELECT path, replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', ''), '_canopy', '') AS county,
       count(*) AS records
FROM canopy_histogram GROUP BY path
"""

DEFLATION_CHECK_SQL = f"""
WITH h AS ({_HIST_SQL}),
c AS (SELECT county, CAST(sum(count) AS BIGINT) AS total_cells, min(count) AS min_count,
             CAST(sum(CASE WHEN value = 0 THEN count END) AS BIGINT) AS zero_count FROM h GROUP BY county),
j AS (SELECT coalesce(c.county, a.county) AS county, c.total_cells, a.area_km2,
             (c.total_cells * 900) // 1000000 - a.area_km2 AS excess_km2, c.zero_count, c.min_count
      FROM c FULL OUTER JOIN county_area a ON a.county = c.county)
SELECT county, total_cells, area_km2, excess_km2, zero_count, zero_count - excess_km2 AS deflated_zero,
       coalesce(total_cells IS NOT NULL AND area_km2 IS NOT NULL AND zero_count IS NOT NULL AND excess_km2 > 0
                AND zero_count - excess_km2 > 0 AND min_count >= 0, false) AS ok
FROM j
"""

EXPANDED_CELLS_SQL = f"""
SELECT county, row_no, unnest(range(1, count + 1)) AS ordinal, value
FROM ({DEFLATED_HISTOGRAM_SQL}) d WHERE count > 0
"""

CANOPY_CELLS_SQL = f"SELECT value, county FROM ({EXPANDED_CELLS_SQL}) x"


_CUM_SQL = f"""
SELECT county, value, count,
       sum(count) OVER (PARTITION BY county ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
       sum(count) OVER (PARTITION BY county) AS tot
FROM ({DEFLATED_HISTOGRAM_SQL}) d WHERE count > 0
"""

CANOPY_COUNTY_STATS_SQL = f"""
SELECT county, CAST(sum(count) AS BIGINT) AS cells, sum(value * count) / sum(count) AS mean_value,
       sum(CASE WHEN value = 0 THEN count ELSE 0 END) / sum(count) AS zero_share,
       min(CASE WHEN cum * 2 >= tot THEN value END) AS median_value,
       max(value) AS max_value
FROM ({_CUM_SQL}) c GROUP BY county
"""

CANOPY_QUANTILES_SQL = f"""
SELECT county, CAST(sum(count) AS BIGINT) AS cells,
       min(CASE WHEN cum * 10 >= tot THEN value END) AS p10,
       min(CASE WHEN cum * 2 >= tot THEN value END) AS p50,
       min(CASE WHEN cum * 10 >= tot * 9 THEN value END) AS p90
FROM ({_CUM_SQL}) c GROUP BY county
"""
