"""Canopy jobs: histogram correction, expansion, shuffle and summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidystage.plans import canopy

CASES = [
    ("label_source", canopy.label_source, canopy.LABEL_SOURCE_SQL),
    ("deflated_histogram", canopy.deflated_histogram, canopy.DEFLATED_HISTOGRAM_SQL),
    ("deflated_histogram_cells", canopy.deflated_histogram_cells, canopy.DEFLATED_HISTOGRAM_CELLS_SQL),
    ("deflation_check", canopy.deflation_check, canopy.DEFLATION_CHECK_SQL),
    ("canopy_county_stats", canopy.canopy_county_stats, canopy.CANOPY_COUNTY_STATS_SQL),
    ("canopy_quantiles_approx", canopy.canopy_quantiles_approx, canopy.CANOPY_QUANTILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def _multiset_sql(inner: str) -> str:
    return f"SELECT county, value, count(*) AS n FROM ({inner}) q GROUP BY ALL"


def test_expanded_cells_match_histogram(spark, sf001):
    cells = canopy.expanded_cells(spark, sf001)
    assert_same(cells.groupBy("county", "value").agg(F.count(F.lit(1)).alias("n")),
                _multiset_sql(canopy.EXPANDED_CELLS_SQL), sf001)
    dup = cells.groupBy("county", "row_no", "ordinal").count().where("count > 1")
    assert dup.isEmpty()


def test_shuffle_keeps_the_multiset_and_sheet_rows_are_its_head(spark, sf001):
    cells = canopy.canopy_cells(spark, sf001, seed=42)
    assert_same(cells.groupBy("county", "value").agg(F.count(F.lit(1)).alias("n")),
                _multiset_sql(canopy.CANOPY_CELLS_SQL), sf001)
    total = duck(sf001).execute(f"SELECT count(*) FROM ({canopy.CANOPY_CELLS_SQL}) x").fetchone()[0]
    sheet = canopy.canopy_sheet_rows(spark, sf001, seed=42)
    assert sheet.count() == min(total, canopy.SHEET_ROWS)
    head = [tuple(r) for r in canopy.canopy_cells(spark, sf001, seed=42).limit(50).collect()]
    assert head == [tuple(r) for r in canopy.canopy_sheet_rows(spark, sf001, seed=42).limit(50).collect()]
    other = [tuple(r) for r in canopy.canopy_cells(spark, sf001, seed=43).limit(50).collect()]
    assert head != other
    over = (sheet.groupBy("county", "value").agg(F.count(F.lit(1)).alias("k"))
            .join(cells.groupBy("county", "value").agg(F.count(F.lit(1)).alias("n")), ["county", "value"], "left")
            .where("n IS NULL OR k > n"))
    assert over.isEmpty()
    share_sheet = sheet.agg(F.avg((F.col("value") == 0).cast("double"))).first()[0]
    share_all = cells.agg(F.avg((F.col("value") == 0).cast("double"))).first()[0]
    assert abs(share_sheet - share_all) < 0.005


def _hist(spark, rows, area, name="alder"):
    hist = spark.createDataFrame([(f"raw/canopy/{name}_canopy.dbf", i, v, c) for i, (v, c) in enumerate(rows)],
                                 "path string, row_no int, Value bigint, Count bigint")
    areas = spark.createDataFrame([(name, area)], "county string, area_km2 bigint")
    return canopy.standardize_histogram(hist), areas


def test_worked_examples(spark):
    # Made-up histogram of 5,000 cells (4.5 km², truncated to 4).
    rows = [(0, 3000), (40, 1500), (70, 0), (100, 500)]
    hist, areas = _hist(spark, rows, 3)
    rec, viol = canopy.deflate_zeros(hist, areas, "km2")
    assert viol.isEmpty()
    counts = {r.value: r["count"] for r in rec.collect()}
    assert counts[0] == 2999 and sum(counts.values()) == 4999
    cells = canopy.cells_of(rec)
    assert cells.count() == 4999 and cells.where("value = 70").isEmpty()
    rec_c, viol_c = canopy.deflate_zeros(hist, areas, "cells")
    assert viol_c.isEmpty() and {r.value: r["count"] for r in rec_c.collect()}[0] == 1889
    hist4, areas4 = _hist(spark, rows, 4)
    assert not canopy.deflate_zeros(hist4, areas4)[1].isEmpty()
    with pytest.raises(Exception):
        canopy.guarded_histogram(hist4, areas4).collect()
    hist_z, areas_z = _hist(spark, [(0, 1), (40, 4999)], 3)
    assert not canopy.deflate_zeros(hist_z, areas_z)[1].isEmpty()


def test_negative_count_and_missing_zero_fail(spark):
    hist, areas = _hist(spark, [(0, 9000), (10, -1)], 1)
    assert canopy.deflate_zeros(hist, areas)[1].first().reason == "negative count"
    hist, areas = _hist(spark, [(10, 9000)], 1)
    assert canopy.deflate_zeros(hist, areas)[1].first().reason == "no Value-0 record"


def test_chunked_expansion_of_a_large_record(spark):
    hist, areas = _hist(spark, [(0, 250_000), (7, 3)], 1)
    rec, _ = canopy.deflate_zeros(hist, areas)
    cells = canopy.cells_of(rec)
    got = {r.value: (r.n, r.lo, r.hi) for r in cells.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi")).collect()}
    zero = 250_000 - (250_003 * 900 // 10 ** 6 - 1)
    assert got == {0: (zero, 1, zero), 7: (3, 1, 3)}


def test_sample_takes_every_cell_when_k_exceeds_the_population(spark):
    hist, areas = _hist(spark, [(0, 2000), (5, 3), (9, 0), (60, 7)], 1)
    rec, _ = canopy.deflate_zeros(hist, areas)
    got = canopy.sample_cells(rec, 10 ** 6, seed=3).collect()
    want = {r.value: r["count"] for r in rec.collect() if r["count"] > 0}
    seen = {}
    for r in got:
        seen[r.value] = seen.get(r.value, 0) + 1
    assert seen == want
    assert sorted(r.draw_no for r in got) == list(range(1, sum(want.values()) + 1))


def test_sample_shares_follow_the_histogram(spark, sf001):
    rec = canopy.guarded_histogram(*canopy.read_canopy(spark, sf001))
    k = 20000
    sample = canopy.sample_cells(rec, k, seed=11)
    again = canopy.sample_cells(rec, k, seed=11)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    zero = {r.county: r.z for r in sample.groupBy("county").agg(F.avg((F.col("value") == 0).cast("double")).alias("z")).collect()}
    share = {r.county: r.zero_share for r in canopy.county_stats(rec).collect()}
    for c, z in zero.items():
        assert abs(z - share[c]) < 5 * (share[c] * (1 - share[c]) / k) ** 0.5 + 1e-3


def test_expansion_of_a_failing_histogram_fails(spark):
    hist, areas = _hist(spark, [(0, 1), (40, 4999)], 3)
    records, violations = canopy.deflate_zeros(hist, areas)
    from tidystage.operators.quality import guard
    with pytest.raises(Exception):
        guard(canopy.cells_of(records), canopy.correction_problems(violations)).collect()
    with pytest.raises(Exception):
        guard(canopy.shuffled_cells(canopy.cells_of(records), 1).limit(3),
              canopy.correction_problems(violations)).collect()


def test_head_of_shuffle_is_exact_for_small_caps_and_large_caps(spark):
    hist, areas = _hist(spark, [(0, 60_000), (10, 700), (55, 3000)], 1)
    records, _ = canopy.deflate_zeros(hist, areas)
    full = [tuple(r) for r in canopy.shuffled_cells(canopy.cells_of(records), 5).collect()]
    for cap in (1, 10, 2_000, len(full) + 5):
        got = [tuple(r) for r in canopy.head_of_shuffle(records, 5, cap).collect()]
        assert got == full[:cap]
