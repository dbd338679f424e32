"""Land grants, data vintage, growth, weekly sums, trends, weighted draws and the dictionary."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from tests.compare import assert_same
from tidystage.operators.profile import column_profile
from tidystage.operators.sampling import draw_weighted_distinct
from tidystage.plans import county, dictionary, grants, panel, vintage

QUERIES = [(county.county_week_summary, county.COUNTY_WEEK_SUMMARY_SQL), (county.mask_outcome_trend, county.MASK_OUTCOME_TREND_SQL),
           (panel.panel_growth_aligned, panel.PANEL_GROWTH_ALIGNED_SQL),
           (vintage.observation_revisions, vintage.OBSERVATION_REVISIONS_SQL), (grants.land_grant_table, grants.LAND_GRANT_TABLE_SQL),
           (dictionary.dataset_dictionary, dictionary.DATASET_DICTIONARY_SQL)]


@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_queries_match_sql(spark, sf001, odd, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001, tol=1e-6) > 0
    assert_same(query(spark, odd), sql, odd, tol=1e-6)


def test_grant_cells(spark):
    # Made-up cells, some of them deliberately misspelt.
    cells = {"$1,234": 1234.0, "$0": 0.0, "12.5": 12.5, "1,234,567.25": 1234567.25, "UNKNOWN": None, "N/A": None}
    bad = ["", "unknown", " N/A", "12,34", "1,2345", "$", "5 ", "5\n", "-5", ".5", "٣", "$$1"]
    rows = [(f"i{i}", c, c) for i, c in enumerate([*cells, *bad, None])]
    df = spark.createDataFrame(rows, "institution string, a string, b string")
    got = grants.typed_grants(df).collect()
    assert [r.a for r in got] == [*cells.values(), *[None] * (len(bad) + 1)]
    assert [(r.institution, r.unknown, r.not_applicable) for r in got if r.unknown or r.not_applicable] == [
        ("i4", ["a", "b"], []), ("i5", [], ["a", "b"])]
    assert Counter(r.text for r in grants.rejected_cells(df).collect()) == {c: 2 for c in bad}


def test_revisions_lead_from_the_first_response_to_the_latest(spark):
    # Made-up responses of one series; the third is unusable.
    bodies = [{"2020-01-01": "5", "2020-04-01": ".", "2020-07-01": "1"}, {"2020-01-01": "5.0", "2020-07-01": "2"}, None, {},
              {"2020-01-01": ".", "2020-04-01": "3"}]
    rows = [(f"r{i}", "series/observations", "S", None, 0, dt.datetime(2021, 1, i + 1), 200,
             json.dumps({"observations": [{"date": d, "value": v} for d, v in b.items()]} if b is not None else {"error": 1}))
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, endpoint string, series_id string, tag_names string, page int, "
                                     "fetched_at timestamp, status int, body string")
    got = sorted((r.request_id, str(r.date), r.change, r.old_value, r.new_value) for r in vintage.revisions(df).collect())
    assert got == [("r1", "2020-04-01", "removed", None, None), ("r1", "2020-07-01", "revised", 1.0, 2.0),
                   ("r3", "2020-01-01", "removed", 5.0, None), ("r3", "2020-07-01", "removed", 2.0, None),
                   ("r4", "2020-01-01", "added", None, None), ("r4", "2020-04-01", "added", None, 3.0)]


def test_growth_never_spans_a_gap(spark):
    day = dt.date
    rows = [("p", "c", day(2020, 1, 1), 100.0, 50.0, 60.0), ("p", "c", day(2020, 4, 1), 110.0, None, 61.0),
            ("p", "c", day(2020, 4, 1), 105.0, None, None), ("p", "c", day(2020, 10, 1), 120.0, 52.0, 62.0)]
    df = spark.createDataFrame(rows, "panel_id string, country string, date date, gdp double, females double, males double")
    got = {str(r.date): (r.gdp_growth and round(r.gdp_growth, 9), r.females_change, r.males_change) for r in panel.quarter_changes(df).collect()}
    assert got == {"2020-01-01": (None, None, None), "2020-04-01": (10.0, None, 1.0), "2020-10-01": (None, None, None)}


def test_weighted_draws_without_repeats(spark):
    # Within each of 3,000 trials, the order of the three keys is one weighted draw of them all.
    pool = spark.range(3000).selectExpr("id", "stack(3, 'a', 6, 'b', 3, 'c', 1) AS (k, w)")
    pool = pool.selectExpr("concat(id, k) AS k", "w").repartition(3)
    trials = {}
    for r in sorted(draw_weighted_distinct(pool, "k", "w", None, 5).collect()):
        trials[r.k[:-1]] = trials.get(r.k[:-1], "") + r.k[-1]
    share = {order: n / 3000 for order, n in Counter(trials.values()).items()}
    want = {"abc": 0.6 * 3 / 4, "acb": 0.6 / 4, "bac": 0.3 * 6 / 7, "bca": 0.3 / 7, "cab": 0.1 * 6 / 9, "cba": 0.1 * 3 / 9}
    assert all(abs(share[order] - p) < 0.03 for order, p in want.items())

    few = pool.where("k IN ('1a', '1b', '1c')")
    ids = draw_weighted_distinct(few, "k", "w", 2, 5).collect()
    assert sorted(r.draw_id for r in ids) == [0, 1] and len({r.k for r in ids}) == 2
    with pytest.raises(Exception):
        draw_weighted_distinct(few, "k", "w", 4, 5).collect()


def test_column_profile(spark):
    df = spark.createDataFrame([(0.0, "x", 2), (-0.0, None, 3), (1.5, "X", 0)], "a double, b string, n int")
    assert sorted(map(tuple, column_profile(df, "n").collect())) == [(0, 5, 0, 1), (1, 5, 3, 1)]
    assert sorted(map(tuple, column_profile(df).collect())) == [(0, 3, 0, 2), (1, 3, 1, 2), (2, 3, 0, 3)]
