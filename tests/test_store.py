"""The dataset store, the county history, date formats of deliveries, shared indicators and adjusted series."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidystage.operators.date_formats import convert_dates, date_formats
from tidystage.plans import county, history, indicators, seasonal
from tidystage.plans.store import Dataset, DatasetStore, difference

QUERIES = [(indicators.comparable_series, indicators.COMPARABLE_SERIES_SQL), (seasonal.seasonal_adjustment, seasonal.SEASONAL_ADJUSTMENT_SQL),
           (history.county_table_history, history.COUNTY_TABLE_HISTORY_SQL)]


@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_queries_match_sql(spark, sf001, odd, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0
    assert_same(query(spark, odd), sql, odd)


def test_history_rebuilds_earlier_tables(spark, sf0001):
    stored = history.write_county_history(spark, sf0001, tempfile.mkdtemp() + "/history")
    daily = county.read_inputs(spark, sf0001)[0]
    for instant in (dt.datetime(2020, 7, 15, 12), dt.datetime(2030, 1, 1)):
        want = county.roll_up_counties(daily.where(F.col("loaded_at") <= F.lit(instant)))
        assert sorted(map(str, history.table_as_of(stored, instant).collect())) == sorted(map(str, want.collect()))


def test_store_keeps_whole_versions_only(spark):
    rows = lambda text: spark.createDataFrame([(c, None) for c in text], "a string, b int")
    broken = Dataset(lambda: rows("x").withColumn("a", F.raise_error(F.lit("bad cell")).cast("string")))
    store = DatasetStore(spark, tempfile.mkdtemp() + "/store")
    assert "bad cell" in store.update({"d": broken, "e": Dataset(lambda: rows("aab"))})["d"]
    assert store.update({"d": Dataset(lambda: rows("")), "e": Dataset(lambda: rows("baa"))}) == {}
    assert list(store.update({"d": broken, "e": Dataset(lambda: rows("abcc"))})) == ["d"]
    got = sorted(tuple(r)[:5] for r in store.report(["d", "e"]).collect())
    assert got == [("d", 1, 0, 0, 0), ("e", 1, 3, 3, 0), ("e", 2, 4, 2, 1)]
    assert sorted(r.a for r in store.read("e", 1).collect()) == list("aab") and store.read("e").count() == 4


def test_difference_of_weighted_rows(spark):
    new = spark.createDataFrame([("a", 5), ("a", 1), (None, 2)], "k string, n long")
    old = spark.createDataFrame([("a", 4), (None, 3), ("b", 1)], "k string, n long")
    assert tuple(difference(new, old, "n").first()) == (8, 2, 2)


def test_one_row_rules_a_format_out(spark):
    texts = {"us": ["01/02/2020", "01/13/2020", None], "eu": ["13/01/2020", "01/02/2020"], "either": ["01/02/2020", "01/02/2020"],
             "iso": ["2020-02-29"], "none": ["2020-02-30", "2020-01-01"], "mixed": ["2020-01-01", "01/13/2020"], "loose": ["1/13/2020"]}
    df = spark.createDataFrame([(k, t) for k, ts in texts.items() for t in ts], "k string, day string")
    got = {r.k: (r.rows, r.formats, str(r.first_date), str(r.last_date)) for r in date_formats(df, "k", "day").collect()}
    assert got == {"us": (3, ["MM/dd/yyyy"], "2020-01-02", "2020-01-13"), "eu": (2, ["dd/MM/yyyy"], "2020-01-13", "2020-02-01"),
                   "either": (2, ["MM/dd/yyyy", "dd/MM/yyyy"], "None", "None"), "iso": (1, ["yyyy-MM-dd"], "2020-02-29", "2020-02-29"),
                   "none": (2, [], "None", "None"), "mixed": (2, [], "None", "None"), "loose": (1, [], "None", "None")}
    clear = convert_dates(df.where("k IN ('us', 'eu', 'iso')"), "k", "day").collect()
    assert sorted((r.k, str(r.day)) for r in clear) == [("eu", "2020-01-13"), ("eu", "2020-02-01"), ("iso", "2020-02-29"),
                                                        ("us", "2020-01-02"), ("us", "2020-01-13"), ("us", "None")]
    with pytest.raises(Exception, match="delivery either"):
        convert_dates(df.where("k IN ('us', 'either')"), "k", "day").collect()


def test_country_is_the_longest_tag_that_ends_the_title(spark):
    titles = [("Rate for the Land", ["land", "the Land", "rate"]), ("Rate for Côte-Nord", ["CÔTE-NORD"]), ("Rate for X", ["y"]), ("Rate", None)]
    df = spark.createDataFrame([(str(i), *t) for i, t in enumerate(titles)], "id string, title string, tags array<string>")
    assert [(r.country, r.indicator) for r in indicators.with_country(df).orderBy("id").collect()] == [
        ("the land", "rate"), ("côte-nord", "rate"), (None, None), (None, None)]
    assert indicators.without_country(df).count() == 2


def test_scale_leaves_the_seasonal_pattern_as_it_is(spark):
    rows = [("s", dt.date(2010 + i // 4, 1 + i % 4 * 3, 1), (100.0 + i) * (1 + i % 4 / 10)) for i in range(24)]
    df = spark.createDataFrame(rows, "series_id string, date date, value double")
    got = {r.date: r for r in seasonal.adjust(df).collect()}
    assert all(abs(r.adjusted / (115 * (100 + i) / 100) - 1) < 0.01 for i, r in enumerate(got[d] for _, d, _ in rows))
    tripled = seasonal.adjust(df.withColumn("value", F.col("value") * 3)).collect()
    assert all(abs(r.seasonal - got[r.date].seasonal) < 1e-12 for r in tripled)
    assert all(r.seasonal is None for r in seasonal.adjust(df.withColumn("value", F.col("value") - 100)).collect())
