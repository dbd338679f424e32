"""Generic operators on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidystage.functions.text import normalize_names, prefix_names, sentinel_to_null
from tidystage.operators import reshape
from tidystage.operators.rollup import cumulative_rollup, merge_rollups


def test_project_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert reshape.project_columns(df, between=("b", "d"), drop=["c"], rename={"d": "z"}).columns == ["b", "z"]
    assert reshape.project_columns(df, keep=[0, "c"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        reshape.column_range(df, "d", "a")


def test_strict_casts(spark):
    df = spark.createDataFrame([("1001.0", "2", "0.5")], "a string, b string, f string")
    got = reshape.cast_columns(df, {"a": "int", "b": "int!", "f": "float"}).first()
    assert tuple(got) == (1001, 2, 0.5)
    with pytest.raises(Exception):
        reshape.cast_columns(spark.createDataFrame([("1.5",)], "a string"), {"a": "int"}).collect()
    with pytest.raises(Exception):
        reshape.cast_columns(spark.createDataFrame([(None,)], "a string"), {"a": "int!"}).collect()


def test_pivot_unique(spark):
    df = spark.createDataFrame([("x", "F", "1"), ("x", "M", "2"), ("y", "M", "3")], "k string, g string, v string")
    got = sorted(map(tuple, reshape.pivot_unique(df, "k", "g", ["F", "M"], "v").collect()))
    assert got == [("x", "1", "2"), ("y", None, "3")]
    dup = df.unionByName(spark.createDataFrame([("y", "M", "4")], df.schema))
    with pytest.raises(Exception):
        reshape.pivot_unique(dup, "k", "g", ["F", "M"], "v").collect()


def test_union_cap_and_title_filter(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    u = reshape.union_sources([a, b, a])
    assert sorted(map(tuple, u.collect())) == [(1, "x"), (1, "x"), (2, None)]
    assert [r.n for r in reshape.cap_rows(u, 2, [F.col("n").desc()]).collect()] == [2, 1]
    t = spark.createDataFrame([("Gross Domestic Product for A",), ("GDP (Euro/ECU series) for B",),
                               ("gross domestic product (euro/ecu series) for C",)], "title string")
    kept = reshape.title_filter(t, "title", ["gross domestic product"], "euro/ecu series", lower_first=True)
    assert [r.title for r in kept.collect()] == ["Gross Domestic Product for A"]


def test_names_and_tokens(spark):
    df = spark.createDataFrame([("1", "UNKNOWN", "N/A")], "COUNTYFP string, `Employee Name` string, NEVER string")
    named = prefix_names(normalize_names(df, "survey"), "masks_", keep=["fips"])
    assert named.columns == ["fips", "masks_employee name", "masks_never"]
    got = df.select(sentinel_to_null("NEVER", ["N/A"]).alias("x"), sentinel_to_null("`Employee Name`", ["N/A"]).alias("y"))
    assert tuple(got.first()) == (None, "UNKNOWN")


def test_merging_partial_rollups_is_idempotent_and_order_free(spark):
    rows = [("a", 5, 3), ("a", 9, 1), ("b", 2, 7)]
    df = spark.createDataFrame(rows, "k string, v int, o int")
    part = lambda d: cumulative_rollup(d, ["k"], {"v": "v"}, {"first": ("v", "o")}, {"o": "o"})
    one, two = part(df.limit(1)), part(df)
    merged = merge_rollups(one, two, ["k"], ["v"], {"first": "o"}, ["o"])
    again = merge_rollups(merged, two, ["k"], ["v"], {"first": "o"}, ["o"])
    want = sorted(map(tuple, part(df).collect()))
    assert sorted(map(tuple, merged.collect())) == want == sorted(map(tuple, again.collect()))
