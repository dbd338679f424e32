"""Writers: CSV round trips, per-sample files and workbooks, and the dealing job's gate."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidystage.operators.quality import GateError
from tidystage.plans import canopy, county, headers, salaries
from tidystage.sinks.csv import csv_fanout_sink, csv_sink, read_csv
from tidystage.sources.staging import stage_sources
from tidystage.sources.xlsx_codec import read_first_sheet


def test_salary_csv_round_trip(spark, sf001):
    assert_same(salaries.salary_csv_round_trip(spark, sf001), salaries.SALARY_TABLE_SQL, sf001)


def test_csv_keeps_white_space_quotes_nulls_and_empty_strings(spark):
    # Made-up text values that need quoting.
    df = spark.createDataFrame([(1, "  a, b ", 'say "x"'), (2, "", None), (3, "line\nbreak", " ")],
                               "k int, s string, t string")
    out = csv_sink(df, tempfile.mkdtemp(prefix="csv-") + "/t")
    back = sorted(map(tuple, read_csv(spark, out, df.schema).collect()))
    assert back == [(1, "  a, b ", 'say "x"'), (2, "", None), (3, "line\nbreak", " ")]
    again = csv_sink(df.where("k = 1"), out)
    assert read_csv(spark, again, df.schema).count() == 1


def test_single_file_csv(spark):
    df = spark.range(100).select(F.col("id").alias("k")).orderBy(F.col("k").desc())
    out = csv_sink(df, tempfile.mkdtemp(prefix="csv-") + "/one", single_file=True, file_name="one.csv")
    lines = open(out.replace("file:", "")).read().splitlines()
    assert lines[0] == "k" and lines[1:] == [str(i) for i in range(99, -1, -1)]


def test_normalize_names_report(spark, sf001):
    assert_same(headers.normalize_names_report(spark, sf001), headers.NORMALIZE_NAMES_SQL, sf001)


def test_fanout_files_reproduce_the_samples(spark, sf001):
    table = county.county_table(spark, sf001)
    samples, violations = county.deal_states(table, 6, 5)
    out = tempfile.mkdtemp(prefix="deal-")
    if not violations.isEmpty():
        with pytest.raises(GateError):
            county.write_samples(samples, violations, out)
        assert not os.listdir(out)
        return
    manifest = {r.sample_id: (r.file, r.rows) for r in county.write_samples(samples, violations, out).collect()}
    want = {r.sample_id: r["count"] for r in samples.groupBy("sample_id").count().collect()}
    assert {k: v[1] for k, v in manifest.items()} == want
    assert sorted(os.listdir(out)) == sorted([f"CV_{i}.csv" for i in range(6)] + [f"CV_{i}.xlsx" for i in range(6)])
    schema = samples.drop("sample_id").schema
    for i in range(6):
        back = read_csv(spark, os.path.join(out, f"CV_{i}.csv"), schema)
        mine = samples.where(F.col("sample_id") == i).drop("sample_id")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, mine.collect()))
        header, rows = read_first_sheet(open(os.path.join(out, f"CV_{i}.xlsx"), "rb").read())
        assert header == schema.fieldNames() and len(rows) == want[i]


def test_fanout_refuses_a_folder_with_earlier_files(spark, tmp_path):
    samples = spark.range(6).selectExpr("CAST(id AS INT) AS sample_id", "id AS v")
    assert csv_fanout_sink(samples, str(tmp_path), "CV").count() == 6
    with pytest.raises(FileExistsError):
        csv_fanout_sink(samples.where("sample_id < 3"), str(tmp_path), "CV")


def test_web_sources_are_downloaded_in_tasks(spark, tmp_path):
    # Made-up contents in place of a web server.
    pages = {"https://example.org/a.csv": [b"x,y\n1,", b"a\n2,b\n"]}
    sources = {"a": "https://example.org/a.csv", "b": "https://example.org/missing.csv"}
    report = stage_sources(spark, sources, str(tmp_path), lambda url: pages[url]).collect()
    assert [(r["name"], r.rows, r.error is None) for r in report] == [("a", 2, True), ("b", None, False)]


def test_gate_failure_writes_nothing(spark):
    # Made-up county table: one eligible state whose ALWAYS share is missing everywhere.
    rows = [(f"c{i}", "north", 10, 1, None, 1000 + i, 0.1, 0.1, 0.1, 0.1, None) for i in range(20)]
    table = spark.createDataFrame(rows, "county string, state string, cases bigint, deaths bigint, "
                                        "last_record_on date, fips bigint, masks_never double, masks_rarely double, "
                                        "masks_sometimes double, masks_frequently double, masks_always double")
    samples, violations = county.deal_states(table, 3, 1)
    assert [r.column for r in violations.collect()] == ["masks_always"] * 3
    out = tempfile.mkdtemp(prefix="deal-")
    with pytest.raises(GateError):
        county.write_samples(samples, violations, out)
    assert os.listdir(out) == []


def test_canopy_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="canopy-")
    result = canopy.write_canopy(spark, sf0001, out, seed=42)
    total = duck(sf0001).execute(f"SELECT count(*) FROM ({canopy.EXPANDED_CELLS_SQL}) x").fetchone()[0]
    csv_path = result["csv"].replace("file:", "")
    with open(csv_path) as f:
        assert f.readline().strip() == "value,county"
        assert sum(1 for _ in f) == total
    assert result["xlsx"]["rows"] == min(total, canopy.SHEET_ROWS)
    first = [tuple(r) for r in canopy.canopy_cells(spark, sf0001, seed=42).limit(5).collect()]
    header, rows = read_first_sheet(open(os.path.join(out, "canopy.xlsx"), "rb").read())
    assert header == ["value", "county"]
    assert [(int(v), c) for v, c in rows[:5]] == first


def test_canopy_parts_keep_the_shuffled_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="canopy-parts-")
    result = canopy.write_canopy(spark, sf0001, out, seed=42, single_file=False)
    folder = result["csv"].replace("file:", "")
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) > 1
    rows = []
    for name in parts:
        with open(os.path.join(folder, name)) as f:
            assert f.readline().strip() == "value,county"
            rows.extend(tuple(line.rstrip("\n").split(",")) for line in f)
    expected = [(str(v), c) for v, c in canopy.canopy_cells(spark, sf0001, seed=42).collect()]
    assert rows == expected
    assert result["xlsx"]["rows"] == min(len(expected), canopy.SHEET_ROWS)
