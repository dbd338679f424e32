"""No task gets nearly all rows of a table, however tightly they pack."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystage.plans import county, panel, vintage
from tidystage.plans.store import difference, finished_datasets
from tidystage.sources import payloads, staging
from tidystage.sources.tables import SCHEMAS, read_table

SERIES = 40


def tasks(df: DataFrame) -> int:
    """How many tasks make the rows of ``df``."""
    return df.withColumn("_task", F.spark_partition_id()).select("_task").distinct().count()


def responses(spark) -> DataFrame:
    """Two made-up answers for each series, of which the second revises one value."""
    rows = [(f"r{k}-{i}", "series/observations", f"s{i}", None, 1, dt.datetime(2021, 1, 1 + k), 200,
             json.dumps({"observations": [{"date": f"20{y}-01-01", "value": str(y + k * (y == 11))} for y in range(10, 13)]}))
            for i in range(SERIES) for k in (0, 1)]
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def sends_observations(df: DataFrame, capsys) -> bool:
    """Whether a join on dates sends one side whole to every task."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Join \[[^\]]*date", plan)
    return bool(re.search(r"BroadcastHashJoin \[[^\]]*date", plan))


def test_responses_are_parsed_by_several_tasks(spark):
    found = payloads.observations(responses(spark))
    assert found.count() == 3 * SERIES and tasks(found) > 1


def test_panels_are_joined_in_parts(spark, sf0001, capsys):
    assert not sends_observations(panel.aligned_panels(spark, sf0001), capsys)


def test_store_builds_panels_in_parts(spark, sf0001, capsys):
    tables = {name: read_table(spark, sf0001, name) for name in SCHEMAS}
    assert not sends_observations(finished_datasets(tables)["panels"].build(), capsys)


def test_versions_are_compared_after_the_shuffle(spark, capsys):
    rows = spark.range(9).selectExpr("id", "id / 2 AS half")
    capsys.readouterr()
    difference(rows, rows.where("id > 2")).explain()
    before = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "Union" in before and "Aggregate" not in before


def test_growth_is_computed_by_several_tasks(spark):
    rows = [(f"p{i}", "x", dt.date(2020, 1, d), 1.0 + d, 2.0, 3.0) for i in range(SERIES) for d in (1, 2)]
    panels = spark.createDataFrame(rows, "panel_id string, country string, date date, gdp double, females double, males double")
    found = panel.panel_growth_of(panels)
    assert found.where("previous_date IS NOT NULL AND gdp_pct_change = 50").count() == SERIES
    assert tasks(found.where("previous_date IS NOT NULL")) > 1


def test_repeated_rows_are_counted_after_the_shuffle(spark, sf0001, capsys):
    capsys.readouterr()
    county.daily_repeats(spark, sf0001).explain()
    before = capsys.readouterr().out.split("Exchange", 1)[1]
    assert "Scan" in before and "Aggregate" not in before


def test_revisions_are_found_by_several_tasks(spark):
    found = vintage.revisions(responses(spark))
    assert {(r.change, r.old_value, r.new_value) for r in found.collect()} == {("revised", 11.0, 12.0)}
    assert found.count() == SERIES and tasks(found) > 1


def test_staged_copies_have_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "PART_RECORDS", 10)
    source = tmp_path / "source.csv"
    source.write_text("a,b\n" + "".join(f'{i},"x\ny"\n' for i in range(35)))
    assert [tuple(r) for r in staging.stage_sources(spark, {"s": str(source)}, str(tmp_path / "raw")).collect()] == [("s", 35, None)]
    files = list((tmp_path / "raw" / "s_nyt").glob("*/part-*.csv"))
    assert len(files) == 4
