"""Every past state of the county roll-up with the time it held, so that an earlier table can be rebuilt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.functions.dates import utc_day
from tidystage.plans.county import _DAILY_KEYED_SQL, first_by_code, standardize_daily
from tidystage.sources.tables import read_table

KEYS = ["county", "state"]
_NO_CODE = (1 << 42) - 1


def county_versions(daily: DataFrame) -> DataFrame:
    """One row per county and stretch of time in which its roll-up stayed the same.

    All figures of the roll-up are greatest or least values, so the state at an instant is a running
    extreme in order of arrival; rows of one instant count together. Rows that bring nothing new within
    their own day of arrival are ruled out first, day by day, so the order over a county's whole history
    is made from few rows even where one county holds many.
    """
    rows = standardize_daily(daily).where("county IS NOT NULL AND state IS NOT NULL").select(
        *KEYS, "loaded_at", "cases", "deaths", "date", first_by_code().alias("first"), utc_day(F.col("loaded_at")).alias("day"))

    def changes(rows: DataFrame, *within: str) -> DataFrame:
        by_time = Window.partitionBy(*KEYS, *within).orderBy("loaded_at")
        extremes = {**{c: F.max(c).over(by_time) for c in ("cases", "deaths", "date")}, "first": F.min("first").over(by_time)}
        code = F.col("first").bitwiseAND(_NO_CODE) if not within else F.col("first")
        now = F.struct("cases", "deaths", "date", code.alias("code"))
        return (rows.withColumns(extremes).withColumn("now", now).withColumn("before", F.lag("now").over(by_time))
                .where(~F.col("now").eqNullSafe(F.col("before"))))

    versions = changes(changes(rows, "day").drop("now", "before"))
    return versions.select(
        *KEYS, F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(Window.partitionBy(*KEYS).orderBy("loaded_at")).alias("valid_to"),
        "cases", "deaths", F.col("date").alias("last_record_on"), F.nullif("now.code", F.lit(_NO_CODE)).alias("fips"))


def table_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The county roll-up as it stood at ``instant``, from the stored history."""
    held = (F.col("valid_from") <= F.lit(instant)) & F.coalesce(F.col("valid_to") > F.lit(instant), F.lit(True))
    return history.where(held).drop("valid_from", "valid_to")


def write_county_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the history to the new folder ``path``, in order of time within each file, and read it back."""
    county_table_history(spark, root).sortWithinPartitions("valid_from").write.parquet(path)
    return spark.read.parquet(path)


def county_table_history(spark: SparkSession, root: str) -> DataFrame:
    return county_versions(read_table(spark, root, "county_daily"))


COUNTY_TABLE_HISTORY_SQL = f"""
WITH d AS MATERIALIZED ({_DAILY_KEYED_SQL}),
i AS (SELECT DISTINCT county, state, loaded_at FROM d),
s AS (SELECT i.county, i.state, i.loaded_at, max(d.cases) AS cases, max(d.deaths) AS deaths, max(d.date) AS last_record_on,
             arg_min_null(d.fips, {{'d': d.date, 'c': coalesce(d.fips, {_NO_CODE})}}) AS fips
      FROM i JOIN d ON d.county = i.county AND d.state = i.state AND d.loaded_at <= i.loaded_at GROUP BY ALL),
c AS (SELECT *, lag({{'a': cases, 'b': deaths, 'c': last_record_on, 'd': fips}}) OVER w AS before, row_number() OVER w AS n
      FROM s WINDOW w AS (PARTITION BY county, state ORDER BY loaded_at))
SELECT county, state, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY county, state ORDER BY loaded_at) AS valid_to,
       cases, deaths, last_record_on, fips
FROM c WHERE n = 1 OR before IS DISTINCT FROM {{'a': cases, 'b': deaths, 'c': last_record_on, 'd': fips}}
"""
