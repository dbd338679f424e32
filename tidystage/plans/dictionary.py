"""A dictionary of the finished datasets: every column with its type, gaps, distinct values and vintage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.operators.profile import column_profile
from tidystage.operators.quality import guard
from tidystage.plans import canopy, county, grants, panel, salaries
from tidystage.session import cut_lineage
from tidystage.sources import payloads
from tidystage.sources.tables import read_table


def panels_vintage(panels: DataFrame, catalog: DataFrame, responses: DataFrame) -> Column:
    """When the latest response was fetched whose observations the panels hold."""
    held = panels.select("panel_id").distinct().join(panel.complete_rows(catalog), "panel_id")
    series = held.select(F.explode(F.array("panel_id", "_f", "_m")).alias("series_id")).distinct()
    usable = payloads.observation_responses(responses).where(payloads.usable(F.lit(payloads.OBSERVATIONS)))
    latest = usable.groupBy("series_id").agg(F.max("fetched_at").alias("fetched_at"))
    return latest.join(series, "series_id", "left_semi").agg(F.max("fetched_at")).scalar()


def dataset_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset and column; fails if the job of any dataset fails.

    Tree-cover cells are counted from their corrected histogram, whose records say how many cells they
    stand for.
    """
    catalog, responses, bad_series = panel.read_panel_inputs(spark, root)
    panels = cut_lineage(panel.align(catalog, responses)[0])
    histogram, bad_cells = canopy.corrected(spark, root)
    tables = {"county": (county.published_county_table(spark, root), None), "panels": (panels, None),
              "canopy": (histogram.select("value", "county", "count"), "count"),
              "salaries": (salaries.salary_table(spark, root), None),
              "land_grants": (grants.land_grant_table(spark, root).drop("unknown", "not_applicable"), None)}
    columns = [(name, column, i, kind) for name, (df, weight) in tables.items()
               for i, (column, kind) in enumerate((c, k) for c, k in df.dtypes if c != weight)]
    profiles = reduce(DataFrame.unionByName, [
        column_profile(df, weight).withColumn("dataset", F.lit(name)) for name, (df, weight) in tables.items()])
    arrived = read_table(spark, root, "county_daily").agg(F.max("loaded_at")).scalar()
    vintage = (F.when(F.col("dataset") == "county", arrived)
               .when(F.col("dataset") == "panels", panels_vintage(panels, catalog, responses)))
    described = spark.createDataFrame(columns, "dataset string, column string, position int, type string")
    return guard(described.join(profiles, ["dataset", "position"], "left").select(
        "dataset", "column", "position", "type",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "missing", "distinct_values")], vintage.alias("vintage")),
        bad_series, bad_cells)


_DATASETS_SQL = {
    "county": (county.COUNTY_TABLE_BY_CODE_SQL, "SELECT max(loaded_at) FROM county_daily"),
    "panels": (panel.ALIGNED_PANELS_SQL, f"""
        SELECT max(fetched_at) FROM api_responses WHERE request_id IN (
            SELECT c.request_id FROM ({panel._CHOSEN_SQL}) c JOIN ({panel.SERIES_CATALOG_SQL}) s
            ON c.series_id IN (s.gdp, s."Females", s."Males")
            WHERE s.gdp IN (SELECT panel_id FROM ({panel.ALIGNED_PANELS_SQL}) a))"""),
    "canopy": (canopy.CANOPY_CELLS_SQL, "SELECT CAST(NULL AS TIMESTAMPTZ)"),
    "salaries": (salaries.SALARY_TABLE_SQL, "SELECT CAST(NULL AS TIMESTAMPTZ)"),
    "land_grants": (f"SELECT * EXCLUDE (unknown, not_applicable) FROM ({grants.LAND_GRANT_TABLE_SQL}) g",
                    "SELECT CAST(NULL AS TIMESTAMPTZ)"),
}


def dictionary_sql(types: dict[str, dict[str, str]]) -> str:
    """The dictionary in DuckDB, whose own type names differ: ``types`` gives each dataset's columns and types."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, '{column}' AS "column", {i} AS position, '{kind}' AS type, count(*) AS rows,
                   count(*) - count("{column}") AS missing, count(DISTINCT "{column}") AS distinct_values, ({_DATASETS_SQL[name][1]}) AS vintage
            FROM ({_DATASETS_SQL[name][0]}) t"""
        for name, columns in types.items() for i, (column, kind) in enumerate(columns.items()))


DATASET_TYPES = {
    "county": {"county": "string", "state": "string", "cases": "bigint", "deaths": "bigint", "last_record_on": "date",
               "fips": "bigint", **{c: "double" for c in county.MASK_COLUMNS}},
    "panels": {"panel_id": "string", "country": "string", "date": "date", "gdp": "double", "females": "double", "males": "double"},
    "canopy": {"value": "bigint", "county": "string"},
    "salaries": {"path": "string", "row_no": "int", "name": "string", "home_department": "string", "job_title": "string",
                 "initial_hire_date": "date", "annual_base_salary": "double", "fte": "double", "hire_year": "int"},
    "land_grants": {"institution": "string", **{c: "double" for c in grants._COLUMNS}},
}
DATASET_DICTIONARY_SQL = dictionary_sql(DATASET_TYPES)
