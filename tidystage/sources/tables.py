"""Declared schemas of the raw input tables and a checked Parquet reader.

Each job reads its inputs with a declared schema. Before the scan, the file's own schema is
checked for every required column, so a missing column fails at once instead of turning into
a column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "county_daily": ("date string, county string, state string, fips bigint, cases bigint, "
                     "deaths bigint, loaded_at timestamp"),
    "mask_use": ("COUNTYFP bigint, NEVER double, RARELY double, SOMETIMES double, "
                 "FREQUENTLY double, ALWAYS double"),
    "series_catalog": ("id string, title string, frequency_short string, units string, "
                       "seasonal_adjustment_short string, tags array<string>, "
                       "observation_start string, observation_end string, "
                       "last_updated timestamp, popularity int, notes string"),
    "api_responses": ("request_id string, endpoint string, series_id string, tag_names string, "
                      "page int, fetched_at timestamp, status int, body string"),
    "canopy_histogram": "path string, row_no int, Value bigint, Count bigint",
    "county_area": "county string, area_km2 bigint",
    "payroll": ("path string, row_no int, EMPLOYEE_NAME string, EMPLOYEE_HOME_DEPARTMENT string, "
                "EMPLOYEE_JOB_TITLE string, INITIAL_HIRE_DATE string, "
                "EMPLOYEE_ANNUAL_BASE_SALARY double, EMPLOYEE_FTE double"),
    "land_grants": ("institution string, acres_granted string, endowment_at_close_of_sales string, "
                    "acres_held_with_surface_rights string, surface_revenue_last_fiscal_year string, "
                    "acres_held_with_mineral_rights string, mineral_revenue_last_fiscal_year string"),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(actual: list[str], required: list[str], what: str) -> None:
    missing = [c for c in required if c not in actual]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str,
               required: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    ``required`` defaults to every declared column; columns outside it may be absent from the
    file and then read as NULL.
    """
    schema = schema_of(name)
    path = table_path(root, name)
    found = spark.read.parquet(path).columns
    require_columns(found, required if required is not None else schema.fieldNames(), path)
    return spark.read.schema(schema).parquet(path)
