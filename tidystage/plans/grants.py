"""Land grants: a delivered text table of acres and currency, turned into numbers.

A cell has three outcomes: a number, one of two tokens that say why there is none, or text that is
neither. The last is set aside with its place, so that a misspelt cell is seen and not taken for a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.sources.tables import read_table

UNKNOWN, NOT_APPLICABLE = "UNKNOWN", "N/A"
# An optional dollar sign, digits plain or grouped by threes, and optional decimals.
AMOUNT = r"\A\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def amount(cell: Column | str) -> Column:
    """The number that a cell holds; null if it holds anything else."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.when(c.rlike(AMOUNT), F.regexp_replace(c, "[$,]", "")).cast("double")


def names_of(columns: list[str], token: str) -> Column:
    """The columns that hold exactly ``token``, in table order."""
    return F.filter(F.array(*[F.when(F.col(c) == token, F.lit(c)) for c in columns]), lambda name: name.isNotNull())


def typed_grants(grants: DataFrame, key: str = "institution") -> DataFrame:
    """All rows, with numbers in every column but ``key`` and the columns that are unknown or don't apply."""
    columns = [c for c in grants.columns if c != key]
    return grants.select(key, *[amount(c).alias(c) for c in columns], names_of(columns, UNKNOWN).alias("unknown"),
                         names_of(columns, NOT_APPLICABLE).alias("not_applicable"))


def rejected_cells(grants: DataFrame, key: str = "institution") -> DataFrame:
    """``(key, column, text)`` of each cell that is neither a number nor a token."""
    cells = grants.unpivot([key], [c for c in grants.columns if c != key], "column", "text")
    return cells.where(~F.col("text").isin(UNKNOWN, NOT_APPLICABLE) & ~F.col("text").rlike(AMOUNT))


def land_grant_table(spark: SparkSession, root: str) -> DataFrame:
    return typed_grants(read_table(spark, root, "land_grants"))


def write_land_grants(spark: SparkSession, root: str, out_dir: str) -> None:
    """The typed table and its rejected cells as Parquet, in ``table`` and ``rejected`` under ``out_dir``."""
    grants = read_table(spark, root, "land_grants")
    typed_grants(grants).write.parquet(f"{out_dir}/table")
    rejected_cells(grants).write.parquet(f"{out_dir}/rejected")


_COLUMNS = ["acres_granted", "endowment_at_close_of_sales", "acres_held_with_surface_rights",
            "surface_revenue_last_fiscal_year", "acres_held_with_mineral_rights", "mineral_revenue_last_fiscal_year"]
_NUMBERS_SQL = ", ".join(
    f"CASE WHEN regexp_full_match({c}, '\\$?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]+)?') "
    f"THEN CAST(translate({c}, '$,', '') AS DOUBLE) END AS {c}" for c in _COLUMNS)


def _names_sql(token: str) -> str:
    cells = ", ".join(f"CASE WHEN {c} = '{token}' THEN '{c}' END" for c in _COLUMNS)
    return f"list_filter([{cells}], lambda x: x IS NOT NULL)"


LAND_GRANT_TABLE_SQL = (f"SELECT institution, {_NUMBERS_SQL}, {_names_sql(UNKNOWN)} AS unknown, "
                        f"{_names_sql(NOT_APPLICABLE)} AS not_applicable FROM land_grants")
