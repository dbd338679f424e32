"""CSV input: headed, quoted files read the way spreadsheet tools write them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidystage.functions.text import DEFAULT_NA_TOKENS, sentinel_to_null

# Cell forms of whole numbers and of decimal numbers used to infer column types.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RAW_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": None, "emptyValue": "", "mode": "FAILFAST", "enforceSchema": "false"}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, header names kept exactly; empty cells are empty strings."""
    header = spark.read.options(header="true", quote='"', escape='"', multiLine="true").csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header])
    opts = {k: v for k, v in RAW_READ.items() if v is not None}
    return spark.read.schema(schema).options(**opts).csv(path)


def infer_types(df: DataFrame) -> DataFrame:
    """Give each text column the narrowest type its non-NULL cells fit: bigint, double or text.

    One aggregation pass decides all columns at once.
    """
    checks = []
    for c in df.columns:
        col = F.col(c)
        checks.append(F.bool_and(F.coalesce(col.rlike(INTEGER_TEXT), F.lit(True))).alias(f"i{len(checks)}"))
        checks.append(F.bool_and(F.coalesce(col.rlike(DECIMAL_TEXT), F.lit(True))).alias(f"d{len(checks) - 1}"))
    flags = df.agg(*checks).first()
    out = []
    for i, c in enumerate(df.columns):
        is_int, is_dec = flags[2 * i], flags[2 * i + 1]
        if is_int:
            out.append(F.col(c).cast("bigint").alias(c))
        elif is_dec:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def csv_scan(spark: SparkSession, path: str, na_tokens: Iterable[str] = DEFAULT_NA_TOKENS,
             infer: bool = True) -> DataFrame:
    """Read a headed, quoted CSV: cells equal to an NA token become NULL, then (optionally)
    column types are inferred from the remaining cells. White space is kept."""
    raw = read_text_csv(spark, path)
    tokens = list(na_tokens)
    cleaned = raw.select(*[sentinel_to_null(F.col(c), tokens).alias(c) for c in raw.columns])
    return infer_types(cleaned) if infer else cleaned
