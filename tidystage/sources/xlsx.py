"""Parallel scan of workbooks: the first sheet of each, its first row as header."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from tidystage.sources.files import scan_files
from tidystage.sources.xlsx_codec import read_first_sheet


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return value if isinstance(value, str) else str(value)
    if isinstance(dtype, (DoubleType,)):
        return float(value)
    if isinstance(dtype, (LongType, IntegerType)):
        f = float(value)
        if not f.is_integer():
            raise ValueError(f"not a whole number: {value!r}")
        return int(f)
    if isinstance(dtype, BooleanType):
        return bool(value)
    if isinstance(dtype, DateType):
        return value.date() if isinstance(value, dt.datetime) else value
    if isinstance(dtype, TimestampType):
        return value
    return value


def xlsx_scan(spark: SparkSession, folder: str, columns: StructType, glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of each workbook: ``path``, ``row_no`` (from 1), then ``columns``
    looked up by header name (a missing header fails the scan)."""
    schema = StructType([StructField("path", StringType()), StructField("row_no", IntegerType()),
                         *columns.fields])

    def decode(data: bytes) -> pd.DataFrame:
        header, rows = read_first_sheet(data)
        where = {h: i for i, h in enumerate(header)}
        missing = [f.name for f in columns.fields if f.name not in where]
        if missing:
            raise ValueError(f"workbook lacks header(s): {missing}")
        out = {"row_no": list(range(1, len(rows) + 1))}
        for f in columns.fields:
            i = where[f.name]
            out[f.name] = pd.Series([_convert(r[i], f.dataType) for r in rows], dtype=object)
        return pd.DataFrame(out)

    return scan_files(spark, folder, glob, schema, decode)
