"""Workbook output, written on the executors.

Each workbook is one group of an ``applyInArrow`` call: the group's rows are encoded into a
workbook by a task and written under a temporary name, then moved into place, so retried
tasks never leave partial files. A sheet holds at most 1,048,576 rows, which bounds the size
of any group written this way.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystage.sinks.files import qualified
from tidystage.session import cut_lineage
from tidystage.sources.xlsx_codec import write_workbook

MANIFEST = "file string, rows bigint"


def _encode(table: pa.Table, columns: list[str], order_by: Sequence[str]) -> tuple[list[str], list]:
    if order_by:
        table = table.sort_by([(c, "ascending") for c in order_by])
    data = table.select(columns).to_pylist()
    return columns, [[row[c] for c in columns] for row in data]


def workbook_fanout_sink(df: DataFrame, out_dir: str, prefix: str, key: str = "sample_id",
                         order_by: Sequence[str] = ()) -> DataFrame:
    """One workbook ``<prefix>_<k>.xlsx`` per value ``k`` of ``key`` holding that group's rows
    (without the key) under a header row, sorted by ``order_by``. Columns whose names start
    with ``_`` are not written. All files are written before this returns; the stored manifest
    ``(key, file, rows)`` may be read any number of times."""
    base = qualified(df.sparkSession, out_dir)
    columns = [c for c in df.columns if c != key and not c.startswith("_")]
    key_type = df.schema[key].dataType.simpleString()

    def write(table: pa.Table) -> pa.Table:
        k = table.column(key)[0].as_py()
        header, rows = _encode(table, columns, order_by)
        name = f"{prefix}_{k}.xlsx"
        from tidystage.sinks.files import write_bytes_atomically
        write_bytes_atomically(f"{base}/{name}", write_workbook(header, rows))
        return pa.table({key: pa.array([k], type=table.schema.field(key).type),
                         "file": [name], "rows": pa.array([len(rows)], type=pa.int64())})

    return cut_lineage(df.groupBy(key).applyInArrow(write, f"{key} {key_type}, {MANIFEST}"))


def write_workbook_table(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> dict:
    """Write a whole (capped) table as one workbook at ``path``; returns ``{file, rows}``.

    The table goes to one task, so it must fit a sheet; ``order_by`` columns fix the row order,
    and columns whose names start with ``_`` are not written.
    """
    target = qualified(df.sparkSession, path)
    columns = [c for c in df.columns if not c.startswith("_")]

    def write(table: pa.Table) -> pa.Table:
        header, rows = _encode(table, columns, order_by)
        from tidystage.sinks.files import write_bytes_atomically
        write_bytes_atomically(target, write_workbook(header, rows))
        return pa.table({"file": [target.rsplit("/", 1)[-1]], "rows": pa.array([len(rows)], type=pa.int64())})

    grouped = df.withColumn("_one", F.lit(0)).groupBy("_one")
    out = grouped.applyInArrow(lambda t: write(t.drop(["_one"])), MANIFEST).collect()
    if not out:
        from tidystage.sinks.files import write_bytes_atomically
        write_bytes_atomically(target, write_workbook(columns, []))
        return {"file": target.rsplit("/", 1)[-1], "rows": 0}
    return out[0].asDict()
