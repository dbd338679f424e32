"""Parallel scan of dBASE attribute tables (the ``.dbf`` part of a raster's attribute table).

The decoder reads the header and field descriptors, skips records marked deleted, and turns
``C`` (text), ``N``/``F`` (numbers), ``D`` (dates) and ``L`` (logical) fields into values. Records have
a fixed length, so a large table is cut into byte ranges that separate tasks read.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidystage.sinks.files import open_input, qualified
from tidystage.sources.files import found_files, scan_files
from tidystage.sources.xlsx import _convert

#: Larger tables are read in ranges of this many bytes.
RANGE_BYTES = 32 << 20


def read_dbf(data: bytes, encoding: str = "latin-1") -> tuple[list[str], list[list]]:
    """``(field names, records)`` of a dBASE table, deleted records left out."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    return _decode(data[:header_len], data[header_len:header_len + n_records * record_len], encoding)


def read_range(path: str, start: int, end: int) -> tuple[bytes, bytes]:
    """A table's header, and its records that begin in the bytes from ``start`` to ``end`` of the file."""
    with open_input(path) as f:
        n_records, header_len, record_len = struct.unpack("<IHH", f.read_at(12, 0)[4:])
        first, last = (min(n_records, max(0, -((header_len - at) // record_len))) for at in (start, end))
        return f.read_at(header_len, 0), f.read_at((last - first) * record_len, header_len + first * record_len)


def _decode(header: bytes, body: bytes, encoding: str = "latin-1") -> tuple[list[str], list[list]]:
    header_len, record_len = struct.unpack("<HH", header[8:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and header[pos] != 0x0D:
        desc = header[pos:pos + 32]
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii").strip()
        fields.append((name, chr(desc[11]), desc[16], desc[17]))
        pos += 32
    out = []
    for start in range(0, len(body), record_len):
        rec = body[start:start + record_len]
        if len(rec) < record_len or rec[:1] == b"*":
            continue
        off = 1
        values = []
        for name, kind, length, _dec in fields:
            raw = rec[off:off + length]
            off += length
            values.append(_field_value(raw, kind, encoding))
        out.append(values)
    return [f[0] for f in fields], out


def _field_value(raw: bytes, kind: str, encoding: str):
    text = raw.decode(encoding)
    if kind in ("N", "F"):
        t = text.strip().replace("\x00", "")
        if not t or set(t) <= {"*", "?"}:
            return None
        return int(t) if t.lstrip("+-").isdigit() else float(t)
    if kind == "D":
        t = text.strip()
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:8])) if t.strip("0") else None
    if kind == "L":
        t = text.strip().upper()
        return True if t in ("T", "Y") else False if t in ("F", "N") else None
    return text.rstrip(" \x00")


def dbf_scan(spark: SparkSession, folder: str, columns: StructType, glob: str = "*.dbf",
             range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per kept record of each file: ``path``, ``row_no`` (kept records from 0 in file
    order), then ``columns`` looked up by field name. Tables over ``range_bytes`` are read by several tasks."""
    schema = StructType([StructField("path", StringType()), StructField("row_no", IntegerType()),
                         *columns.fields])

    def rows(names: list[str], recs: list[list], first: int = 0) -> pd.DataFrame:
        where = {n: i for i, n in enumerate(names)}
        missing = [f.name for f in columns.fields if f.name not in where]
        if missing:
            raise ValueError(f"dBASE table lacks field(s): {missing}")
        out = {"row_no": list(range(first, first + len(recs)))}
        for f in columns.fields:
            i = where[f.name]
            out[f.name] = pd.Series([_convert(r[i], f.dataType) for r in recs], dtype=object)
        return pd.DataFrame(out)

    small = scan_files(spark, folder, glob, schema, lambda data: rows(*read_dbf(data)), range_bytes)
    large = found_files(spark, folder, glob).where(f"length > {range_bytes}").select("path", "length").collect()
    if not large:
        return small
    base = qualified(spark, folder).rstrip("/") + "/"
    ranges = [(f.path, start, start + range_bytes) for f in large for start in range(0, f.length, range_bytes)]
    tasks = spark.range(0, len(ranges), 1, len(ranges))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                header, body = read_range(*ranges[i])
                marks = np.frombuffer(body, np.uint8)[::struct.unpack("<H", header[10:12])[0]]
                yield pd.DataFrame({"id": [i], "kept": [int((marks != ord("*")).sum())]})

    kept = dict(map(tuple, tasks.mapInPandas(count, "id long, kept long").collect()))
    firsts: list[int] = []  # the row number with which each range begins
    for _, parts in groupby(range(len(ranges)), lambda i: ranges[i][0]):
        sizes = [kept[i] for i in parts]
        firsts += [0, *np.cumsum(sizes[:-1]).tolist()]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                found = rows(*_decode(*read_range(*ranges[i])), firsts[i])
                found.insert(0, "path", ranges[i][0].removeprefix(base))
                yield found

    return small.union(tasks.mapInPandas(read, schema))
