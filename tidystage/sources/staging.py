"""Staged copies of named CSV sources, replaced only by complete new ones.

``<raw>/<name>_nyt`` holds one folder per copy. A copy is written under a new name, read back and
checked, and then published by an empty marker file whose number is one above the last. Readers
take the copy with the highest number, so a download that fails or breaks off leaves the earlier
copy in use, and a job that still reads the earlier copy is not disturbed.
"""

from __future__ import annotations

import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidystage.sinks.csv import CSV_WRITE
from tidystage.sinks.files import list_files, make_file, qualified, write_bytes_atomically
from tidystage.sources.csv import read_text_csv
from tidystage.sources.tables import require_columns

#: Downloads are cut into parts of about this size, which later jobs read side by side.
PART_BYTES = 64 << 20
#: Most records in a file of a copy that Spark writes. A record may span lines, so one task reads a whole file.
PART_RECORDS = 500_000


def read_url(url: str) -> Iterator[bytes]:
    """What a web address holds, a few megabytes at a time; raises if the answer breaks off."""
    with urllib.request.urlopen(url, timeout=60) as response:
        missing = int(response.headers.get("Content-Length") or 0)
        while chunk := response.read(4 << 20):
            missing -= len(chunk)
            yield chunk
        if missing > 0:
            raise OSError(f"{url} broke off {missing} bytes before its end")


def _record_end(text: bytes, last: bool) -> int:
    """Where the first (or last) record of ``text`` ends; 0 if none does. Line ends within quotes don't count."""
    end = text.rfind(b"\n") if last else text.find(b"\n")
    while end >= 0 and text.count(b'"', 0, end) % 2:
        end = text.rfind(b"\n", 0, end) if last else text.find(b"\n", end + 1)
    return end + 1


def headed_parts(chunks: Iterable[bytes], size: int = PART_BYTES) -> Iterator[bytes]:
    """A headed CSV body in parts of about ``size`` bytes, cut between records, each with the header."""
    header, rest, parts = b"", b"", 0
    for chunk in chunks:
        rest += chunk
        if not header and (end := _record_end(rest, last=False)):
            header, rest = rest[:end], rest[end:]
        if header and len(rest) >= size and (end := _record_end(rest, last=True)):
            yield header + rest[:end]
            rest, parts = rest[end:], parts + 1
    if not header and not rest:
        raise ValueError("the source is empty")
    if rest.count(b'"') % 2:
        raise ValueError("the source ends within a quoted cell")
    if rest or not parts:
        yield header + rest


def download(spark: SparkSession, url: str, folder: str, read: Callable[[str], Iterable[bytes]] = read_url,
             part_bytes: int = PART_BYTES) -> str:
    """Copy a web file, byte for byte, into a new folder below ``folder`` from one task; returns that folder.

    A repeated task starts another folder, so that parts of a broken attempt never mix with its own.
    """
    base = qualified(spark, folder)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = []
            for address in batch.column("url").to_pylist():
                copies.append(f"{base}/{uuid.uuid4().hex}")
                for i, part in enumerate(headed_parts(read(address), part_bytes)):
                    write_bytes_atomically(f"{copies[-1]}/part-{i:05d}.csv", part)
            yield pa.RecordBatch.from_arrays([pa.array(copies, pa.string())], ["copy"])

    return spark.createDataFrame([(url,)], "url string").mapInArrow(copy, "copy string").first()[0]


def _markers(spark: SparkSession, folder: str) -> list[str]:
    return [path.rsplit("/", 1)[1] for path in list_files(spark, f"{folder}/_published/*")]


def staged_copy(spark: SparkSession, raw_dir: str, name: str) -> str:
    """The folder of the latest published copy of a source; raises if there is none."""
    folder = f"{raw_dir.rstrip('/')}/{name}_nyt"
    markers = _markers(spark, folder)
    if not markers:
        raise FileNotFoundError(f"source {name} has never been staged under {raw_dir}")
    return f"{folder}/{markers[-1].split('.')[1]}"


def stage_sources(spark: SparkSession, sources: Mapping[str, str], raw_dir: str,
                  read: Callable[[str], Iterable[bytes]] = read_url,
                  columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Copy each named CSV source into the raw area and report what happened.

    Web addresses are downloaded through ``read``; other locations are read by Spark. ``columns`` names
    columns that a source must have. A source that can't be read, written or used is reported with its
    error, keeps its earlier copy and doesn't stop the others. Returns one row per source:
    ``(name, rows, error)``, with ``rows`` counted from the new copy.
    """
    report = []
    for name, uri in sources.items():
        folder = f"{raw_dir.rstrip('/')}/{name}_nyt"
        try:
            if uri.startswith(("http://", "https://")):
                copy = download(spark, uri, folder, read)
            else:
                copy = f"{folder}/{uuid.uuid4().hex}"
                read_text_csv(spark, uri).write.options(**CSV_WRITE, maxRecordsPerFile=PART_RECORDS).csv(copy)
            staged = read_text_csv(spark, copy)
            require_columns(staged.columns, list((columns or {}).get(name, [])), uri)
            rows = staged.count()
            number = max([int(m.split(".")[0]) for m in _markers(spark, folder)], default=0) + 1
            make_file(spark, f"{folder}/_published/{number:010d}.{copy.rsplit('/', 1)[1]}")
            report.append((name, rows, None))
        except Exception as exc:  # reported per source; the remaining sources still run
            report.append((name, None, (str(exc).strip().splitlines() or [type(exc).__name__])[0]))
    return spark.createDataFrame(report, "name string, rows bigint, error string")
