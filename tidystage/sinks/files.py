"""File-system helpers.

Driver-side helpers go through Hadoop's ``FileSystem`` of the session, so they work on any
storage Spark writes to, and only move metadata (renames, listings), never data. Executor-side
helpers use ``pyarrow.fs`` and write each file under a temporary name first, then move it into
place, so a retried task never leaves a partial or duplicate file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p) or []
    return sorted(s.getPath().toString() for s in found if s.isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file. On a checksummed local file system only the data file moves; its
    checksum sidecar stays behind with the staging folder."""
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    if fs.getClass().getName().endswith("LocalFileSystem"):
        fs = fs.getRawFileSystem()
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def make_file(spark: SparkSession, path: str) -> None:
    """An empty new file; raises if there is one."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def scratch_name(path: str, tag: str) -> str:
    return f"{path.rstrip('/')}.{tag}-{uuid.uuid4().hex[:10]}"


def write_bytes_atomically(path: str, data: bytes) -> None:
    write_chunks_atomically(path, [data])


def write_chunks_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Write ``chunks`` to ``path`` from an executor: temporary name, then move into place."""
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    if inner.startswith("file:"):
        inner = inner[len("file:"):]
    parent = inner.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{inner.rsplit('/', 1)[-1]}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        for chunk in chunks:
            out.write(chunk)
    filesystem.move(tmp, inner)


def open_input(path: str):
    """A file opened for reads at any position, from an executor."""
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    if inner.startswith("file:"):
        inner = inner[len("file:"):]
    return filesystem.open_input_file(inner)


def read_bytes(path: str) -> bytes:
    with open_input(path) as f:
        return f.read()
