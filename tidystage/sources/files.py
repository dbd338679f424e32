"""Scans of whole files decoded on the executors (workbooks, dBASE tables).

``binaryFile`` lists the files and gives each task whole files; a decoder turns one file's
bytes into rows, so parallelism is one file per task slot.
Paths are reported relative to the scanned folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidystage.sinks.files import qualified


def found_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Files under ``folder`` matching ``glob``; their ``content`` is read only where it is selected."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder))


def scan_files(spark: SparkSession, folder: str, glob: str, schema: StructType,
               decode: Callable[[bytes], pd.DataFrame], most_bytes: int | None = None) -> DataFrame:
    """Decode every file under ``folder`` matching ``glob``, or those of up to ``most_bytes``; ``decode`` returns
    the file's rows (without ``path``); the result has ``path`` first, then the columns of ``schema``."""
    base = qualified(spark, folder).rstrip("/") + "/"
    files = found_files(spark, folder, glob)
    if most_bytes is not None:
        files = files.where(F.col("length") <= most_bytes)
    files = files.select("path", "content")
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode(bytes(content))
                rel = path[len(base):] if path.startswith(base) else path
                rows.insert(0, "path", rel)
                yield rows[names]

    return files.mapInPandas(run, schema)
