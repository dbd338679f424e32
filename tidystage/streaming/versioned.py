"""A keyed table that is changed in small steps and stored as a few folders of rows.

A change is written as its own rows only. The newest rows of a key replace all older ones when the table
is read. To keep the folders few, a change also takes up the folders before it that are no larger than
what it already holds, so sizes at least double from one folder to the one before it: what a small change
writes doesn't grow with the table, and each row is rewritten about as often as the table has doubled.

Nothing is overwritten. A folder counts once an empty file in ``_committed`` names it and the versions it
covers, so readers see whole changes only, and a change that runs again after it was committed does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.sinks.files import folder_bytes, list_files, make_file


class Stored(NamedTuple):
    """A folder with the changes ``since`` to ``version``."""

    version: int
    since: int
    name: str


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]):
        self.spark, self.folder, self.schema, self.keys = spark, folder.rstrip("/"), schema, list(keys)

    def _committed(self) -> list[Stored]:
        names = (m.rsplit("/", 1)[-1] for m in list_files(self.spark, f"{self.folder}/_committed/*"))
        return sorted(Stored(*map(int, name.split("-")[:2]), name) for name in names)

    def live(self) -> list[Stored]:
        """The folders that make up the table, newest first; others are no longer needed by new readers."""
        kept: list[Stored] = []
        for stored in reversed(self._committed()):
            if not kept or stored.version < kept[-1].since:
                kept.append(stored)
        return kept

    def latest(self) -> int | None:
        live = self.live()
        return live[0].version if live else None

    def _rows(self, folders: list[Stored]) -> DataFrame:
        """The newest rows of every key in ``folders``, with their version and whether they only say that it has none."""
        rows = (self.spark.read.schema(f"{self.schema}, _version bigint, _gone boolean")
                .parquet(*[f"{self.folder}/{s.name}" for s in folders]))
        if len(folders) == 1:
            return rows
        newest = F.max("_version").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where("_version = _newest").drop("_newest")

    def read(self) -> DataFrame:
        live = self.live()
        if not live:
            return self.spark.createDataFrame([], self.schema)
        return self._rows(live).where("NOT _gone").drop("_version", "_gone")

    def commit(self, version: int, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace all rows of the keys in ``rows`` by these; keys only in ``touched`` lose theirs."""
        live = self.live()
        if live and version <= live[0].version:
            return
        columns = self.spark.createDataFrame([], self.schema).columns
        change = rows.select(*columns, F.lit(False).alias("_gone"))
        if touched is not None:
            gone = touched.select(*self.keys).distinct().join(rows.select(*self.keys), self.keys, "left_anti")
            change = change.unionByName(gone.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
        new = self._write(version, version, change.withColumn("_version", F.lit(version).cast("bigint")))
        size, older = folder_bytes(self.spark, f"{self.folder}/{new.name}"), []
        for stored in live:
            held = folder_bytes(self.spark, f"{self.folder}/{stored.name}")
            if held > size:
                break
            size, older = size + held, [*older, stored]
        if older:
            merged = self._rows([new, *older])
            new = self._write(version, older[-1].since, merged if len(older) < len(live) else merged.where("NOT _gone"))
        make_file(self.spark, f"{self.folder}/_committed/{new.name}")

    def _write(self, version: int, since: int, rows: DataFrame) -> Stored:
        stored = Stored(version, since, f"{version}-{since}-{uuid.uuid4().hex}")
        rows.write.parquet(f"{self.folder}/{stored.name}")
        return stored
