"""A table stored in small changes reads like one that is rewritten each time, and writes far less."""

from __future__ import annotations

import random
import tempfile

from tidystage.sinks.files import folder_bytes
from tidystage.streaming.versioned import VersionedTable

SCHEMA = "k string, v int"


def test_changes_replace_whole_keys(spark):
    table, want, rng = VersionedTable(spark, tempfile.mkdtemp() + "/t", SCHEMA, ["k"]), {}, random.Random(3)
    assert table.read().collect() == [] and table.latest() is None
    for version in range(12):
        touched = rng.sample("abcdefgh", 3)
        new = {k: [rng.randrange(9) for _ in range(rng.randrange(3))] for k in touched}
        want.update(new)
        rows = spark.createDataFrame([(k, v) for k, vs in new.items() for v in vs], SCHEMA)
        table.commit(version, rows, spark.createDataFrame([(k,) for k in touched], "k string"))
        table.commit(version, spark.createDataFrame([("a", -1)], SCHEMA))  # a replay changes nothing
        got = sorted((r.k, r.v) for r in table.read().collect())
        assert got == sorted((k, v) for k, vs in want.items() for v in vs) and table.latest() == version
    assert len(table.live()) < 8


def test_small_changes_write_little(spark):
    written = []
    for size in (1_000, 200_000):
        table = VersionedTable(spark, tempfile.mkdtemp() + "/t", SCHEMA, ["k"])
        table.commit(0, spark.range(size).selectExpr("CAST(id AS string) AS k", "1 AS v"))
        before = folder_bytes(spark, table.folder)
        table.commit(1, spark.createDataFrame([("5", 2)], SCHEMA))
        written.append(folder_bytes(spark, table.folder) - before)
        assert table.read().where("v = 2").count() == 1 and table.read().count() == size
    assert written[1] <= written[0] + 100
