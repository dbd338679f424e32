"""Rows of a histogram in a seeded random order, made where they are needed instead of being sorted.

A keyed permutation maps every position of the shuffled order to one cell of the unshuffled one, and
a search in the running counts finds that cell's record. Each task thus makes its own stretch of the
order, with no sort and no shuffle, and the first rows of the order are simply its first positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidystage.session import shuffle_partitions

ROUNDS = 6
CELLS_PER_TASK = 4_000_000


def permuted(positions: np.ndarray, n: int, seed: int | str) -> np.ndarray:
    """Where a seeded permutation of 0 to ``n`` - 1 takes each of ``positions``.

    A Feistel network permutes the next even power of two; positions that leave the range are sent
    through it again until they return.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask, down = (np.uint64(1) << half) - np.uint64(1), np.uint64(64) - half
    keys = [int.from_bytes(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:8]) for i in range(ROUNDS)]
    out, away = positions.astype(np.uint64), np.arange(len(positions))
    while len(away):
        left, right = out[away] >> half, out[away] & mask
        for key in keys:
            z = (right ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
            z = (z ^ (z >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (z >> down)
        moved = left << half | right
        out[away] = moved
        away = away[moved >= n]
    return out.astype(np.int64)


def shuffled_counts(records: DataFrame, count: str, columns: Sequence[str], seed: int | str, first: int | None = None,
                    position: str = "_position") -> DataFrame:
    """``columns`` of each record ``count`` times, in a seeded random order, with the ``position`` in it.

    ``first`` keeps only that many rows. Rows stand in order within and across partitions. The records
    are collected and sent to every task, so check their number before; what they stand for may be of
    any size. Null and negative counts count as zero.
    """
    spark = records.sparkSession
    rows = records.where(F.col(count) > 0).select(*columns, count).orderBy(*columns, count).toArrow()
    ends = np.cumsum(rows.column(count).to_numpy())
    total = int(ends[-1]) if len(ends) else 0
    wanted, told = total if first is None else min(first, total), rows.select(columns).combine_chunks()
    schema = StructType([*[records.schema[c] for c in columns], StructField(position, LongType())])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = batch.column("id").to_numpy()
                record = np.searchsorted(ends, permuted(at, total, seed), side="right")
                made = told.take(pa.array(record)).append_column(position, batch.column("id")).combine_chunks()
                yield from made.to_batches()

    tasks = max(shuffle_partitions(spark), -(-wanted // CELLS_PER_TASK))
    return spark.range(0, wanted, 1, tasks).mapInArrow(make, schema)
