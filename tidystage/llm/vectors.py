"""Whole-number vectors, and rounds that move reference vectors to the means of those nearest to them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components from this size on count as not finite, as their squared distances would leave 64 bits.
HUGE = float(1 << 18)

#: From vectors (n, parts, width) and entries (parts, k, width): the nearest entry of each part and its squared distance.
Nearest = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def whole_vectors(df: DataFrame, vector: str, scale: int, usable: Column | None = None) -> DataFrame:
    """``df`` with ``vector`` times ``scale``, each component rounded down to an integer.

    Rows go whose vector is null, empty or not ``usable``, or has a component that is null, not finite
    or ``HUGE``.
    """
    plain = F.forall(vector, lambda x: F.coalesce(F.abs(x) < HUGE, F.lit(False)))
    return (df.where((F.size(vector) > 0) & plain & (F.lit(True) if usable is None else usable))
            .withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))))


def matrix(batch: pa.RecordBatch, column: str, parts: int = 1) -> np.ndarray:
    """The vectors of a batch as (rows, parts, width)."""
    return batch.column(column).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)


def starting_vectors(vectors: DataFrame, id: str, vector: str, order: Column, count: int) -> list[list[int]]:
    """The vectors of the first ``count`` ids in ``order``; of several vectors with one id, the least."""
    ids = [r[0] for r in vectors.where(F.col(id).isNotNull()).select(id).distinct().orderBy(order).limit(count).collect()]
    found = dict(vectors.where(F.col(id).isin(ids)).groupBy(id).agg(F.min(vector)).collect()) if ids else {}
    return [found[i] for i in ids]


def moved_to_means(vectors: DataFrame, vector: str, entries: np.ndarray, nearest: Nearest) -> np.ndarray:
    """``entries`` (parts, k, width), each replaced by the mean, rounded down, of the parts nearest to it.

    Entries that nothing is nearest to stay. Tasks add up their own vectors, so that a sum and a count
    for each component are all that is shuffled and collected.
    """
    parts, k, width = entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * k, np.int64), np.zeros((parts * k, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch, vector, parts)
                at = (nearest(x, entries)[0] + np.arange(parts) * k).ravel()
                order = np.argsort(at, kind="stable")
                used, firsts = np.unique(at[order], return_index=True)
                counts[used] += np.diff(np.r_[firsts, len(at)])
                sums[used] += np.add.reduceat(x.reshape(-1, width)[order], firsts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used * width, width) + np.tile(np.arange(width), len(used))),
                                          pa.array(np.repeat(counts[used], width)), pa.array(sums[used].ravel())],
                                         ["place", "n", "total"])

    moved = entries.copy().ravel()
    totals = (vectors.select(vector).mapInArrow(add_up, "place long, n long, total long")
              .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    for place, n, total in totals.collect():
        moved[place] = total // n
    return moved.reshape(entries.shape)
