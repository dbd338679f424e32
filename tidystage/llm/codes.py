"""Vectors compressed to one byte for each of their parts, by codebooks of typical parts.

The nearest codebook entry is found by equal-average search: entries are sorted by the sum of their
components, and a part looks at those with sums closest to its own first. The squared gap between two
sums, over the number of components, is never more than the squared distance, so the search ends once
that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidystage.llm.vectors import matrix, moved_to_means, starting_vectors, whole_vectors
from tidystage.session import cut_lineage

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
_FAR = 1 << 40


def nearest_by_sums(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry, the first of equally near ones, for each part.

    ``x`` is (n, parts, width), ``entries`` (parts, k, width).
    """
    n, parts, width = x.shape
    k = entries.shape[1]
    sums = entries.sum(2)
    order = np.argsort(sums, axis=1, kind="stable")
    # Sorted sums of all parts in one row, with an entry out of reach at both ends of each part.
    line = np.pad(np.take_along_axis(sums, order, 1), ((0, 0), (1, 1)), constant_values=((0, 0), (-_FAR, _FAR))).ravel()
    index = np.pad(order, ((0, 0), (1, 1))).ravel()
    sorted_entries = np.pad(np.take_along_axis(entries, order[:, :, None], 1), ((0, 0), (1, 1), (0, 0))).reshape(-1, width)
    own = x.sum(2)
    right = np.stack([np.searchsorted(np.sort(sums[p]), own[:, p]) for p in range(parts)], 1) + 1 + np.arange(parts) * (k + 2)
    x, own, right = x.reshape(-1, width), own.ravel(), right.ravel()
    left, part = right - 1, np.arange(n * parts)
    best, at = np.full(n * parts, np.iinfo(np.int64).max), np.zeros(n * parts, np.int64)
    while True:
        below, above = own - line[left], line[right] - own
        gap = np.minimum(below, above)
        # In floating point, with some room: a look too many changes nothing.
        within = (gap < _FAR // 2) & (gap.astype(float) ** 2 <= best[part].astype(float) * width * (1 + 1e-9))
        if not within.all():
            x, own, left, right, part, below, above = (a[within] for a in (x, own, left, right, part, below, above))
        if not len(part):
            return at.reshape(n, parts), best.reshape(n, parts)
        down = below <= above
        look = np.where(down, left, right)
        left, right = left - down, right + ~down
        distance = ((x - sorted_entries[look]) ** 2).sum(1)
        closer = (distance < best[part]) | (distance == best[part]) & (index[look] < at[part])
        best[part[closer]], at[part[closer]] = distance[closer], index[look[closer]]


def vector_codes(df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
                 entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every usable vector of ``df``.

    Each component becomes floor(256 x); vectors are cut into ``parts`` equal parts. A part's codebook
    starts as that part of the vectors with the smallest ids and moves to the means of the nearest parts
    ``rounds`` times. ``code`` has two hex digits, an entry's number, for each part; ``error`` is the squared
    distance to the entries, and ``label_error`` its sum over the rows of one label.

    Vectors that are null or hold null, infinite or huge (2^18 and more) components are left out, and so
    are those that differ in length from the usable vector of the smallest id. Repeated rows count as
    often as they stand there, but an id starts only one entry. Rows without an id are coded too.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits tell at most 256 entries apart")
    usable = whole_vectors(df.select(id, vector, label), vector, SCALE, F.size(vector) % parts == 0)
    shortest = usable.where(F.col(id).isNotNull()).select(F.min_by(F.size(vector), F.struct(id, F.size(vector)))).first()[0]
    vectors = usable.where(F.size(vector) == F.lit(shortest))
    starts = starting_vectors(vectors, id, vector, F.col(id), entries)
    books = np.array(starts, np.int64).reshape(len(starts), parts, -1 if starts else 1).transpose(1, 0, 2)
    for _ in range(rounds if starts else 0):
        books = moved_to_means(vectors, vector, books, nearest_by_sums)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, distance = nearest_by_sums(matrix(batch, vector, parts), books)
                digits = at.astype(np.uint8).tobytes().hex()
                codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([batch.column(id), batch.column(label), pa.array(codes, pa.string()),
                                                  pa.array(distance.sum(1))], [id, label, "code", "error"])

    schema = StructType([df.schema[id], df.schema[label], StructField("code", StringType()), StructField("error", LongType())])
    coded = cut_lineage(vectors.mapInArrow(encode, schema))
    totals = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    told = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col(label).eqNullSafe(F.col("_label")))
            .select(id, "code", "error", "label_error", F.lit(told).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, with their errors."""
    return vector_codes(spark.read.parquet(f"{root}/embeddings.parquet"))
