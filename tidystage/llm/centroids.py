"""Vectors grouped around centroids, with nearest centroids found through Walsh-Hadamard coefficients.

The transform keeps distances: squared differences of all coefficients add up to the squared distance
times the number of components. Sums over the first, coarse coefficients never exceed that. So each
vector first measures its whole distance to the centroid that looks nearest on the coarse ones; then
coefficients are added from coarse to fine, and a centroid drops out once its sum exceeds that distance.
All arithmetic is on integers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidystage.llm.vectors import matrix, moved_to_means, starting_vectors, whole_vectors
from tidystage.session import cut_lineage

SCALE = 64
SIZE = 64
CLUSTERS = 16
ROUNDS = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, by rising number of sign changes; the length is a power of two."""
    size = x.shape[-1]
    signs = np.eye(size, dtype=np.int64)
    both = np.concatenate([x, signs])
    half = 1
    while half < size:
        pairs = both.reshape(len(both), -1, 2, half)
        both = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(both), size)
        half *= 2
    changes = (np.diff(both[len(x):], axis=0) != 0).sum(0)
    return both[:len(x), np.argsort(changes)]


def nearest_by_coefficients(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry, the first of equally near ones, for each vector.

    ``x`` is (n, 1, size), ``entries`` (1, k, size).
    """
    n, _, size = x.shape
    k = entries.shape[1]
    mine, theirs = hadamard(x[:, 0]), hadamard(entries[0])
    steps = [0, *(1 << np.arange(min(2, size.bit_length() - 1), size.bit_length())).tolist()]
    sums = ((mine[:, None, :steps[1]] - theirs[None, :, :steps[1]]) ** 2).sum(2)
    bound = ((mine - theirs[sums.argmin(1)]) ** 2).sum(1)
    vector, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[vector, entry]
    for first, last in zip(steps[1:], steps[2:]):
        sums = sums + ((mine[vector, first:last] - theirs[entry, first:last]) ** 2).sum(1)
        left = sums <= bound[vector]
        vector, entry, sums = vector[left], entry[left], sums[left]
    order = np.lexsort((entry, sums, vector))
    first = order[np.r_[True, vector[order[1:]] != vector[order[:-1]]][:len(order)]]
    return entry[first].reshape(n, 1), (sums[first] // size).reshape(n, 1)


def vector_clusters(df: DataFrame, id: str = "vec_id", vector: str = "embedding", size: int = SIZE, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """``id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` for every usable vector.

    Each component becomes floor(64 x). Centroids start as the vectors whose ids, after ``seed`` and a
    colon, have the smallest SHA-256 values, and move to the means of their vectors ``rounds`` times.
    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all.

    Left out are vectors that are null, have not exactly ``size`` components (a power of two), or hold
    null, infinite or huge (2^18 and more) ones. Repeated rows count as often as they stand there, but an
    id starts only one centroid. Rows without an id are grouped too.
    """
    vectors = whole_vectors(df.select(id, vector), vector, SCALE, F.size(vector) == size)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256)
    centroids = np.array(starting_vectors(vectors, id, vector, chance, clusters), np.int64).reshape(1, -1, size)
    for _ in range(rounds if centroids.size else 0):
        centroids = moved_to_means(vectors, vector, centroids, nearest_by_coefficients)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, distance = nearest_by_coefficients(matrix(batch, vector), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(id), pa.array(at[:, 0].astype(np.int32)), pa.array(distance[:, 0])],
                                                 [id, "cluster", "distance"])

    schema = StructType([df.schema[id], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    assigned = cut_lineage(vectors.mapInArrow(assign, schema))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each cluster
    rows = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(centroids[0].tolist()) if i in inertia]
    totals = df.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 16 clusters, with their distances from the centroids."""
    return vector_clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
