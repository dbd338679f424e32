"""Vector codes and clusters equal those of plain loops over all entries."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tidystage.llm.centroids import nearest_by_coefficients, vector_clusters
from tidystage.llm.codes import nearest_by_sums, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster int"


def table(spark, count, size=64, seed=1):
    """Vectors made up for the test: close groups, ties, repeats, and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(7)]
    rows = [(i * 3 % 1009, [float(np.float32(c + rng.gauss(0, 0.1))) for c in centres[min(i % 12, 6)]], i % 3 or None, "x", 1)
            for i in range(count)]
    rows += [(2000 + i, [rng.choice([-0.5, 0.25, 0.5]) for _ in range(size)], 5, "x", 1) for i in range(60)]
    rows += rows[:9]
    bad = [None, [], [None] * size, [0.1] * (size - 1) + [math.nan], [0.1] * (size - 1) + [math.inf], [0.5] * (size // 2), [1e30] * size]
    rows += [(3000 + i, v, 1, "x", 1) for i, v in enumerate(bad)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5), [r for r in rows if r[0] < 3000]


def nearest(x, entries):
    return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(entries))


def moved(vectors, entries):
    groups = defaultdict(list)
    for x in vectors:
        groups[nearest(x, entries)[1]].append(x)
    return [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(entries)]


def sha(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


@pytest.mark.parametrize("count", [0, 20, 300])
def test_codes(spark, count):
    df, rows = table(spark, count)
    whole = {(i, tuple(v)): [math.floor(256 * x) for x in v] for i, v, *_ in rows}
    vectors = [whole[i, tuple(v)] for i, v, *_ in rows]
    starts = [v for _, v in sorted({i: w for (i, _), w in whole.items()}.items())][:64]
    codes, errors, books = [""] * len(rows), [0] * len(rows), []
    for p in range(0, 64, 4):
        parts, entries = [v[p:p + 4] for v in vectors], [v[p:p + 4] for v in starts]
        for _ in range(2):
            entries = moved(parts, entries)
        for i, x in enumerate(parts):
            distance, at = nearest(x, entries)
            codes[i], errors[i] = codes[i] + f"{at:02x}", errors[i] + distance
        books += [c for e in entries for c in e]
    by_label = defaultdict(int)
    for r, e in zip(rows, errors):
        by_label[r[2]] += e
    want = [(r[0], c, e, by_label[r[2]], sha(books)) for r, c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, vector_codes(df).collect())) == sorted(want)


@pytest.mark.parametrize("count", [0, 300])
def test_clusters(spark, count):
    df, rows = table(spark, count)
    vectors = [[math.floor(64 * x) for x in v] for _, v, *_ in rows]
    by_id = {r[0]: v for r, v in zip(rows, vectors)}
    centroids = [by_id[i] for i in sorted(by_id, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    for _ in range(3):
        centroids = moved(vectors, centroids)
    found, sums = [nearest(v, centroids) for v in vectors], defaultdict(int)
    for distance, at in found:
        sums[at] += distance
    want = [(r[0], at, d, sums[at], sum(sums.values()), sha(centroids[at])) for r, (d, at) in zip(rows, found)]
    assert sorted(map(tuple, vector_clusters(df).collect())) == sorted(want)


@pytest.mark.parametrize("size, spread", [(64, 3), (64, 1000), (8, 2), (1, 5)])
def test_searches_equal_all_distances(size, spread):
    rng = np.random.default_rng(size + spread)
    x, entries = rng.integers(-spread, spread + 1, (500, 1, size)), rng.integers(-spread, spread + 1, (1, 40, size))
    every = ((x - entries) ** 2).sum(2)
    for search in (nearest_by_sums, nearest_by_coefficients):
        at, distance = search(x, entries)
        assert (at[:, 0] == every.argmin(1)).all() and (distance[:, 0] == every.min(1)).all()


def test_nothing_usable(spark):
    empty = spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA)
    assert vector_codes(empty).collect() == vector_clusters(empty).collect() == []
