"""Classes found through compressed MinHash registers equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, odd_texts, prose
from tests.llm.test_jaccard import expected
from tidystage.llm.minhash import MANTISSA_BITS, REGISTERS, estimated_jaccard, minhash_classes, registers


@pytest.mark.parametrize("words", [2, 5])
def test_classes(spark, words):
    rng = random.Random(words)
    texts = odd_texts() + ["A b", "a B", "a b c", "A B C"]
    passage = prose(rng, 60).split()
    for size in (4, 12, 25, 60, 150, 400):
        chain = prose(rng, size).split()
        for _ in range(14):  # each copy changes the one before, so that links form long chains
            chain = chain[:]
            for _ in range(max(1, rng.randint(0, size // 30))):
                chain[rng.randrange(size)] = prose(rng, 1)
            texts.append(" ".join(chain))
    texts += [" ".join(passage + prose(rng, rng.randint(3, 60)).split()) for _ in range(60)]
    rng.shuffle(texts)
    want = {i: (n, c, i == c) for i, (n, c) in expected(texts, words, 80).items()}
    got = minhash_classes(documents(spark, texts, "component_id"), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


def test_registers_tell_similarity(spark):
    rng = np.random.default_rng(1)
    for n, shared in ((10, 9), (300, 240), (5000, 2500)):
        both = rng.integers(0, 1 << 44, (200, shared)).astype(np.uint64)
        sides = [np.sort(np.hstack([both, rng.integers(0, 1 << 44, (200, n - shared)).astype(np.uint64)]), axis=1) for _ in "xy"]
        x, y = (registers(np.repeat(np.arange(200), n), s.ravel(), 200) for s in sides)
        equal = float((x == y).sum(1).mean())
        row = spark.range(1).select(estimated_jaccard(F.lit(equal), REGISTERS, F.lit(float(n)), F.lit(float(n)))).first()
        assert abs(row[0] - shared / (2 * n - shared)) < 0.03
    assert x.max() < 16 << MANTISSA_BITS


def test_rows_without_id_and_repeated_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text, "en", "s", None), (7, text, "en", "s", None), (7, text, "en", "s", None), (9, text + " nine", "en", "s", None)]
    got = minhash_classes(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted(map(tuple, got), key=str) == [(7, 7, 7, True), (7, 7, 7, True), (9, 8, 7, False), (None, 7, None, True)]


def test_empty_table(spark):
    assert minhash_classes(documents(spark, [])).collect() == []
