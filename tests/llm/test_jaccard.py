"""Near-duplicate classes equal those of a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, prose
from tidystage.llm.jaccard import _subsets, similar_classes


def expected(texts, k, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80), (2, 50)])
def test_classes(spark, k, percent):
    rng = random.Random(k)
    texts = odd_texts() + ["A b", "a B", "a b c", "A B C"]
    passage = prose(rng, 40).split()
    for size in (4, 12, 25, 60, 150, 400):
        chain = prose(rng, size).split()
        for _ in range(14):  # each copy changes the one before, so that links form long chains
            chain = chain[:]
            for _ in range(max(1, rng.randint(0, size // 50))):
                chain[rng.randrange(size)] = prose(rng, 1)
            texts.append(" ".join(chain))
    texts += [" ".join(passage + prose(rng, rng.randint(3, 30)).split()) for _ in range(40)]
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           similar_classes(documents(spark, texts, "component_id"), k, percent).collect()}
    assert got == expected(texts, k, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_unlike_sets_share_no_subset(percent):
    rng = np.random.default_rng(percent)
    sizes = rng.integers(3, 1500, 1500)
    row, shingles = np.repeat(np.arange(1500), sizes), rng.integers(0, 1 << 44, sizes.sum()).astype(np.uint64)
    _, subsets = _subsets(row, shingles, sizes, percent)
    assert len(subsets) - len(np.unique(subsets)) < 10


def test_empty_table(spark):
    assert similar_classes(documents(spark, [])).collect() == []
