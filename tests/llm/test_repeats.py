"""Removed bytes equal those of a plain search for every string of 100 bytes."""

import random

import numpy as np

from tests.llm.rows import documents, odd_texts, prose
from tidystage.llm.repeats import LENGTH, repeated_spans, string_runs, without_repeats


def expected(texts):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - LENGTH + 1):
            string = data[s:s + LENGTH]
            if string in seen:
                gone[s:s + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        result[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()))
    return result


def test_spans(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    texts = odd_texts()[:4] + ["x" * 99, "x" * 100, "x" * 500, "ab" * 300, passage, "é" + passage[:-1] + "ü", passage[5:110], passage[5:104]]
    for _ in range(60):
        words = prose(rng, rng.randint(10, 120)).split()
        cut = rng.randrange(len(passage))
        texts.append(" ".join(words) + passage[cut:cut + rng.randint(50, 300)] + prose(rng, 9) + passage[:cut])
    texts += texts[-20:] + odd_texts()[8:20] * 2
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(documents(spark, texts, "spans")).collect()}
    assert got == expected(texts)


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).collect() == []


def test_phrases_in_other_company_are_not_compared_string_by_string(spark):
    rng = random.Random(3)
    phrase = prose(rng, 30)[:90]  # too short to be a repeat
    texts = [prose(rng, 40) + phrase + prose(rng, 40) for _ in range(50)]
    assert repeated_spans(documents(spark, texts)).count() == 0
    found = [string_runs(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])) for t in texts]
    parts, wholes = (np.concatenate([f[i] for f in found]) for i in (2, 3))
    shared = np.isin(parts, [p for p, n in zip(*np.unique(parts, return_counts=True)) if n == 50])
    assert shared.sum() >= 50 and len(np.unique(wholes[shared])) == shared.sum()
