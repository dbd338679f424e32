"""Edited texts follow the documents in falling order, and likenesses equal plain set arithmetic."""

import hashlib

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents, odd_texts
from tidystage.llm.fingerprints import ANCHORS, edited_fingerprints, likeness, signatures


def chains(text):
    words = text.split(" ") if text else []
    anchored = {tuple(w for w in words[i + 1:] if w not in ANCHORS)[:2] + (a,) for i, a in enumerate(words) if a in ANCHORS}
    return anchored or set(words)


def test_likeness_equals_sets_of_chains():
    texts = ["the cat is on a big mat", "the cat is on a big red mat", "dogs run", "", "dogs run far", "the the the", "un chat avec la balle"]
    got = signatures(pa.array(texts))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            x, y = chains(a), chains(b)
            assert np.isclose(likeness(got[i], got[j]), len(x & y) / len(x | y) if x | y else 1.0)


def test_edited_texts(spark, tmp_path):
    texts = odd_texts()
    documents(spark, texts, "fingerprint").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(len(texts)))
    full = [t or "" for t in texts]
    for i, text in enumerate(full):
        half, row = len(text) // 2, got[i]
        edited = text[:len(text) - half] + full[i - 1][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_next == (1.0 if row.fingerprint == got[(i - 1) % len(full)].fingerprint else row.near_next)
    assert got[6].fingerprint == got[7].fingerprint and got[7].near_next == 1.0


def test_one_row_and_none(spark, tmp_path):
    documents(spark, ["the cat sat"]).write.parquet(f"{tmp_path}/a/documents.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert edited_fingerprints(spark, f"{tmp_path}/a").first().near_next == 1.0
    assert edited_fingerprints(spark, f"{tmp_path}/b").collect() == []
