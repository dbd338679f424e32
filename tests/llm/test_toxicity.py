"""Toxicity scores tell held-out rows apart; the marking words are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, prose
from tidystage.llm.toxicity import LONGER, SURE, evidence, toxicity_scores, train

MARKS = ["zorkle", "zorklish", "vexnard", "vexnards", "quibblat"]


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(3000):
        words = prose(rng, rng.randint(20, 200), "abcd").split()
        toxic.append(int(i % 6 == 0))
        for _ in range(4 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(MARKS))
        texts.append(" ".join(words))
    texts += odd_texts()
    documents(spark, texts, "score").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(len(texts) - 1, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity_scores(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    assert len(got) == len(texts) and got.score.between(0, 1).all()
    assert ((got.score >= 0.5) == (got.predicted == 1)).all()
    held = got.iloc[:3000][got.iloc[:3000].held_out]
    assert (held.predicted == np.array(toxic)[held.index]).mean() > 0.97


def test_without_labels(spark, tmp_path):
    documents(spark, odd_texts()[:6]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity_scores(spark, str(tmp_path)).agg(F.count("score")).first()[0] == 6


def plain_evidence(texts, toxic, asked):
    """The models worked out one expression at a time."""
    rows = [t.split() for t in texts]
    held = [set(w) | set(zip(w, w[1:])) for w in rows]
    base = sum(toxic) / len(toxic)

    def share(expression, backoff):
        n = sum(expression in h for h in held)
        n1 = sum(t for h, t in zip(held, toxic) if expression in h)
        expected = n * backoff
        beyond = abs(n1 - expected) - SURE * math.sqrt(expected * (1 - backoff) + 1)
        return (expected + math.copysign(beyond, n1 - expected) + backoff / 2) / (n + 0.5) if beyond > 0 else backoff

    odds = lambda p: math.log(p / (1 - p)) - math.log(base / (1 - base))
    found = []
    for words in map(str.split, asked):
        alone = [share(w, base) for w in words]
        after = alone[:1] + [share(pair, p) for pair, p in zip(zip(words, words[1:]), alone[1:])]
        found.append(sum(map(odds, after)) / (len(words) + LONGER))
    return found


def test_evidence_equals_plain_models_in_both_ways(spark):
    rng = random.Random(8)
    texts, toxic = [], []
    for i in range(400):
        words = rng.choices("abcdefgh", k=rng.randint(1, 12))
        toxic.append(int(i % 5 == 0))
        if toxic[-1] and i % 4 == 0:
            words += ["zorkle"]
        if i % 3 == 0:
            words += ["go", "home"] if toxic[-1] else ["home", "go"]
        texts.append(" ".join(words))
    texts[7] = texts[8] = "vexnard"  # a word of few texts
    asked = texts[:40] + ["", "zorkle", "unknown words", "go home", "home go"]
    model = train(spark.createDataFrame(list(zip(texts, toxic)), "text string, toxic int"))
    docs = spark.createDataFrame(list(enumerate(asked)) + [(len(asked), None)], "doc_id long, text string")
    want = plain_evidence(texts, toxic, asked) + [0.0]
    assert want[41] > 0.05 and want[43] > want[44]
    for limit in (1000, 0):
        got = {r.doc_id: r.evidence for r in evidence(docs, model, limit).collect()}
        assert [got[i] for i in range(len(want))] == pytest.approx(want, abs=1e-9)


def test_five_texts_with_a_rare_word_move_a_score(spark):
    rng = random.Random(2)
    texts = [prose(rng, 40, "abcd") + (" quibblat" if i < 5 else "") for i in range(600)]
    model = train(spark.createDataFrame([(t, int(i < 60)) for i, t in enumerate(texts)], "text string, toxic int"))
    docs = spark.createDataFrame([(0, "calm words"), (1, "calm words quibblat")], "doc_id long, text string")
    got = {r.doc_id: r.evidence for r in evidence(docs, model).collect()}
    assert got[1] > got[0] == 0.0
