"""Raked weights meet every margin, and selection follows the probabilities."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, odd_texts, prose
from tidystage.llm.mixing import mix_sources, rake, text_topic


def test_margins_meet_their_targets(spark):
    rng = random.Random(4)
    cells = [(f"s{a}" if a else None, f"l{b}", f"t{c}", rng.randint(50, 5000) * (30 if a == 1 else 1))
             for a in range(6) for b in range(3) for c in range(2)]
    got = rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), 0.5).toPandas()
    total, weighted = got.tokens.sum(), (got.tokens * got.weight)
    for m in ("source", "lang", "topic"):
        own = got.groupby(m, dropna=False).tokens.sum() / total
        target, reached = own ** 0.5 / (own ** 0.5).sum(), weighted.groupby(got[m], dropna=False).sum() / weighted.sum()
        assert (abs(target - reached) < 1e-3).all()


def test_selection(spark):
    rng = random.Random(1)
    docs = documents(spark, odd_texts() + [prose(rng, 60) for _ in range(4000)], "weight")
    got = mix_sources(docs, keep=0.7).toPandas()
    assert len(got) == docs.count() and got.probability.between(0, 1).all()
    few = got.iloc[len(odd_texts()):]
    assert abs(few.tokens[few.selected].sum() / few.tokens.sum() - 0.7) < 0.04
    assert mix_sources(documents(spark, [])).count() == 0


def test_selected_documents_have_the_target_shares(spark):
    rng = random.Random(7)
    texts = [prose(rng, 60) for _ in range(6000)]
    rows = [(i, t.upper() if rng.random() < 0.04 else t, rng.choices(["en", "de", None], [80, 15, 5])[0],
             rng.choices(["web", "books"], [9, 1])[0], None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    size = lambda df: df.withColumn("topic", text_topic(F.col("text"))).withColumn("size", F.length("text")).toPandas()
    given, taken = size(docs), size(corpus_pipeline.mix(spark, docs, ""))
    assert abs(taken["size"].sum() / given["size"].sum() - 0.9) < 0.02
    for m in ("source", "lang", "topic"):
        own = given.groupby(m, dropna=False)["size"].sum() / given["size"].sum()
        reached = taken.groupby(m, dropna=False)["size"].sum() / taken["size"].sum()
        assert (abs(reached - own ** 0.8 / (own ** 0.8).sum()) < 0.01).all(), m


def test_given_targets_equal_plain_fitting(spark):
    rng = random.Random(9)
    cells = [(a, b, c, rng.randint(100, 9000)) for a in ("web", "books", "code", None) for b in ("en", "de") for c in ("prose", "data")]
    given = {"source": {"books": 0.4, None: 0.1}, "lang": {"en": 0.5, "de": 0.5}}
    got = rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), 0.8, given).collect()
    total = sum(c[3] for c in cells)
    wanted = []
    for m in range(3):
        own = {v: (sum(c[3] for c in cells if c[m] == v) / total) ** 0.8 for v in {c[m] for c in cells}}
        named = given.get(("source", "lang", "topic")[m], {})
        others = sum(s for v, s in own.items() if v not in named) or 1
        wanted.append({v: named.get(v, s * (1 - sum(named.values())) / others) for v, s in own.items()})
    weights = {c: 1.0 for c in cells}
    for _ in range(200):
        for m in range(3):
            now = {v: sum(w * c[3] for c, w in weights.items() if c[m] == v) / total for v in wanted[m]}
            weights = {c: w * wanted[m][c[m]] / now[c[m]] for c, w in weights.items()}
    assert len(got) == len(cells)
    for r in got:
        assert r.weight == pytest.approx(weights[(r.source, r.lang, r.topic, r.tokens)], rel=0.01)


@pytest.mark.parametrize("shares", [{"web": 0.7, "books": 0.7}, {"web": 0.5, "radio": 0.1}, {"web": 0.5, "books": 0.4}, {"web": -0.1}])
def test_targets_that_cannot_be_met(spark, shares):
    cells = spark.createDataFrame([("web", "en", "prose", 5), ("books", "en", "prose", 5)],
                                  "source string, lang string, topic string, tokens long")
    with pytest.raises(ValueError, match="target shares of"):
        rake(cells, targets={"source": shares})
