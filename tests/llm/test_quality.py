"""Text statistics equal a plain count, and learned rules separate labelled rows."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, prose
from tidystage.llm.quality import judge_documents, learn_rejections, text_statistics, verdict


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics(spark):
    texts = odd_texts() + ["a b c d e a b c d e", "x " * 40, "a\nb\na\n\n \n a\nb", "# * | <>\x85 \x1c y", "q w e r t y q w e r t"]
    got = {r.doc_id: tuple(r)[1:6] for r in text_statistics(documents(spark, texts, "n_words")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_rules_reject_what_labels_reject(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.xxhash64("id") % 100 / 10.0).alias("a"),
                                    (F.xxhash64("id", F.lit(1)) % 100 / 10.0).alias("b"))
    labelled = rows.withColumn("quality", F.when((F.col("a") > 5) & (F.col("b") <= -2), 0).otherwise(1))
    rules = learn_rejections(labelled, "quality", ("a", "b"))
    wrong = labelled.where(verdict(rules) != (F.col("quality") == 1)).count()
    assert rules and wrong < 60


def test_without_labels_only_the_base_rules_reject(spark):
    import random
    docs = documents(spark, [None, "few words", prose(random.Random(1), 50)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in judge_documents(docs, labels).orderBy("doc_id").collect()] == [False, False, True]
