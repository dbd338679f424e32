"""Quality rules: text statistics, and a decision list over them learned from labelled documents."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.sharding import range_of
from tidystage.llm.texts import read_documents
from tidystage.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Statistics that the learned rules may test.
FEATURES = ("n_words", "word_length", "symbol_share", "mark_share", "capital_share", "digit_share",
            "repeat_share", "dup_line_share", "line_words")


def text_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the statistics of each row's whole text; null and empty texts count 0 throughout.

    ``n_repeat_words`` counts the words inside five-word windows that the text holds twice or more.
    Windows are compared by 64-bit hashes within their own text. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda others: F.length(F.regexp_replace("_text", others, "")).cast("long")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id), body.alias("_text"), F.array_remove(F.split(body, SPACE), "").alias("_words"))
    counted = split.select(
        id, F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"), lines.alias("_lines"),
        F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"[^!?.,;:]+").alias("n_marks"),
        count(r"[^\p{Lu}]+").alias("n_capitals"), count(r"[^0-9]+").alias("n_digits"))
    at = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    windows = counted.select(
        "*", F.size("_lines").cast("long").alias("n_lines"), F.size(F.array_distinct("_lines")).cast("long").alias("_kinds"),
        F.when(F.col("n_words") >= WINDOW, F.transform(F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")), at))
        .otherwise(F.array().cast("array<bigint>")).alias("_windows")).drop("_hashes", "_lines")
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size("_windows"), F.lit(1))),
                       lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
        (s.n + i + WINDOW - F.greatest(i, s.end)).alias("n"), (i + WINDOW).alias("end")))
    share = lambda part, of: F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0))
    return windows.withColumn("n_dup_lines", F.col("n_lines") - F.col("_kinds")).withColumn(
        "n_repeat_words", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), covered.n)
        .otherwise(0).cast("long")).select(
        id, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"), share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_marks", "word_chars").alias("mark_share"), share("n_capitals", "word_chars").alias("capital_share"),
        share("n_digits", "word_chars").alias("digit_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_words", "n_lines").alias("line_words"))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def learn_rejections(labelled: DataFrame, label: str, features: tuple[str, ...] = FEATURES, id: str = "doc_id",
                     precision: float = 0.97, max_conditions: int = 3, max_rules: int = 12) -> list[list[Condition]]:
    """Ordered conjunctions of thresholds that pick out the rows with ``label`` 0, by sequential covering.

    A rule grows by the condition with the greatest information gain on two thirds of the rows,
    is cut back to the prefix that does best on the other third, and is kept if at least
    ``precision`` of what it covers there is labelled 0. Rows that it covers then leave. Thresholds
    are quantiles of each feature in each class. Every step is one count by feature and threshold
    over all rows; only these counts reach the driver. Rows with a null label are left out; without
    rows of both labels there are no rules.
    """
    rows = cut_lineage(labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias("_good"), (F.pmod(F.xxhash64(id), F.lit(3)) == 0).alias("_held"),
        *[F.col(f).cast("double").alias(f) for f in features]))
    steps = [i / 20 for i in range(1, 20)]
    bounds = rows.groupBy("_good").agg(*[F.percentile_approx(f, steps, 1000).alias(f) for f in features]).collect()
    if len(bounds) < 2:
        return []
    cuts = {f: sorted({x for b in bounds for x in b[f]}) for f in features}
    left = cut_lineage(rows.select("_good", "_held", *[range_of(F.col(f), cuts[f]).alias(f) for f in features])
                       .groupBy("_good", "_held", *features).count())

    def within(rule: list[tuple[str, bool, int]]) -> Column:
        hold = F.lit(True)
        for f, above, k in rule:
            hold = hold & (F.col(f) > k if above else F.col(f) <= k)
        return hold

    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule, prefixes = [], []
        while len(rule) < max_conditions:
            bins = F.posexplode(F.array(*features)).alias("f", "bin")
            counted = (left.where(within(rule)).select("_good", "_held", "count", bins)
                       .groupBy("_good", "_held", "f", "bin").agg(F.sum("count").alias("n")).collect())
            sums = {(r._good, r._held, r.f, r.bin): r.n for r in counted}
            total = [sum(n for (g, h, f, _), n in sums.items() if (g, h, f) == (good, False, 0)) for good in (0, 1)]
            if not total[0] or not total[1]:
                break
            best = None
            for f, name in enumerate(features):
                below = [[[0, 0], [0, 0]]]
                for b in range(len(cuts[name]) + 1):
                    below.append([[below[-1][h][g] + sums.get((g, bool(h), f, b), 0) for g in (0, 1)] for h in (0, 1)])
                for k in range(len(cuts[name])):
                    for above in (False, True):
                        (bad, good), held = [[below[-1][h][g] - below[k + 1][h][g] if above else below[k + 1][h][g]
                                              for g in (0, 1)] for h in (0, 1)]
                        if bad:
                            gain = bad * (math.log2(bad / (bad + good)) - math.log2(total[0] / sum(total)))
                            if best is None or gain > best[0]:
                                best = (gain, (name, above, k), held)
            if best is None or best[0] <= 0:
                break
            rule.append(best[1])
            prefixes.append((best[2][0] / (sum(best[2]) or 1), best[2][0], len(rule)))
        sure = [p for p in prefixes if p[0] >= precision and p[1]]
        if not sure:
            break
        rule = rule[:max(sure, key=lambda p: (p[1], -p[2]))[2]]
        rules.append([Condition(f, above, cuts[f][k]) for f, above, k in rule])
        left = left.where(~within(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: false for the first rule that holds, else true."""
    decision = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = rule[0].holds()
        for condition in rule[1:]:
            holds = holds & condition.holds()
        decision = decision.when(holds, F.lit(False))
    return decision.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    The base rules reject texts of under ten words and those with over a fifth of their words in
    repeated windows. The rest is judged by rules learned from ``labels`` (doc_id, quality).
    """
    statistics = cut_lineage(text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 10) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * 20)))
    labelled = statistics.where(~F.col("base_failed")).join(labels.select("doc_id", "quality"), "doc_id")
    return statistics.withColumn("kept", ~F.col("base_failed") & verdict(learn_rejections(labelled, "quality")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Word and line statistics of every document, and whether the quality rules keep it."""
    return judge_documents(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
