"""Documents sampled so that sources, languages and topics have their target shares of all tokens."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidystage.llm.texts import read_documents
from tidystage.session import cut_lineage

MARGINS = ("source", "lang", "topic")
#: Scaling ends when every share is this close to its target, or after this many rounds.
TOLERANCE, MOST_ROUNDS = 1e-4, 50
#: For each margin, the target shares of some or all of its values.
Targets = Mapping[str, Mapping[str | None, float]]
#: Cells up to this number (some tens of MB) are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 200_000


def text_topic(text):
    """What a text is about in form: code or data, a table, a list, a notice or prose."""
    marks = F.length(F.regexp_replace(text, r"[^#*$%&<>{}=\[\]]+", "")) * 20 > F.length(text)
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty").when(marks, "data")
            .when(F.length(F.regexp_replace(text, r"[^|\t]+", "")) * 40 > F.length(text), "table")
            .when(F.upper(text) == text, "notice").otherwise("prose"))


def _with_given(cells: DataFrame, margin: str, shares: Mapping[str | None, float]) -> DataFrame:
    """``cells`` with the given target shares of a margin; its other values divide what is left as before."""
    rest = 1 - sum(shares.values())
    if min(shares.values()) < 0 or rest < -1e-9:
        raise ValueError(f"target shares of {margin} must be 0 or more and add up to 1 at most")
    given = cells.sparkSession.createDataFrame(list(shares.items()), "_value string, _given double")
    cells = cells.join(F.broadcast(given), F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")
    values = cells.groupBy(margin).agg(F.first("_given").alias("_given"), F.first(f"_{margin}").alias("_own"))
    found, others = values.agg(F.count("_given"), F.sum(F.when(F.col("_given").isNull(), F.col("_own")))).first()
    if found < len(shares):
        raise ValueError(f"target shares of {margin} name values that no document has")
    if not others and rest > 1e-9:
        raise ValueError(f"target shares of all values of {margin} must add up to 1")
    own = F.col(f"_{margin}") * (max(rest, 0.0) / (others or 1.0))
    return cells.withColumn(f"_{margin}", F.coalesce("_given", own)).drop("_given")


def rake(cells: DataFrame, flatten: float = 0.8, targets: Targets | None = None) -> DataFrame:
    """``weight`` for each cell of sources, languages and topics, by iterative proportional fitting.

    ``targets`` gives values their shares of the weighted tokens in their margin. Other values' shares follow
    their own shares to the power ``flatten``, so that small sources, languages and topics gain. Each round scales the
    weights to one margin after the other, until all are met. Margins that no weights can meet together
    are met as nearly as the last round does, with a warning. Every sum runs over cells, not documents.
    """
    all_tokens = cells.agg(F.sum("tokens")).first()[0]
    if not all_tokens:
        return cells.withColumn("weight", F.lit(1.0))
    for m in MARGINS:
        sums = cells.groupBy(m).agg((F.sum("tokens") / all_tokens).alias("_share"))
        scale = sums.agg(F.sum(F.pow("_share", F.lit(flatten)))).first()[0]
        own = F.sum("tokens").over(Window.partitionBy(m)) / all_tokens
        cells = cells.withColumn(f"_{m}", F.pow(own, F.lit(flatten)) / scale)
        if targets and targets.get(m):
            cells = _with_given(cells, m, targets[m])
    cells = cut_lineage(cells.withColumn("weight", F.lit(1.0)))
    share = lambda m: F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(m)) / all_tokens
    for _ in range(MOST_ROUNDS):
        for m in MARGINS:
            cells = cells.withColumn("weight", F.col("weight") * F.coalesce(F.try_divide(F.col(f"_{m}"), share(m)), F.lit(1.0)))
        cells = cut_lineage(cells)
        gap = cells.select(F.greatest(*[F.abs(share(m) - F.col(f"_{m}")) for m in MARGINS]).alias("gap")).agg(F.max("gap")).first()[0]
        if gap <= TOLERANCE:
            break
    else:
        logging.getLogger(__name__).warning("shares still differ from their targets by up to %.4f", gap)
    return cells.drop(*[f"_{m}" for m in MARGINS])


def mix_sources(docs: DataFrame, keep: float = 0.9, seed: int = 0, id: str = "doc_id", text: str = "text",
                targets: Targets | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``weight``, ``probability``, ``copies`` and ``selected``.

    Tokens are estimated at four bytes each, one at least. The mixture takes ``weight`` times ``keep``
    copies of a document on average, and so about ``keep`` of all tokens: the whole part of that
    number always, and one more if the hash of its id and ``seed`` falls below the rest. So cells that
    must gain repeat documents, repeated rows share their fate and a second run selects the same.
    ``targets`` are those of ``rake``, such as ``{"source": {"books": 0.3}, "lang": {"en": 0.5, "de": 0.5}}``.
    ``probability`` is the chance of at least one copy. Null sources, languages and topics each count
    as a value of their own. Existing columns of these names are replaced.
    """
    new = ("topic", "tokens", "weight", "probability", "copies", "selected")
    sized = docs.drop(*new).withColumns({
        "topic": text_topic(F.col(text)), "tokens": F.ceil((F.coalesce(F.octet_length(text), F.lit(0)) + 1) / 4).cast("long")})
    cells = rake(cut_lineage(sized.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))), targets=targets)
    keyed = cells.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "weight")
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    small = keyed.count() <= BROADCAST_CELLS
    drawn = F.pmod(F.xxhash64(F.lit(seed), id), F.lit(1 << 52)) / float(1 << 52)
    rate = F.col("weight") * keep
    return (sized.join(F.broadcast(keyed) if small else keyed, same).drop(*[f"_{m}" for m in MARGINS])
            .withColumn("probability", F.least(F.lit(1.0), rate))
            .withColumn("copies", (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int"))
            .withColumn("selected", F.col("copies") > 0))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` selects, each as often as it has copies."""
    return (mix_sources(docs, **options).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(docs.columns))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cell, weight and how often the mixture takes it."""
    return mix_sources(read_documents(spark, root)).select(
        "doc_id", *MARGINS, "tokens", "weight", "probability", "copies", "selected")
