"""Toxicity from two models of words and word pairs, one of toxic and one of ordinary documents.

Both models are smoothed as Kneser and Ney do: each class's count of an expression is discounted, and
what the discount frees is handed out by a backoff that both classes share. A pair backs off to its second word,
a word to the classes' shares of all texts. The discount is as large as chance may make a count of that size
(``SURE`` standard errors), so every word and pair of every labelled text counts, and rare ones
move a score only if they side clearly with one class. Where the discount takes all that sets a class apart,
an expression is judged by its backoff alone and needs no place in the model. A document's evidence is the
difference of its log-likelihoods per word, turned into a score by a logistic curve fitted to
the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.texts import LOWER, IdFilter, SpanHashes, read_documents, text_slices, word_bounds
from tidystage.session import cut_lineage

#: Standard errors by which a class's count must differ from its backoff.
SURE = 3.0
#: Words by which every text counts as longer.
LONGER = 30
#: Expressions (16 bytes each) that are sent to every task; larger models are joined by a shuffle.
BROADCAST_EXPRESSIONS = 4_000_000
#: Words of one step of counting, which bounds a task's memory.
STEP_WORDS = 1 << 20
#: A word's code has this many bits; a pair's has the first word's code, plus one, above the second's.
WORD_BITS = 31
#: Letters, digits and the bytes of other scripts make words.
_INSIDE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word, and each row's first word."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets, _INSIDE)
    return (SpanHashes(data).of(starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), firsts


def expressions(codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and of all pairs of neighbours, and the row of each."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    same = row[1:] == row[:-1]
    pairs = (codes[:-1] + 1 << WORD_BITS) + codes[1:]
    return np.r_[codes, pairs[same]], np.r_[row, row[1:][same]]


def _coded(docs: DataFrame) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                codes, firsts = word_codes(data, offsets)
                words = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(codes.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), words], ["toxic", "words"])
    return docs.select("toxic", "text").mapInArrow(code, "toxic int, words array<int>")


def _counts(coded: DataFrame) -> DataFrame:
    """Texts that hold an expression (``n``), and toxic ones among them (``n1``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, toxic = batch.column("words"), batch.column("toxic").to_numpy()
            words, firsts = lists.flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(np.diff(lists.offsets.to_numpy()))]
            first = 0
            while first < len(toxic):
                last = max(first + 1, int(np.searchsorted(firsts, firsts[first] + STEP_WORDS, "right")) - 1)
                codes, row = expressions(words[firsts[first]:firsts[last]], firsts[first:last + 1] - firsts[first])
                kinds, at = np.unique(codes, return_inverse=True)
                held = np.unique(at * (last - first) + row)
                at, of_toxic = held // (last - first), toxic[first + held % (last - first)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds), pa.array(np.bincount(at, minlength=len(kinds))),
                     pa.array(np.bincount(at, of_toxic, len(kinds)).astype(np.int64))], ["code", "n", "n1"])
                first = last
    return (coded.mapInArrow(count, "code long, n long, n1 long").groupBy("code")
            .agg(F.sum("n").alias("n"), F.sum("n1").alias("n1")))


def _smoothed(counts: DataFrame, backoff: Column) -> DataFrame:
    """``code`` and toxic ``share`` of expressions whose discounted counts still differ from their ``backoff`` share."""
    expected = F.col("n") * F.col("_backoff")
    beyond = F.abs(F.col("n1") - expected) - SURE * F.sqrt(expected * (1 - F.col("_backoff")) + 1)
    count = expected + F.signum(F.col("n1") - expected) * F.col("_beyond")
    return (counts.withColumn("_backoff", backoff).withColumn("_beyond", beyond).where("_beyond > 0")
            .select("code", "_backoff", ((count + F.col("_backoff") / 2) / (F.col("n") + 0.5)).alias("share")))


def train(docs: DataFrame) -> DataFrame:
    """Fit both models to every row of ``docs`` (text, toxic 0 or 1); rows with a null label are left out.

    Returns ``code`` and ``ratio``: what an expression adds to the log-ratio of the two models, beyond what its
    backoff says. Expressions left out add nothing. With labels of one class only, none is left.
    """
    coded = cut_lineage(_coded(docs.where("toxic IS NOT NULL")))
    toxic = coded.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < toxic < 1:
        return docs.sparkSession.createDataFrame([], "code long, ratio double")
    odds = lambda share: F.ln(F.col(share) / (1 - F.col(share)))
    is_word = F.col("code") < 1 << WORD_BITS
    counts = cut_lineage(_counts(coded).where(F.col("n") > SURE))  # the discount takes all of smaller counts
    words = cut_lineage(_smoothed(counts.where(is_word), F.lit(toxic)))
    small = words.count() <= BROADCAST_EXPRESSIONS
    seconds = words.select(F.col("code").alias("_word"), F.col("share").alias("_share"))
    pairs = (counts.where(~is_word).withColumn("_word", F.col("code").bitwiseAND((1 << WORD_BITS) - 1))
             .join(F.broadcast(seconds) if small else seconds, "_word", "left"))
    pairs = _smoothed(pairs, F.coalesce("_share", F.lit(toxic)))
    return cut_lineage(words.union(pairs).select("code", (odds("share") - odds("_backoff")).alias("ratio")))


def evidence(docs: DataFrame, model: DataFrame, broadcast: int = BROADCAST_EXPRESSIONS) -> DataFrame:
    """``doc_id`` and ``evidence`` (mean log-ratio per word) of every row's whole text; null and empty texts have 0.

    A model of up to ``broadcast`` expressions is sent to every task. A larger one is joined with the
    expressions of all texts, which gives the same evidence.
    """
    if model.count() > broadcast:
        return _joined_evidence(docs, model)
    table = model.orderBy("code").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((table["code"].to_numpy(np.int64), table["ratio"].to_numpy(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ratios = shared.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, firsts = word_codes(data, offsets)
                sums = np.zeros(rows.num_rows)
                if len(known):
                    codes, row = expressions(words, firsts)
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    sums += np.bincount(row, np.where(known[at] == codes, ratios[at], 0.0), len(sums))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sums / (np.diff(firsts) + LONGER))],
                                                 ["doc_id", "evidence"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, evidence double")


def _joined_evidence(docs: DataFrame, model: DataFrame) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, firsts = word_codes(data, offsets)
                codes, row = expressions(words, firsts)
                every = np.arange(rows.num_rows)
                row, codes = np.r_[every, row], np.r_[np.full(len(every), -1), codes]  # keeps rows without words
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), rows.column("row").take(pa.array(row)), pa.array(codes),
                     pa.array(1 / (np.diff(firsts) + LONGER)[row])], ["doc_id", "row", "code", "weight"])
    rows = cut_lineage(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
                       .mapInArrow(weigh, "doc_id long, row long, code long, weight double"))
    return (rows.join(model.hint("merge"), "code", "left").groupBy("row", "doc_id")
            .agg(F.sum(F.coalesce("ratio", F.lit(0.0)) * F.col("weight")).alias("evidence")).drop("row"))


def fit_curve(labelled: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ``evidence`` to ``toxic``, from counts in narrow steps."""
    step = F.round(F.least(F.greatest("evidence", F.lit(-4.0)), F.lit(4.0)), 3)
    rows = labelled.where("toxic IS NOT NULL").groupBy(step.alias("x"), "toxic").count().collect()
    if len({r.toxic for r in rows}) < 2:
        return 1.0, 0.0
    x, y, n = (np.array([float(r[i]) for r in rows]) for i in range(3))
    centre, spread = np.average(x, weights=n), np.sqrt(np.cov(x, fweights=n.astype(int))) or 1.0
    z, w = np.c_[(x - centre) / spread, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (n * (y - p)) - 1e-3 * w
        w = w + np.linalg.solve((z.T * (n * p * (1 - p))) @ z + 1e-3 * np.eye(2), slope)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the labels held out of training by document id."""
    docs, held = read_documents(spark, root), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~held)
    labelled = IdFilter(labels.select(F.col("doc_id").alias("id")))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: (labelled.rows(batch, "doc_id") for batch in batches), "doc_id long, text string")
    scored = cut_lineage(evidence(docs, train(texts.join(labels.hint("merge"), "doc_id"))))
    slope, offset = fit_curve(scored.join(labels, "doc_id"))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    return scored.select("doc_id", held.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
