"""Document fingerprints from the chains of content words that follow common words.

Common words stand all over running text but hardly in menus and other frames around it, and what
follows them changes from text to text. Each common word is an anchor; the next ``CHAIN`` content
words after it form one signature. The set of a text's signatures is its fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.sharding import range_of
from tidystage.llm.texts import LOWER, SpanHashes, mix, read_documents, text_slices, word_bounds
from tidystage.session import shuffle_partitions

#: Articles, forms of "to be" and connectives of English, French, German and Spanish.
ANCHORS = ("a", "an", "the", "is", "was", "are", "that", "with", "un", "une", "le", "la", "les", "est", "que", "avec",
           "der", "die", "das", "ein", "eine", "ist", "war", "mit", "el", "los", "las", "una", "es", "con", "por")
CHAIN = 2


def _hash_words(words: bytes) -> np.ndarray:
    data = np.frombuffer(words, np.uint8)
    return SpanHashes(data).of(*word_bounds(data, np.array([0, len(data)]))[:2])


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """Each text's signatures as sorted distinct 32-bit numbers.

    Near its end a text's chains may be shorter. A text without anchors takes every word as one;
    a text without words has no signatures.
    """
    anchors, found = np.sort(_hash_words(" ".join(ANCHORS).encode())), []
    for _, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        data = LOWER[data]
        starts, ends, firsts = word_bounds(data, offsets)
        words = SpanHashes(data).of(starts, ends)
        common = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
        content = np.flatnonzero(~common)
        chains, following = words.copy(), np.searchsorted(content, np.arange(len(words)), "right")
        last = np.repeat(firsts[1:], np.diff(firsts))
        for k in range(CHAIN):
            at = content[np.minimum(following + k, len(content) - 1)] if len(content) else np.zeros(len(words), np.int64)
            there = (following + k < len(content)) & (at < last)
            chains = mix(chains + np.where(there, words[at], np.uint64(k)))
        chains, plain = ((x >> np.uint64(32)).astype(np.uint32) for x in (chains, words))
        for a, b in zip(firsts[:-1], firsts[1:]):
            anchored = chains[a:b][common[a:b]]
            found.append(np.unique(anchored if len(anchored) else plain[a:b]))
    return found


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 if their sizes alone keep it under ``least``.

    Two empty sets are alike, an empty one is unlike any other.
    """
    small, large = sorted((len(a), len(b)))
    if small < least * large or not small:
        return float(large == 0)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def as_text(signature_set: np.ndarray) -> str:
    return signature_set.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, id: str, buckets: int) -> DataFrame:
    """``docs`` dealt into ranges of ``id``, each in falling order and followed by the row that comes next.

    ``_only_next`` marks that further row; the last row of all is followed by the first. Only the
    greatest id of each range reaches the driver.
    """
    cuts = docs.agg(F.percentile_approx(id, [i / buckets for i in range(1, buckets)], 100 * buckets)).first()[0]
    bucket = range_of(F.col(id), sorted(set(cuts or [])))
    tops = docs.groupBy(bucket.alias("b")).agg(F.max(id).alias("top")).orderBy("b").collect()
    after = [F.when(F.col(id) == t.top, F.lit(tops[(i + 1) % len(tops)].b)) for i, t in enumerate(tops)]
    copies = F.array(F.struct(bucket.alias("b"), F.lit(False).alias("next")),
                     F.struct(F.coalesce(*after, F.lit(None).cast("int")).alias("b"), F.lit(True).alias("next")))
    return (docs.withColumn("_at", F.explode(copies)).where("_at.b IS NOT NULL")
            .select("*", F.col("_at.b").alias("_bucket"), F.col("_at.next").alias("_only_next")).drop("_at")
            .repartition(buckets, "_bucket").sortWithinPartitions("_bucket", "_only_next", F.col(id).desc()))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, whole and with its second half overwritten by the next document.

    The next document is the one with the next smaller id. Likenesses compare the fingerprint
    with that of the edited text and with that of the next document.
    """
    docs = read_documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def report(rows: list[tuple], following: tuple) -> pa.RecordBatch:
        texts = [r[1] for r in rows] + [following[1]]
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, texts[1:])]
        own, other = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows]), pa.array([len(t) for t in texts[:-1]]),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(list(map(as_text, own[:-1]))),
            pa.array(list(map(as_text, other))), pa.array(list(map(likeness, own, other))),
            pa.array(list(map(likeness, own, own[1:])))], [f.split()[0] for f in schema.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for part, _, _ in text_slices(batch):
                for row in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "_only_next"))):
                    if row[2]:
                        if waiting:
                            yield report(waiting, row)
                        waiting = []
                    else:
                        waiting.append(row)
                if len(waiting) > 1:
                    yield report(waiting[:-1], waiting[-1])
                    waiting = waiting[-1:]

    return with_next(docs, "doc_id", 2 * shuffle_partitions(spark)).mapInArrow(compare, schema)
