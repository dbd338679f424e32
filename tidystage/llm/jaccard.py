"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

Two sets of sizes a <= b whose similarity reaches t differ in at most d = a (1 - t) / t shingles. So
if the space of shingles is cut into more than d parts by hash, the sets agree in at least one whole
part. Each set therefore enumerates its subsets by part, a little over d of about t / (1 - t) shingles
each, and only sets that share one are compared. A shingle that many documents hold brings none of
them together by itself. Sizes fall into classes with a fixed number of parts; a set also joins every
further class that a partner may lie in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.components import components
from tidystage.llm.shingles import (confirmed_links, may_be_close, parity_sketches, set_codes, shingle_sets, spokes,
                                   still_apart)
from tidystage.llm.texts import mix, read_documents, text_slices
from tidystage.session import cut_lineage, packed

#: Ratio of the greatest to the smallest size in a class.
CLASS_RATIO = 1.4
#: Bits of every set's short sketch, and the least of its long one, which has a bit or two per shingle.
SKETCH_BITS = 512


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches, given as (code, (n, bits)), allow ``percent`` similarity.

    Of sketches of different length, the longer one is twice as long, and folded to the other's length.
    """
    length = F.least(F.size("x.bits"), F.size("y.bits"))

    def folded(bits: str) -> Column:
        return F.when(F.size(bits) == length, F.col(bits)).otherwise(F.transform(
            F.slice(bits, F.lit(1), length), lambda word, i: word.bitwiseXOR(F.get(bits, i + length))))

    differing = F.aggregate(F.zip_with(folded("x.bits"), folded("y.bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda n, x: n + x)
    near = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    return (pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
            .where(near).where(differing * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)).select("a", "b"))


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(CLASS_RATIO) + 1e-9).astype(np.int64)


def _subsets(row: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each row's subsets by part, in its own size class and each that a partner may lie in.

    There are more parts than shingles may differ, and as a rule a set fills more than that many, so one
    filled part agrees. Empty parts, which say nothing, count only for the rare sets that fill fewer.
    """
    found_rows, found = [], []
    own, widest = _size_class(sizes), _size_class(sizes * 100 // percent)
    for extra in range(int(np.max(widest - own, initial=0)) + 1):
        joins = (sizes > 0) & (own + extra <= widest)
        group = own + extra
        top = np.ceil(CLASS_RATIO ** (group + 1.0))
        differing = np.floor(top * (100 - percent) / percent + 1e-9)
        empty = np.minimum(np.exp(-top * percent / 100 / CLASS_RATIO / (differing + 1) / 1.4), 0.5)
        parts = np.where(joins, np.ceil((differing + 1) / (1 - empty)) + 6, 0).astype(np.int64)
        firsts = np.r_[0, np.cumsum(parts)]
        used = joins[row]
        at = firsts[row[used]] + (mix(shingles[used]) % parts[row[used]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(firsts[-1], np.uint64)
        np.add.at(sums, at, mix(shingles[used] + np.uint64(2)))
        owner = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(firsts[-1]) - firsts[owner]
        filled = np.bincount(at, minlength=firsts[-1]) > 0
        told = filled | (np.bincount(owner[filled], minlength=len(parts)) <= differing)[owner]
        found.append(mix(sums + mix((group[owner] << 32 | part).astype(np.uint64)))[told])
        found_rows.append(owner[told])
    return np.concatenate(found_rows), np.concatenate(found).view(np.int64)


def _with_lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ordered by subset and code: each further code of a subset, next to the subset's first."""
    subset = lead = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        subsets, codes = batch.column("subset").to_numpy(), batch.column("code").to_numpy()
        new = np.r_[subsets[0] != subset, subsets[1:] != subsets[:-1]]
        at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        leads = np.where(at >= 0, codes[at], codes[0] if lead is None else lead)
        keep = (new | np.r_[codes[0] != last, codes[1:] != codes[:-1]]) & (codes != leads)
        subset, lead, last = subsets[-1], leads[-1], codes[-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (subsets, codes, leads)], ["subset", "code", "lead"])


def similar_classes(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Rows whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more are
    linked; ``component_id`` is the smallest id reachable by links. Rows with equal sets are compared
    once for all; sketches rule out most pairs that are too different. Of the rows that share a subset,
    all are first compared with one of them, then those still apart with the one that shares most subsets,
    and what is left with each other. Null, empty and blank texts have no shingles and stay alone.
    Subsets tell unlike sets apart from about 70 %; further down, more and more pairs are compared.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                row, shingles = shingle_sets(data, offsets, words)
                sizes, codes = set_codes(row, shingles, part.num_rows)
                short = np.full(part.num_rows, SKETCH_BITS)
                long = 1 << np.ceil(np.log2(np.maximum(sizes, SKETCH_BITS))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes), pa.array(codes), parity_sketches(row, shingles, short), parity_sketches(row, shingles, long)],
                    ["id", "size", "code", "short", "bits"])

    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                row, shingles = shingle_sets(data, offsets, words)
                sizes, codes = set_codes(row, shingles, part.num_rows)
                once = np.isin(np.arange(part.num_rows), np.unique(codes, return_index=True)[1])  # copies add nothing
                owner, subsets = _subsets(row[once[row]], shingles[once[row]], np.where(once, sizes, 0), percent)
                yield pa.RecordBatch.from_arrays([pa.array(subsets), pa.array(codes[owner])], ["subset", "code"])

    described = cut_lineage(rows.mapInArrow(describe, "id long, size long, code long, short array<long>, bits array<long>"))
    firsts = packed(described.where("size > 0").groupBy("code").agg(F.min("id").alias("first")))
    # One ordered pass finds the sets that share a subset, whatever their number, row by row.
    others = (rows.mapInArrow(enumerate_subsets, "subset long, code long").repartition("subset")
              .sortWithinPartitions("subset", "code").mapInArrow(_with_lead, "subset long, code long, lead long"))
    others = packed(others, longs=3)
    members = packed(others.select("subset", "code").union(others.select("subset", "lead").distinct()))
    one_each = packed(described.where("size > 0").groupBy("code").agg(
        F.any_value("size").alias("n"), F.any_value("short").alias("short"), F.any_value("bits").alias("bits"))
        .join(members.select("code").distinct(), "code", "left_semi"), longs=F.size("short") + F.size("bits") + 2)
    sketches = one_each.select("code", F.struct("n", "bits").alias("sketch"))

    def linked(pairs: DataFrame) -> DataFrame:
        return confirmed_links(rows, firsts, _close(pairs, sketches, percent), words, percent)

    links = linked(others.select(F.col("lead").alias("a"), F.col("code").alias("b")).distinct())
    apart = still_apart(members, links, "subset")
    links = links.union(linked(spokes(apart, "subset")))
    apart = packed(still_apart(apart, links, "subset").join(one_each.select("code", "n", "short"), "code")
                   .select("subset", "code", "root", "n", "short"), longs=F.size("short") + 4)
    rivals = apart.toDF("subset", "b", "other", "m", "other_short")
    pairs = (apart.join(rivals.hint("merge"), "subset").where("root < other").where(may_be_close(percent, SKETCH_BITS))
             .select(F.col("code").alias("a"), "b").distinct())
    links = links.union(linked(pairs))
    named = links.join(firsts.toDF("a", "x"), "a").join(firsts.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    roots = components(named).withColumnRenamed("node", "first")
    return (described.select("id", "size", "code").join(firsts, "code", "left").join(roots, "first", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("root", "first")).otherwise(F.col("id")).alias("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of three-word shingles and its class of near duplicates, at 90 % similarity."""
    return similar_classes(read_documents(spark, root), words=3, percent=90)
