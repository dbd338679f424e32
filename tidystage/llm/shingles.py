"""Sets of word shingles, and exact checks of their similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystage.llm.components import components
from tidystage.llm.texts import LOWER, IdFilter, SpanHashes, mix, text_slices, word_bounds
from tidystage.session import packed

HASH_BITS = 44


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct word shingles of each row, A-Z in lower case, ordered by row.

    A row with fewer words has one shingle of them all; one without words has none.
    """
    starts, ends, firsts = word_bounds(data, offsets)
    hashes = SpanHashes(LOWER[data]).of(starts, ends)
    row, last = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)), np.repeat(firsts[1:], np.diff(firsts))
    at, codes = np.arange(len(hashes)), np.zeros(len(hashes), np.uint64)
    for k in range(words):
        there = at + k < last
        codes = mix(codes + np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else hashes, np.uint64(k)))
    whole = (at + words <= last) | (at == firsts[row])
    keys = np.unique(row[whole].astype(np.uint64) << np.uint64(HASH_BITS) | codes[whole] >> np.uint64(64 - HASH_BITS))
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)


def set_codes(row: np.ndarray, shingles: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each row's set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)))]
    edges = np.searchsorted(row, np.arange(rows + 1))
    return np.diff(edges), mix(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)


def parity_sketches(row: np.ndarray, shingles: np.ndarray, bits: np.ndarray) -> pa.ListArray:
    """For each row, whether an odd number of its shingles falls on each of its ``bits`` places.

    Two sketches of one length differ in no more places than their sets do in shingles. ``bits`` are
    powers of two from 64.
    """
    firsts = np.r_[0, np.cumsum(bits)]
    places = firsts[row] + (mix(shingles + np.uint64(3)) % bits[row].astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(places, minlength=firsts[-1]).astype(np.uint8) & 1)
    return pa.ListArray.from_arrays(pa.array((firsts // 64).astype(np.int32)), pa.array(odd.view(np.int64)))


def may_be_close(percent: int, bits: int) -> Column:
    """Whether the sizes ``n`` and ``m`` and the short parity sketches ``short`` and ``other_short`` allow ``percent``."""
    differing = sum(F.bit_count(F.get("short", F.lit(i)).bitwiseXOR(F.get("other_short", F.lit(i))))
                    for i in range(bits // 64))
    return ((F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
            & (differing * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)))


def hubs(members: DataFrame, group: str) -> DataFrame:
    """For each ``group`` that ``members`` name, the ``code`` found in most groups, as ``hub``.

    Near copies of one text differ from it less than from each other. The text itself, or the copy with
    the fewest changes, shares most groups, so a comparison with it ties together what any other would.
    """
    times = members.groupBy("code").agg(F.count(F.lit(1)).alias("times"))
    return packed(members.join(times, "code").groupBy(group).agg(F.max(F.struct("times", "code")).alias("most")).select(
        group, F.col("most.code").alias("hub")))


def spokes(members: DataFrame, group: str) -> DataFrame:
    """The distinct pairs (a, b) of each group's hub and its other codes."""
    return (members.join(hubs(members, group), group).where("hub <> code")
            .select(F.least("hub", "code").alias("a"), F.greatest("hub", "code").alias("b")).distinct())


def still_apart(members: DataFrame, links: DataFrame, group: str) -> DataFrame:
    """(group, code, root) of the groups whose codes ``links`` don't all tie together, packed."""
    placed = packed(members.select(group, "code")
                    .join(components(links).withColumnRenamed("node", "code"), "code", "left")
                    .select(group, "code", F.coalesce("root", "code").alias("root")), longs=3)
    split = placed.groupBy(group).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return packed(placed.join(split.select(group), group), longs=3)


def confirmed_links(rows: DataFrame, firsts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set codes whose whole sets are similar enough, tying together all that ``pairs`` can tie.

    ``rows`` holds ``id`` and ``text``; ``firsts`` one ``first`` row id for each ``code``. Sets are
    compared for one partner of each first, then for the pairs that are still apart. Texts stay where
    they are: tasks list the sets of ids that pass a filter of fixed size, and joins leave out the others.
    """
    pairs = packed(pairs.join(firsts.toDF("a", "x"), "a").join(firsts.toDF("b", "y"), "b"), longs=4)
    wanted = IdFilter(pairs.select(F.explode(F.array("x", "y")).alias("id")))

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(wanted.rows(batch)):
                row, shingles = shingle_sets(data, offsets, words)
                edges = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(edges), pa.array(shingles.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(set_codes(row, shingles, part.num_rows)[1]), sets], ["id", "code", "shingles"])

    sets = packed(rows.where("id IS NOT NULL").mapInArrow(list_shingles, "id long, code long, shingles array<long>"),
                  longs=F.size("shingles") + 2)

    def confirmed(pairs: DataFrame) -> DataFrame:
        sized = (pairs.join(sets.toDF("x", "a", "left").hint("merge"), ["x", "a"])
                 .join(sets.toDF("y", "b", "right").hint("merge"), ["y", "b"])
                 .select("a", "b", F.size("left").alias("m"), F.size("right").alias("n"),
                         F.size(F.array_intersect("left", "right")).alias("both")))
        return packed(sized.where(F.col("both") * 100 >= (F.col("m") + F.col("n") - F.col("both")) * percent)
                      .select("a", "b").distinct())

    links = confirmed(pairs.groupBy("b", "y").agg(F.min(F.struct("a", "x")).alias("least")).select("least.*", "b", "y"))
    roots = components(links)
    apart = (pairs.join(roots.toDF("a", "p"), "a", "left").join(roots.toDF("b", "q"), "b", "left")
             .where(F.coalesce("p", "a") != F.coalesce("q", "b")).select("a", "x", "b", "y"))
    return links.union(confirmed(apart))
