"""Near-duplicate documents by compressed MinHash registers.

A hash deals the shingles of a document to 384 registers. A register keeps the least hash dealt to it
as the number of its leading zeros and the ten bits that follow, so that 14 bits stand for a hash of any
length. A register without a shingle copies another one, the same for every document, so that short
texts have no common empty registers. Two documents agree in a register as often as their sets are
similar, and a little more: bits that were left out make some unlike hashes look equal.

Documents that agree in all registers of a band become candidates; their estimated similarity, corrected
for such collisions, rules out most of the wrong ones, and whole sets decide the rest. With 64 bands of
six registers, four in a thousand million pairs of 80 % similarity have no band in common, and as few
pairs of 2 % have one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.components import components
from tidystage.llm.shingles import (HASH_BITS, confirmed_links, may_be_close, parity_sketches, set_codes,
                                   shingle_sets, spokes, still_apart)
from tidystage.llm.texts import mix, read_documents, text_slices
from tidystage.session import cut_lineage, packed

REGISTERS = 384
MANTISSA_BITS = 10
MOST_ZEROS = 15
BAND = 6
#: Bits of the parity sketch that is compared within a band.
PARITY_BITS = 1024
#: Standard deviations by which an estimate may fall short of the wanted similarity.
SLACK = 6.0
#: Row p, column r: where register r looks for a value at its p-th try.
_TRIES = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=0)


def registers(row: np.ndarray, shingles: np.ndarray, rows: int) -> np.ndarray:
    """The registers of each row, from its sorted shingle hashes; all zero for a row without any."""
    places = shingles * np.uint64(REGISTERS)  # the register, and above it the hash within the register
    at = row * REGISTERS + (places >> np.uint64(HASH_BITS)).astype(np.int64)
    least = np.r_[True, at[1:] != at[:-1]][:len(at)]
    fraction, exponent = np.frexp((places[least] & np.uint64((1 << HASH_BITS) - 1)).astype(np.float64))
    zeros = np.minimum(HASH_BITS - exponent, MOST_ZEROS)
    out, filled = np.zeros(rows * REGISTERS, np.uint16), np.zeros(rows * REGISTERS, bool)
    out[at[least]] = zeros << MANTISSA_BITS | (fraction * (2 << MANTISSA_BITS)).astype(np.int64) & (1 << MANTISSA_BITS) - 1
    filled[at[least]] = True
    empty = np.flatnonzero(~filled & np.repeat(filled.reshape(-1, REGISTERS).any(1), REGISTERS))
    for source in _TRIES:
        if not len(empty):
            break
        source = empty - empty % REGISTERS + source[empty % REGISTERS]
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(-1, REGISTERS)


def band_hashes(sketches: np.ndarray) -> np.ndarray:
    """One hash for each row and band; equal bands at different places differ."""
    count = REGISTERS // BAND
    bands = sketches[:, :count * BAND].reshape(len(sketches), count, BAND).astype(np.uint64)
    hashes = np.broadcast_to(np.arange(count, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND):
        hashes = mix(hashes * np.uint64(1 << 16) + bands[:, :, i] + np.uint64(1))
    return hashes.view(np.int64)


def _equal_registers(x: Column, y: Column) -> Column:
    """In how many of their four registers of 14 bits two longs agree."""
    carried = x.bitwiseXOR(y) + F.lit(0x3FFF3FFF3FFF3FFF)  # sets the 15th bit of each register that differs
    return 4 - F.bit_count(carried.bitwiseAND(F.lit(0x4000400040004000)))


def estimated_jaccard(equal: Column, count: int, m: Column, n: Column) -> Column:
    """Similarity of sets of ``m`` and ``n`` shingles that agree in ``equal`` of ``count`` registers.

    Unlike least hashes look equal with the chance that both fall into one cell of the compressed
    scale; cells near a hash x are on average 0.72 x / 2^10 wide.
    """
    chance = 0.72 / (1 << MANTISSA_BITS) * m * n / ((m + n) * (m + n))
    return (equal / count - chance) / (1 - chance)


def minhash_classes(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Rows whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more are
    linked; ``component_id`` is the smallest id reachable by links, and its rows are kept. Equal sets
    are compared once for all. In a band, all sets are first compared with the one that shares most
    bands, and only those still apart with each other. Null, empty and blank texts have no shingles,
    stay alone and are kept. Repeated rows get equal results. A row without an id is linked with nothing and kept. Bands are for
    similarities of 80 % and more; below that, links are missed more and more often.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                row, shingles = shingle_sets(data, offsets, words)
                sizes, codes = set_codes(row, shingles, part.num_rows)
                sketches = registers(row, shingles, part.num_rows)
                once = np.isin(np.arange(part.num_rows), np.unique(codes, return_index=True)[1]) & (sizes > 0)
                longs = pa.array(sketches.view(np.int64).ravel())
                edges = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * (REGISTERS // 4))
                bands = band_hashes(sketches[once])
                ends = np.r_[0, np.cumsum(once)].astype(np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes), pa.array(codes), pa.ListArray.from_arrays(edges, longs),
                     parity_sketches(row, shingles, np.full(part.num_rows, PARITY_BITS)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                    ["id", "size", "code", "sketch", "short", "bands"])

    described = cut_lineage(rows.mapInArrow(
        describe, "id long, size long, code long, sketch array<long>, short array<long>, bands array<long>"))
    filled = described.where("size > 0 AND id IS NOT NULL")
    firsts = packed(filled.groupBy("code").agg(F.min("id").alias("first")))
    banded = filled.select(F.explode("bands").alias("band"), "code")
    shared = banded.groupBy("band").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low < high")
    members = packed(banded.join(shared.select("band"), "band").distinct())
    wanted = firsts.join(members.select("code").distinct(), "code", "left_semi").select("code", F.col("first").alias("id"))
    sketches = packed(filled.join(wanted, ["code", "id"]).select("code", F.col("size").alias("n"), "sketch", "short")
                      .dropDuplicates(["code"]), longs=F.size("sketch") + F.size("short") + 2)

    def linked(pairs: DataFrame) -> DataFrame:
        equal = F.aggregate(F.zip_with("x", "y", _equal_registers), F.lit(0), lambda n, k: n + k)
        least = percent / 100 - SLACK * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
        close = (pairs.join(sketches.select(F.col("code").alias("a"), F.col("sketch").alias("x"), F.col("n").alias("m")), "a")
                 .join(sketches.select(F.col("code").alias("b"), F.col("sketch").alias("y"), "n"), "b")
                 .where(estimated_jaccard(equal, REGISTERS, F.col("m").cast("double"), F.col("n").cast("double")) >= least))
        return confirmed_links(rows, firsts, close.select("a", "b"), words, percent)

    links = linked(spokes(members, "band"))
    apart = packed(still_apart(members, links, "band").join(sketches, "code").select("band", "code", "root", "n", "short"),
                   longs=F.size("short") + 4)
    rivals = apart.toDF("band", "b", "other", "m", "other_short")
    pairs = (apart.join(rivals.hint("merge"), "band").where("root < other").where(may_be_close(percent, PARITY_BITS))
             .select(F.col("code").alias("a"), "b").distinct())
    links = links.union(linked(pairs))
    named = (links.join(firsts.select(F.col("code").alias("a"), F.col("first").alias("x")), "a")
             .join(firsts.select(F.col("code").alias("b"), F.col("first").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    roots = components(named).withColumnRenamed("node", "first")
    component = F.when(F.expr("size > 0 AND id IS NOT NULL"), F.coalesce("root", "first")).otherwise(F.col("id"))
    return (described.select("id", "size", "code").join(firsts, "code", "left")
            .join(roots, "first", "left")
            .select(F.col("id").alias(id), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def minhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of word pairs, its class of near duplicates at 80 %, and whether it is kept."""
    return minhash_classes(read_documents(spark, root), words=2)
