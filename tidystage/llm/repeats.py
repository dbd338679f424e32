"""Passages that stand earlier in the corpus, removed byte by byte.

Every string of ``LENGTH`` bytes that also starts earlier is to go. Strings are ranked by growing
parts, and what is unique at one length is not looked at again:

1. Each string is filed under one of its short parts, the one with the least hash. Neighbouring
   strings mostly share it, so a run of them is one row. Parts that occur once settle their runs.
2. Runs with a repeated part are compared as a whole, with all the bytes that their strings cover.
   Of equal runs, all but the first are repeats throughout.
3. Only where different runs share a part are single strings compared. Each reaches at least ``SIDE``
   bytes beyond its part on one side, so runs that no other equals there need no comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.llm.texts import SpanHashes, mix, read_documents, text_slices
from tidystage.session import stored

LENGTH, PART = 100, 34
SIDE = (LENGTH - PART) // 2


def _least_parts(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each position, where the least of the next ``span`` hashes stands; the first one of equals."""
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def string_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, place, part hash, hash of all bytes covered) of each run.

    A place holds the start in the row, 7 bits for the part's distance from there, and 7 for the number of
    strings. The last hash ends in 12 bits each for the bytes left and right of the part, 0 if no string
    reaches ``SIDE`` bytes that way.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = SpanHashes(data)
    parts = hashes.windows(PART)
    at = _least_parts(parts, LENGTH - PART + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + LENGTH <= offsets[row + 1])
    new = np.flatnonzero(np.diff(at[starts], prepend=-1) != 0)
    first, n = starts[new], np.diff(np.r_[new, len(starts)])
    part, end = at[first], first + n - 1 + LENGTH
    whole = mix(SpanHashes(data, 1).of(first, end) + n.astype(np.uint64)) >> np.uint64(24)
    for start, reached in ((part - SIDE, part - first >= SIDE), (part + PART, end - part - PART >= SIDE)):
        start = np.where(reached, start, 0)
        side = np.where(reached, hashes.of(start, start + SIDE) % np.uint64(4095) + np.uint64(1), np.uint64(0))
        whole = whole << np.uint64(12) | side
    place = (first - offsets[row[first]]) << 14 | (part - first) << 7 | n
    return row[first], place, parts[part].view(np.int64), whole.view(np.int64)


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, start, end) in bytes of spans made of strings that start earlier; spans may overlap.

    Earlier means a smaller id, or the same id and an earlier start. Rows that share an id are
    judged alike. Null and short texts have no spans.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                row, *columns = string_runs(data, offsets)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), *map(pa.array, columns)],
                                                 ["id", "place", "part", "whole"])

    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                runs = part.column("runs")
                row = np.repeat(np.arange(part.num_rows), np.diff(runs.offsets.to_numpy()))
                place, left, right = (runs.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("place", "left", "right"))
                n = place & 127
                k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                before = np.repeat(place >> 7 & 127, n) - k  # bytes of the string before its part
                wanted = ((before < SIDE) | np.repeat(left, n)) & ((LENGTH - PART - before < SIDE) | np.repeat(right, n))
                row, at = np.repeat(row, n)[wanted], (np.repeat(place >> 14, n) + k)[wanted]
                here = offsets[row] + at
                codes = [pa.array(SpanHashes(data, k).of(here, here + LENGTH).view(np.int64)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(at), *codes], ["id", "start", "x", "y"])

    def repeated(place: str, *same: str) -> Column:  # whether a row of equal columns ``same`` stands earlier
        own = F.struct("id", place)
        return own > F.first(own).over(Window.partitionBy(*same).orderBy("id", place))

    def shared(side: Column) -> Column:  # whether another run with this part has the same bytes on a side
        return (side > 0) & (F.count_if(~F.col("copy")).over(Window.partitionBy("part", side)) > 1)

    # One shuffle settles the runs: what has no part in common with another is gone after it.
    runs = rows.mapInArrow(list_runs, "id long, place long, part long, whole long")
    by_part = Window.partitionBy("part")
    left, right = F.shiftright("whole", 12).bitwiseAND(4095), F.col("whole").bitwiseAND(4095)
    found = stored(runs.select("*", repeated("place", "part", "whole").alias("copy"),
                               (F.min("whole").over(by_part) < F.max("whole").over(by_part)).alias("unlike"))
                   .where("copy OR unlike").select("id", "place", "copy", shared(left).alias("left"), shared(right).alias("right"))
                   .where("copy OR left OR right"))
    start = F.shiftright("place", 14)
    copies = found.where("copy").select("id", start.alias("start"), (start + F.col("place").bitwiseAND(127) - 1 + LENGTH).alias("end"))
    by_text = found.where("NOT copy").groupBy("id").agg(F.collect_set(F.struct("place", "left", "right")).alias("runs"))
    # All texts move by id once, for these strings and for whatever a caller then joins with the texts.
    listed = rows.join(by_text.hint("merge"), "id", "left").withColumn("runs", F.coalesce("runs", F.array().cast(
        "array<struct<place:bigint,left:boolean,right:boolean>>")))
    strings = listed.mapInArrow(list_strings, "id long, start long, x long, y long")
    single = strings.select("id", "start", repeated("start", "x", "y").alias("copy")).where("copy")
    return copies.union(single.select("id", "start", (F.col("start") + LENGTH).alias("end")))


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``kept`` (the remaining bytes, joined), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row."""
    spans = repeated_spans(docs, id, text).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(spans.hint("merge"), "id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                found = part.column("spans")
                row = np.repeat(np.arange(part.num_rows), np.diff(found.offsets.to_numpy()))
                start, end = (found.flatten().field(f).to_numpy() + offsets[row] for f in ("start", "end"))
                covered = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1] > 0
                begins = covered.copy()
                begins[1:] &= ~covered[:-1]
                edges = offsets[offsets < len(data)]
                begins[edges] = covered[edges]
                sums = [np.r_[0, np.cumsum(x)] for x in (covered, begins)]
                kept = [data[a:b][~covered[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                     *[pa.array(s[offsets[1:]] - s[offsets[:-1]]) for s in sums]], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (rows.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")))
            .mapInArrow(remove, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document as a repeat of 100 bytes or more, and a digest of the rest."""
    return without_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
