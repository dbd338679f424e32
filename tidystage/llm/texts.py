"""Texts as flat byte arrays, and hashes of any part of them, for work inside Arrow tasks.

A batch of texts is one UTF-8 buffer with row offsets. Word bounds, word hashes and window hashes
come from whole-array operations on that buffer, so no text is looped over in Python. Buffers are
cut into slices of about ``SLICE_BYTES``, which bounds a task's memory whatever a batch holds; a
longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_SYMBOLS = _rng.integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes of words: all but the space and the control characters tab to carriage return.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes with the letters A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES,
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts as bytes and each row's offset; a null text is empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


class IdFilter:
    """Tells in any task which rows may have one of many ids, from a bit for each remainder of an id.

    The bits have a fixed size (1 MB), whatever the number of ids; with very many, most rows pass. Rows
    that pass still need an exact join, but far less is shuffled for it.
    """

    BITS, PART_BITS = 1 << 23, 1 << 15

    def __init__(self, ids: DataFrame):
        """``ids`` has the whole-number column ``id``."""
        place = F.col("id").bitwiseAND(self.BITS - 1) + 1
        parts = (ids.where("id IS NOT NULL").groupBy(F.bitmap_bucket_number(place).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
        self.bits = np.zeros((self.BITS // self.PART_BITS, self.PART_BITS // 8), np.uint8)
        for part, packed in parts:
            self.bits[part - 1] = np.frombuffer(packed, np.uint8)
        self.bits = self.bits.ravel()

    def rows(self, batch: pa.RecordBatch, id: str = "id") -> pa.RecordBatch:
        """The rows of a batch that may have one of the ids; the batch has no null ids."""
        place = batch.column(id).to_numpy() & self.BITS - 1
        return batch.filter(pa.array(self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power_table(kind: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    if kind not in _powers or len(_powers[kind][0]) < n:
        size = max(n, SLICE_BYTES * 2)
        inverse = pow(_BASES[kind], -1, 1 << 64)
        _powers[kind] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                              for b in (_BASES[kind], inverse))
    return _powers[kind]


class SpanHashes:
    """64-bit hashes of any parts of a byte array, from one polynomial prefix sum over it.

    Equal parts have equal hashes wherever they stand. ``kind`` (0 or 1) picks one of two
    independent functions.
    """

    def __init__(self, data: np.ndarray, kind: int = 0):
        powers, self.inverses = _power_table(kind, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[kind][data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every part of ``size`` bytes, by start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverses[:n])


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the index of its first word (one more at the end)."""
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)
