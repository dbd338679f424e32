"""Documents packed into as few token sequences of a fixed length as possible.

The lengths of all pieces form a histogram of at most ``SIZE`` bars. A configuration is a set of
lengths that fits one sequence. The linear program that covers the histogram with the fewest
configurations is solved by multiplicative weights: lengths that lag behind gain weight, and a
knapsack over the sequence finds the best configuration for the weights of each round. Its
solution is rounded down, and best fit places what is left, by counts of equal sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidystage.llm.texts import read_documents
from tidystage.session import cut_lineage

SIZE = 2048
ROUNDS = 60
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 1_500_000


class WordEncoder:
    """Token ids of whole texts, remembered by word.

    The tokenizer never joins what white space parts, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = list(map(self._words, texts))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        model, letters = self.tokenizer.model, [word for word in new if word.isalpha() and (word.isascii() or not _stays_whole(word))]
        for word in letters:  # one token run each, so the model can take them straight
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            self.known[word] = array("I", [t.id for t in model.tokenize(symbols)]).tobytes()
        new = list(new.difference(letters))
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", coded.ids).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words in lower case, without a full stop or comma at the end, which are tokens of their own.

        Texts for which this might change the ids stay whole: str.split also parts words at four
        control characters, a capital sigma has two lower forms, and marks may combine.
        """
        if _stays_whole(text):
            return [text]
        return _STOPS.sub(r" \1", text.lower()).split()


#: Byte-level vocabularies write bytes that are no visible character as those from 256 on.
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_UNSAFE = re.compile(r"[\x1c-\x1f\u03a3\u0130]|<\|")
_STOPS = re.compile(r"(?<=[^\W_])([.,])(?=\s|$)")
_encoders: dict[str, WordEncoder] = {}


def _stays_whole(text: str) -> bool:
    return bool(_UNSAFE.search(text)) or not is_normalized("NFC", text)


def pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of every row: its ids and a closing 0, cut after each ``SIZE`` ids.

    Null and empty texts make one piece of one id. ``ids_crc32`` is that of the piece's ids as
    little-endian 32-bit numbers.
    """
    schema = "piece int, start long, length long, ids_crc32 long"
    names = ["id", *[f.split()[0] for f in schema.split(", ")]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                coded = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                rows = [(key, k, k * SIZE, len(ids) // 4, zlib.crc32(ids))
                        for key, whole in zip(part.column(0).to_pylist(), coded)
                        for k, ids in enumerate(whole[i:i + 4 * SIZE] for whole in [whole + bytes(4)]
                                                for i in range(0, len(whole), 4 * SIZE))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64())
                                                  for n, c in zip(names, zip(*rows))], names)

    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, "id long, " + schema).withColumnRenamed("id", id)


def best_configuration(prices: np.ndarray) -> list[int]:
    """The lengths, repeats allowed, of greatest total price that fit one sequence: an unbounded knapsack."""
    lengths = np.flatnonzero(prices)
    value, last = np.zeros(SIZE + 1), np.zeros(SIZE + 1, np.int64)
    for room in range(int(lengths[0]), SIZE + 1):
        fit = lengths[:np.searchsorted(lengths, room, "right")]
        sums = value[room - fit] + prices[fit]
        k = int(np.argmax(sums))
        value[room], last[room] = sums[k], fit[k]
        if value[room - 1] > value[room]:
            value[room], last[room] = value[room - 1], 0
    found, room = [], SIZE
    while room:
        found.append(int(last[room]))
        room -= int(last[room]) or 1
    return [x for x in found if x]


def plan(histogram: dict[int, int]) -> list[tuple[int, list[int]]]:
    """(number of sequences, their lengths) that hold every piece of the histogram once."""
    left = np.zeros(SIZE + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    groups = [(int(left[SIZE]), [SIZE])] if left[SIZE] else []
    left[SIZE] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        need = left / max(1, int(np.ceil(left @ np.arange(SIZE + 1) / SIZE)))  # of each length in a mean sequence
        weights, covered, chosen = np.where(left > 0, 1.0, 0.0), np.zeros(SIZE + 1), {}
        for t in range(1, ROUNDS + 1):
            best = tuple(best_configuration(weights * np.arange(SIZE + 1)))
            chosen[best] = chosen.get(best, 0) + 1
            np.add.at(covered, list(best), 1)
            lag = need[lengths] - covered[lengths] / t
            weights[lengths] = np.exp(np.clip(lag / (need[lengths] + 1 / t), -1, 1) * 0.5)
        sequences = int(left @ np.arange(SIZE + 1)) // SIZE
        for lengths_in, n in sorted(chosen.items(), key=lambda c: -c[1]):
            kinds, each = np.unique(lengths_in, return_counts=True)
            n = int(min(n * sequences // ROUNDS, (left[kinds] // each).min()))
            if n:
                groups.append((n, list(lengths_in)))
                left[kinds] -= n * each
    room: dict[int, list[tuple[int, list[int]]]] = {SIZE - sum(c): [] for _, c in groups}
    for n, c in groups:
        room[SIZE - sum(c)].append((n, c))
    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = min(SIZE // length, rest)
                n, config, free = rest // each, [], SIZE
            else:
                n, config = room[free].pop()
                if not room[free]:
                    del room[free]
                each = min(free // length, rest)
                if n * each > rest:
                    used = rest // each
                    room.setdefault(free, []).append((n - used, config))
                    n = used
            room.setdefault(free - each * length, []).append((n, config + [length] * each))
            rest -= n * each
    return [g for gs in room.values() for g in gs]


def places(groups: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of one length go, by rank."""
    rows, ranks, sequence = [], np.zeros(SIZE + 1, np.int64), 0
    for n, config in groups:
        offset = 0
        for length in config:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(cut: DataFrame, id: str = "doc_id", parts: int = 32) -> DataFrame:
    """``cut`` (id, piece, start, length, ...) with ``sequence_id`` and ``offset``, gapless in each sequence.

    Pieces of one length are ranked in ``parts`` groups by the hash of their row, so that a length
    that most pieces share is no single task's work. The driver sees only counts by length and group.
    """
    part = F.pmod(F.xxhash64(id, "piece"), F.lit(parts)).cast("int")
    cut = cut_lineage(cut.withColumn("_part", part))
    counts = cut.groupBy("length", "_part").count().orderBy("length", "_part").collect()
    histogram, before = {}, {}
    for r in counts:
        before[r.length * parts + r._part] = histogram.get(r.length, 0)
        histogram[r.length] = histogram.get(r.length, 0) + r["count"]
    table = cut.sparkSession.sparkContext.broadcast((places(plan(histogram)), np.array(sorted(before.items()), np.int64).reshape(-1, 2)))
    ranked = cut.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(id, "piece")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, firsts = table.value
        keys = slots[:, 0] << 40 | slots[:, 1]
        for batch in batches:
            length, group, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_part", "_rank"))
            rank = rank - 1 + firsts[np.searchsorted(firsts[:, 0], length * parts + group), 1]
            at = np.searchsorted(keys, length << 40 | rank, "right") - 1
            kept = [i for i, n in enumerate(batch.schema.names) if n not in ("_part", "_rank")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept] + [pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])],
                [batch.schema.names[i] for i in kept] + ["sequence_id", "offset"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in cut.schema if f.name != "_part"]
    return ranked.mapInArrow(place, ", ".join([*kept, "sequence_id long", "offset long"]))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(pieces(read_documents(spark, root), path))
