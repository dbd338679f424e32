"""Secrets in texts: all rules run in one pass of a combined deterministic automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.automaton import Automaton
from tidystage.llm.texts import read_documents, text_slices


class Rule(NamedTuple):
    """``trigger`` is what every secret of this kind holds; ``span`` gives its exact bounds, or its group
    named ``secret`` does if what stands before it must be matched too.

    A span counts if its ``group`` has ``least`` bytes. Triggers are kept short and without long
    counts where they are rare anyway, since counts of several rules multiply the states.
    """

    kind: str
    trigger: bytes
    span: bytes
    group: int = 0
    least: int = 1


_KEYWORD = rb"(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = rb"""["']?\x20*[:=]\x20*["']?"""

RULES = (
    Rule("assign", _KEYWORD + _ASSIGN + rb"[A-Za-z0-9+/_.=-]",
         b"(" + _KEYWORD + b")" + _ASSIGN + rb"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]", rb"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", rb"[0-9a-f]{24}", rb"[0-9a-f]+", 0, 24),
    Rule("private_key", rb"PRIVATE KEY-----", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", rb"gh[opsur]_[A-Za-z0-9]", rb"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", rb"xox[abprs]-[A-Za-z0-9]", rb"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", rb"\.eyJ[A-Za-z0-9]", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("url_login", rb":[^\x00-\x20/:@\x7f-\xff]+@",
         # A long run of letters and digits is tried once, from its start, and not again from each letter.
         rb"(?<![A-Za-z0-9+.-])[0-9+.-]*+(?P<secret>[A-Za-z][A-Za-z0-9+.-]*+"
         rb"://[^\x00-\x20/:@\x7f-\xff]+:[^\x00-\x20/:@\x7f-\xff]+@)"),
)
BASE_KINDS = ("assign", "access", "hex")


@cache
def _compiled() -> tuple[Automaton, list[re.Pattern]]:
    return Automaton([r.trigger for r in RULES]), [re.compile(r.span) for r in RULES]


def spans_in(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, start, rule, end) of every secret, in order; starts and ends count code points.

    The automaton names the stretches between break bytes in which some rule has matched. A span
    cannot cross such a byte, so its exact bounds are then read off from its stretch alone.
    """
    automaton, patterns = _compiled()
    ended = automaton.matches(data)
    if not len(ended):
        return
    walls = np.r_[-1, np.flatnonzero(automaton.breaks[data]), len(data)]
    found = []
    for k in np.unique(np.searchsorted(walls, ended)):
        start, end = int(walls[k - 1]) + 1, int(walls[k])
        part = data[start:end].tobytes()
        for r, pattern in enumerate(patterns):
            secret = "secret" if pattern.groupindex else 0
            found += [(start + m.start(secret), r, start + m.end(secret)) for m in pattern.finditer(part)
                      if m.end(RULES[r].group) - m.start(RULES[r].group) >= RULES[r].least]
    row, points = -1, np.zeros(0, np.int64)
    for start, r, end in sorted(found):
        at = int(np.searchsorted(offsets, start, "right")) - 1
        if at != row:
            row, points = at, np.cumsum((data[offsets[at]:offsets[at + 1]] & 0xC0) != 0x80)
        before = lambda i: int(points[i - 1]) if i else 0
        yield row, before(start - int(offsets[row])), r, before(end - int(offsets[row]))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``secrets``: an array of (kind, start, end) for every row of ``docs``, ordered by
    start, then by the order of ``RULES``. Starts and ends count code points, the end is exclusive.

    Spans of one kind are the leftmost that do not overlap; spans of different kinds may. Null and
    empty texts have an empty array. Repeated rows stay. Other columns are not read.
    """
    kinds = [r.kind for r in RULES]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=4 << 20):
                found: list[list] = [[] for _ in range(rows.num_rows)]
                # A break byte between texts keeps the automaton from running on into the next one.
                apart = np.insert(data, offsets[1:-1], 10)
                for row, start, r, end in spans_in(apart, offsets + np.r_[np.arange(len(offsets) - 1), len(offsets) - 2]):
                    found[row].append({"kind": kinds[r], "start": start, "end": end})
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(scan, f"id {kind}, secrets array<struct<kind:string,start:int,end:int>>")
            .withColumnRenamed("id", id))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_documents(spark, root)).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
