"""Packed pieces hold every token once, in order, and fill nearly every sequence."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts
from tidystage.llm.packing import SIZE, VOCABULARY, packed_documents, plan

ODD = ["It's DON'T, stop... a_b. x1,y2. ΣΑΣ İx é Café, <|endoftext|> a\x1cb\x85c　d 漢字。ok!!, '''s", "ßẞ ŒUVRE, ½ ², ４２ naïve.\n",
       "İstanbul", "ΣΑΣ", "\u212belvin", "cafe\u0301", "\uf900\uf901"]


def test_round_trip(spark, tmp_path):
    texts = odd_texts() + ODD
    documents(spark, texts, "offset").write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_documents(spark, str(tmp_path)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert list(own.start) == list(range(0, len(ids), SIZE))
        for r in own.itertuples():
            part = ids[r.start:r.start + SIZE]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes())), text
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= SIZE
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // SIZE) + 1


def test_plan_is_complete_and_tight():
    rng = random.Random(2)
    for case in ({5: 3}, {2048: 9, 1: 4}, {1025: 50, 1000: 20}, {1 + int(rng.expovariate(1 / 300)) % 2047: rng.randint(1, 900) for _ in range(500)}):
        held = {}
        for n, lengths in plan(case):
            assert sum(lengths) <= SIZE
            for x in lengths:
                held[x] = held.get(x, 0) + n
        assert held == case
    assert sum(n for n, _ in plan(case)) <= 1.01 * sum(k * n for k, n in case.items()) / SIZE + 1
    assert plan({}) == []


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert packed_documents(spark, str(tmp_path)).collect() == []
