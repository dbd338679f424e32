"""Shards hold every row once, with gapless slots and near-equal sizes, whatever the skew."""

import random

from pyspark.sql import functions as F

from tidystage.llm.sharding import assign_shards


def shards_of(spark, rows, shards=4):
    df = spark.createDataFrame(rows, "id long, size long, key long, shard string")
    return assign_shards(df, shards, "id", "size", "key").collect()


def test_sizes_slots_and_groups(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 500), 7 if i % 3 == 0 else rng.randint(-2**62, 2**62) if i % 5 else 11 + i // 50, "x")
            for i in range(6000)]
    got = shards_of(spark, rows)
    assert sorted((r.id, r.size, r.key) for r in got) == sorted(r[:3] for r in rows)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 4
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    small = {}
    for r in got:
        if r.key != 7:  # the key of a third of all rows has to be split
            small.setdefault(r.key, set()).add(r.shard)
    assert all(len(s) == 1 for s in small.values())


def test_odd_tables(spark):
    assert shards_of(spark, []) == []
    got = shards_of(spark, [(1, None, None, None), (1, None, None, None), (2, 5, 3, None)])
    assert len(got) == 3 and len({(r.shard, r.slot) for r in got}) == 3
