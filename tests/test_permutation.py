"""The keyed permutation and the shuffled rows that it makes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tidystage.operators.permutation import permuted, shuffled_counts
from tidystage.plans import canopy


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 99_999])
def test_every_position_is_taken_once(n):
    orders = [permuted(np.arange(n), n, seed) for seed in (1, 2)]
    assert all((np.sort(order) == np.arange(n)).all() for order in orders)
    assert n < 5 or (orders[0] != orders[1]).any()


def test_positions_are_spread_evenly():
    counts = np.zeros((8, 8))
    for seed in range(4000):
        counts[np.arange(8), permuted(np.arange(8), 8, seed)] += 1
    assert abs(counts / 4000 - 1 / 8).max() < 0.03
    order = permuted(np.arange(100_000), 100_000, 7)
    assert abs(np.corrcoef(order[:-1], order[1:])[0, 1]) < 0.02


def test_shuffled_counts(spark):
    records = spark.createDataFrame([("a", 0, 7000), ("a", 5, 0), ("b", 0, 2999), ("b", 9, 1), ("c", 1, None)],
                                    "county string, value long, count long").repartition(3)
    whole = shuffled_counts(records, "count", ["value", "county"], 3)
    rows = [tuple(r) for r in whole.collect()]
    assert [r[2] for r in rows] == list(range(10_000))
    assert Counter(r[:2] for r in rows) == {(0, "a"): 7000, (0, "b"): 2999, (9, "b"): 1}
    assert "Exchange" not in whole._jdf.queryExecution().toString()
    assert [tuple(r) for r in shuffled_counts(records, "count", ["value", "county"], 3, 50).collect()] == rows[:50]
    assert shuffled_counts(records.where("county = 'c'"), "count", ["value"], 3).collect() == []


def test_sorted_order_beyond_the_lookup(spark, sf0001, monkeypatch):
    records, _ = canopy.corrected(spark, sf0001)
    looked_up = Counter(canopy.cells_in_order(records, 1).select("value", "county").collect())
    monkeypatch.setattr(canopy, "LOOKUP_RECORDS", 0)
    assert Counter(canopy.cells_in_order(records, 1).select("value", "county").collect()) == looked_up
    assert canopy.cells_in_order(records, 1, 20).collect() == canopy.cells_in_order(records, 1).limit(20).collect()
