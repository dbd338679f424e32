"""Seeded draws of whole groups, dealing groups to recipients, and seeded shuffles.

Every random choice comes from ``seeded_hash``, a pure function of the seed and a key, so a
result never depends on partitioning, task order or retries.

The pools drawn from are lists of *groups* (states, panels), one row per group. Numbering a
pool uses an unpartitioned window, which is fine for a list of groups and is never applied to
fact rows. The draws themselves are ``n`` rows, ``n`` being the number of recipients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystage.functions.hashing import seeded_hash, seeded_pick
from tidystage.operators.quality import guard, problems

#: Draws of up to this number (a few MB) are broadcast.
BROADCAST_DRAWS = 100_000


def number_keys(df: DataFrame, key: str, name: str = "key_no") -> DataFrame:
    """Distinct values of ``key`` numbered from 0 in ascending (code point) order."""
    keys = df.select(key).distinct()
    return keys.withColumn(name, (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def pool_problems(pool: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """``problem`` rows for an empty pool, or (with ``n``) a pool too small for ``n`` distinct draws."""
    m = pool.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    bad = (m == 0) if n is None else ((m == 0) | (m < n))
    text = "cannot draw from an empty pool" if n is None else f"cannot draw {n} distinct groups from a smaller or empty pool"
    return problems(pool.sparkSession.range(1).where(bad), text)


def _draw_ids(pool: DataFrame, n: int) -> DataFrame:
    return pool.sparkSession.range(n).select(F.col("id").cast("int").alias("draw_id"))


def draw_with_replacement(pool: DataFrame, key: str, n: int, seed: int | str, checked: bool = True) -> DataFrame:
    """``n`` independent uniform draws from the distinct values of ``key``.

    Draw ``i`` takes pool entry ``h(seed, i) mod m`` of the pool sorted ascending. An empty
    pool raises.
    """
    numbered = number_keys(pool, key, "_no")
    m = numbered.agg(F.count(F.lit(1))).scalar()
    draws = _draw_ids(pool, n).withColumn("_no", seeded_pick(seed, F.col("draw_id"), m).cast("int"))
    out = draws.join(numbered, "_no").select("draw_id", key)
    return guard(out, pool_problems(pool, key)) if checked else out


def draw_without_replacement(pool: DataFrame, key: str, n: int, seed: int | str, checked: bool = True) -> DataFrame:
    """``n`` distinct values of ``key`` in a uniformly random order.

    Sorting the pool by ``h(seed, value)`` gives a uniform permutation; its first ``n`` entries
    are a uniform ``n``-subset in uniform order. They are taken by a distributed top-``n`` before
    numbering, so only ``n`` rows meet in one task. Raises if the pool is empty or smaller than ``n``.
    """
    keys = pool.select(key).distinct()
    head = keys.withColumn("_h", seeded_hash(seed, F.col(key))).orderBy("_h", key).limit(n)
    ranked = head.withColumn("draw_id", (F.row_number().over(Window.orderBy("_h", key)) - 1).cast("int"))
    out = ranked.select("draw_id", key)
    return guard(out, pool_problems(pool, key, n)) if checked else out


def draw_weighted(pool: DataFrame, key: str, weight: str, n: int, seed: int | str,
                  checked: bool = True) -> DataFrame:
    """``n`` independent draws, value ``v`` drawn with probability ``weight(v) / total``.

    Each draw picks a point ``t = h(seed, i) mod total`` on the line of cumulative integer
    weights. The lookup of the interval holding ``t`` is an equi-join on fixed-width buckets
    of that line followed by a range filter, so it never forms all pairs.
    """
    grouped = pool.groupBy(key).agg(F.sum(weight).cast("bigint").alias("_w")).where(F.col("_w") > 0)
    line = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = grouped.withColumn("_hi", F.sum("_w").over(line)).withColumn("_lo", F.col("_hi") - F.col("_w"))
    stats = grouped.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("m"))
    total = stats.select("total").scalar()
    width = stats.select(F.greatest(F.lit(1), F.col("total") / F.col("m")).cast("bigint")).scalar()
    buckets = cum.withColumn("_b", F.explode(F.sequence(int_div(F.col("_lo"), width),
                                                        int_div(F.col("_hi") - 1, width))))
    draws = _draw_ids(pool, n).withColumn("_t", seeded_pick(seed, F.col("draw_id"), F.coalesce(total, F.lit(0))))
    draws = draws.withColumn("_b", int_div(F.col("_t"), width))
    hit = draws.join(buckets, "_b").where((F.col("_lo") <= F.col("_t")) & (F.col("_t") < F.col("_hi")))
    out = hit.select("draw_id", key)
    return guard(out, pool_problems(grouped, key)) if checked else out


def draw_weighted_distinct(pool: DataFrame, key: str, weight: str, n: int | None, seed: int | str,
                           checked: bool = True) -> DataFrame:
    """``n`` different values of ``key`` (all if None), each next one drawn in proportion to its weight.

    Every value waits for an exponential time whose rate is its weight, taken from a seeded hash. The
    order in which waits end is that of draws without replacement, so the first ``n`` come from one
    distributed top-``n``. Raises if the pool is empty or smaller than ``n``.
    """
    grouped = pool.groupBy(key).agg(F.sum(weight).alias("_w")).where(F.col("_w") > 0)
    chance = (seeded_hash(seed, F.col(key)) + 1) / F.lit(float(1 << 60) + 1024)  # above 0 and below 1
    ordered = grouped.select(key, (-F.log(chance) / F.col("_w")).alias("_wait")).orderBy("_wait", key)
    head = ordered if n is None else ordered.limit(n)
    number = (F.row_number().over(Window.orderBy("_wait", key)) - 1).cast("int")  # one row per drawn group
    out = head.select(number.alias("draw_id"), key)
    return guard(out, pool_problems(grouped, key, n)) if checked else out


def deal_groups(data: DataFrame, draws: DataFrame, key: str, n: int, sample_col: str = "sample_id") -> DataFrame:
    """Give each of ``n`` draws every row of its group; a group drawn twice appears under both ids.

    Up to ``BROADCAST_DRAWS`` draws are sent to every task, so the data is not shuffled; beyond
    that both sides are joined by a shuffle.
    """
    d = draws.withColumnRenamed("draw_id", sample_col)
    return data.join(F.broadcast(d) if n <= BROADCAST_DRAWS else d, key)


def row_key(columns: Sequence[str]) -> Column:
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns])


def shuffle_rows(df: DataFrame, seed: int | str, key_columns: Sequence[str]) -> DataFrame:
    """Seeded random permutation: a distributed sort on ``h(seed, row key)``, ties by the key.

    ``key_columns`` must identify a row; the permutation is then reproducible for the seed.
    """
    return df.withColumn("_h", seeded_hash(seed, row_key(key_columns))).orderBy("_h", *key_columns).drop("_h")
