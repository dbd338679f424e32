"""Shards of near-equal size, from splitters drawn by a size-weighted sample of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidystage.llm.texts import read_documents
from tidystage.session import cut_lineage

SAMPLE_ROWS = 50_000
RANGES_PER_SHARD = 32


def range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters below ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return (F.when(key <= splitters[mid], range_of(key, splitters[:mid], first))
            .otherwise(range_of(key, splitters[mid + 1:], first + mid + 1)))


def _deal(pieces: list, shards: int) -> list[tuple[int, int, int, int]]:
    """(range, part, shard, first slot) for each piece: the largest first, each to the smallest shard.

    The parts of a range stay together unless the range outweighs a quarter of a shard.
    """
    most = sum(p.bytes for p in pieces) / shards / 4
    ranges: dict[int, list] = {}
    for p in pieces:
        ranges.setdefault(p.range, []).append(p)
    units = [u for ps in ranges.values() for u in ([ps] if sum(p.bytes for p in ps) <= most else [[p] for p in ps])]
    sizes, rows, dealt = [0] * shards, [0] * shards, []
    for unit in sorted(units, key=lambda u: (-sum(p.bytes for p in u), u[0].range, u[0].part)):
        to = min(range(shards), key=lambda s: (sizes[s], s))
        for p in unit:
            dealt.append((p.range, p.part, to, rows[to]))
            sizes[to] += p.bytes
            rows[to] += p.rows
    return dealt


def assign_shards(rows: DataFrame, shards: int, id: str, size: str, key: str) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Sums of ``size`` are nearly equal over the shards. Rows of one ``key`` (a long) share a shard
    unless their range of keys outweighs a quarter of one. Splitters are the quantiles of a sample
    that draws a row with probability proportional to its size (``SAMPLE_ROWS`` on average), so
    ranges have like sizes; an overfull range is subdivided by the hash of ``id``. The sample sets
    only the bounds of the ranges: their sizes are summed over all rows. What reaches the driver
    is one figure a range. Existing columns named ``shard`` or ``slot`` are replaced; null sizes
    count as 0, repeated rows each get a slot, and an empty table stays empty.
    """
    spark, amount = rows.sparkSession, F.coalesce(F.col(size), F.lit(0))
    rows = cut_lineage(rows.drop("shard", "slot"))
    total = rows.agg(F.sum(amount)).first()[0] or 0
    wanted = shards * RANGES_PER_SHARD
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("draw"), id), F.lit(1 << 40)) * (total / SAMPLE_ROWS / (1 << 40)) < amount)
    quantiles = drawn.agg(F.percentile_approx(key, [i / wanted for i in range(1, wanted)], 10 * wanted)).first()[0]
    ranged = rows.withColumn("_range", range_of(F.coalesce(F.col(key), F.lit(0)), sorted(set(quantiles or []))))
    full = F.greatest(F.lit(1), F.round(F.col("bytes") / F.lit(max(total, 1) / wanted))).cast("int")
    parts = {r.range: r.parts for r in ranged.groupBy(F.col("_range").alias("range")).agg(F.sum(amount).alias("bytes"))
             .select("range", full.alias("parts")).where("parts > 1").collect()}
    split = F.create_map(*[F.lit(x) for kv in parts.items() for x in kv])[F.col("_range")] if parts else F.lit(1)
    ranged = ranged.withColumn("_part", F.pmod(F.xxhash64(id), F.coalesce(split, F.lit(1))).cast("int"))
    pieces = (ranged.groupBy(F.col("_range").alias("range"), F.col("_part").alias("part"))
              .agg(F.sum(amount).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in ("_range", "_part", "shard")]
                          + [T.StructField("_first", T.LongType())])
    dealt = spark.createDataFrame(_deal(pieces, shards), schema)
    order = Window.partitionBy("_range", "_part").orderBy(key, id)
    return (ranged.withColumn("_row", F.row_number().over(order)).join(F.broadcast(dealt), ["_range", "_part"])
            .withColumn("slot", F.col("_first") + F.col("_row") - 1).drop("_range", "_part", "_row", "_first"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 8 shards of near-equal UTF-8 size, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"))
    return assign_shards(rows, 8, "doc_id", "size", "key").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
