"""Observation responses parsed as they land; the long observations table kept current.

A streaming aggregation holds, per series, the latest usable response seen so far (latest
``fetched_at``, ties by ``request_id``). Each micro-batch parses the responses that changed and
replaces those series' rows in a versioned table, so a series is swapped to its new response in
one commit. Unusable responses go to a quarantine table and never remove rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.functions.dates import strict_iso_date
from tidystage.sources import payloads
from tidystage.sources.tables import SCHEMAS
from tidystage.streaming.county import BATCH_BYTES, _run, read_deliveries
from tidystage.streaming.versioned import VersionedTable

OBSERVATIONS_SCHEMA = "series_id string, date date, value double, request_id string"


def _parse(chosen: DataFrame) -> DataFrame:
    parsed = chosen.select("series_id", "request_id", F.from_json(
        "body", f"struct<observations: array<struct<{payloads.OBSERVATION_RECORD}>>>").observations.alias("_a"))
    rows = parsed.select("series_id", "request_id", F.explode("_a").alias("_o"))
    return rows.select("series_id", strict_iso_date(F.col("_o.date")).alias("date"),
                       payloads.parse_value(F.col("_o.value")).alias("value"), "request_id")


def run_observation_stream(spark: SparkSession, deliveries: str, work_dir: str,
                           files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Process every landed response available now; returns the current observations table."""
    table = VersionedTable(spark, f"{work_dir}/table", OBSERVATIONS_SCHEMA, ["series_id"])
    responses = read_deliveries(spark, deliveries, SCHEMAS["api_responses"], files_per_batch, bytes_per_batch)
    obs = responses.where(F.col("endpoint") == payloads.OBSERVATIONS)
    ok = payloads.usable(F.lit(payloads.OBSERVATIONS))

    _run(obs.where(~ok).select("request_id", "series_id", "status",
                               payloads.unusable_reason("observations").alias("reason"), "fetched_at")
         .writeStream.format("parquet").option("path", f"{work_dir}/quarantine")
         .option("checkpointLocation", f"{work_dir}/checkpoint-quarantine"))

    latest = (obs.where(ok).groupBy("series_id")
              .agg(F.max_by(F.struct("request_id", "body"), F.struct("fetched_at", "request_id")).alias("_c"))
              .select("series_id", "_c.request_id", "_c.body"))

    def replace(batch: DataFrame, epoch: int) -> None:
        table.commit(epoch, _parse(batch), touched=batch)

    _run(latest.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint")
         .foreachBatch(replace))
    return table.read()


def quarantined(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/quarantine")
