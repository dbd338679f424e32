"""Streams over daily county deliveries.

* ``run_county_rollup_stream`` keeps the county table current: a streaming aggregation (update
  mode) holds one roll-up row per county in its state store, and every micro-batch replaces the
  changed rows in a versioned table, which writes little more than these.
* ``run_state_daily_reports`` counts reporting counties per state and day. A row is on time if it
  arrives before midnight UTC of its date plus 15 days; later rows go to a side table. Days are
  closed by the event-time watermark fourteen days after they end and emitted once.
* ``upsert_county_table`` is the batch counterpart of the first stream: each delivery day is
  rolled up and merged into the stored table, with the last merged day recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.functions.dates import midnight_utc, strict_iso_date, utc_day
from tidystage.operators.rollup import merge_rollups
from tidystage.plans.county import UNKNOWN_COUNTY, attach_survey, roll_up_counties, standardize_survey
from tidystage.session import cut_lineage, fresh_dir
from tidystage.sinks.files import exists, list_files, make_dirs
from tidystage.sources.tables import SCHEMAS
from tidystage.streaming.versioned import VersionedTable

KEYS = ["county", "state"]
ROLLUP_SCHEMA = ("county string, state string, cases bigint, deaths bigint, last_record_on date, fips bigint, "
                 "first_seen bigint")
REPORTS_SCHEMA = "state string, date date, reporting bigint, rows bigint, max_cases bigint"
CLOSE_DAYS = 15
# End-of-input marker: a row far in the future that moves the watermark past every real day.
END_OF_INPUT = dt.datetime(9000, 1, 1)


# Input bytes per micro-batch: big enough that a batch's fixed cost (state store, table commit)
# is small beside its work, small enough for the cluster to hold; size it to the cluster.
BATCH_BYTES = 4 << 30


def read_deliveries(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None,
                    bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Parquet deliveries under ``folder``, oldest file first.

    A micro-batch takes files up to ``bytes_per_batch`` of input, so catching up on a backlog
    runs in batches of bounded size whatever the size of each delivery; ``files_per_batch``
    bounds batches by file count instead.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- county table, continuously

def run_county_rollup_stream(spark: SparkSession, deliveries: str, mask_use: DataFrame, work_dir: str,
                             files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Process every delivery available now, then return the current county table."""
    table = VersionedTable(spark, f"{work_dir}/table", ROLLUP_SCHEMA, KEYS)
    deliveries_df = read_deliveries(spark, deliveries, SCHEMAS["county_daily"], files_per_batch, bytes_per_batch)
    rolled = roll_up_counties(deliveries_df, keep_first_date=True)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.commit(epoch, batch)

    _run(rolled.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint")
         .foreachBatch(merge))
    return current_county_table(spark, work_dir, mask_use)


def current_county_table(spark: SparkSession, work_dir: str, mask_use: DataFrame) -> DataFrame:
    stored = VersionedTable(spark, f"{work_dir}/table", ROLLUP_SCHEMA, KEYS).read().drop("first_seen")
    return attach_survey(stored, standardize_survey(mask_use))


# ---------------------------------------------------------------- state reports, closed by watermark

def _report_rows(rows: DataFrame, close_days: int) -> DataFrame:
    day = strict_iso_date("date")
    return rows.select(F.lower("state").alias("state"), F.lower("county").alias("county"), day.alias("date"),
                       "cases", "loaded_at", midnight_utc(F.date_add(day, close_days)).alias("close_at"))


def run_state_daily_reports(spark: SparkSession, deliveries: str, work_dir: str, close_input: bool = False,
                            files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES,
                            close_days: int = CLOSE_DAYS) -> DataFrame:
    """Process the deliveries available now; with ``close_input`` also close every open day.

    Closing is final: a later run over the same ``work_dir`` fails rather than lose its rows.
    Returns the closed days so far. Late rows are appended to ``<work_dir>/late``.
    """
    control = f"{work_dir}/control"
    if exists(spark, f"{work_dir}/input-closed"):
        raise RuntimeError(f"the input of {work_dir} was closed; process new deliveries in a new folder")
    make_dirs(spark, control)
    schema = SCHEMAS["county_daily"]
    rows = _report_rows(read_deliveries(spark, deliveries, schema, files_per_batch, bytes_per_batch)
                        .unionByName(spark.readStream.schema(schema).parquet(control)), close_days)
    on_time = F.col("loaded_at") < F.col("close_at")

    _run(rows.where(~on_time).drop("close_at").writeStream.format("parquet")
         .option("path", f"{work_dir}/late").option("checkpointLocation", f"{work_dir}/checkpoint-late"))

    counted = (rows.where(on_time).withColumn("_day", midnight_utc(F.col("date")))
               .withWatermark("_day", f"{close_days} days")
               .groupBy("state", "_day")
               .agg(F.size(F.collect_set(F.when(F.col("county") != UNKNOWN_COUNTY, F.col("county"))))
                    .cast("bigint").alias("reporting"),
                    F.count(F.lit(1)).alias("rows"), F.max("cases").alias("max_cases")))
    closed = f"{work_dir}/closed"

    def emit(batch: DataFrame, epoch: int) -> None:
        (batch.select("state", utc_day(F.col("_day")).alias("date"),"reporting", "rows", "max_cases")
         .write.mode("overwrite").parquet(f"{closed}/epoch={epoch}"))

    aggregate = (counted.writeStream.outputMode("append").option("checkpointLocation", f"{work_dir}/checkpoint")
                 .foreachBatch(emit))
    _run(aggregate)
    closed_flag = f"{work_dir}/input-closed"
    if close_input:
        marker = spark.createDataFrame([(END_OF_INPUT.date().isoformat(), None, None, None, 0, 0, END_OF_INPUT)],
                                       schema)
        marker.coalesce(1).write.mode("append").parquet(control)
        make_dirs(spark, closed_flag)
        _run(aggregate)
    return closed_reports(spark, work_dir)


def closed_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    folder = f"{work_dir}/closed"
    if not list_files(spark, f"{folder}/epoch=*/*.parquet"):
        return spark.createDataFrame([], REPORTS_SCHEMA)
    return (spark.read.schema(REPORTS_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
            .where(F.col("state").isNotNull()))


def late_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/late")


# ---------------------------------------------------------------- batch upsert by delivery day

#: Versions of the stored table that one delivery day may have.
COMMITS_PER_DAY = 10_000


def delivery_days(daily: DataFrame) -> list[dt.date]:
    """The UTC days of ``loaded_at`` present in the data: one entry per delivery."""
    return [r.d for r in daily.select(utc_day(F.col("loaded_at")).alias("d")).distinct().orderBy("d").collect()]


def upsert_county_table(spark: SparkSession, daily: DataFrame, mask_use: DataFrame, store_dir: str,
                        days_per_commit: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Merge every delivery day not yet merged into the stored roll-up, in day order.

    The stored table keeps, per county, the maxima, the latest date, and the county code with the
    arrival order it came from. Merging is associative and idempotent, so a group of pending days
    can be merged in one commit with exactly the result of merging them one by one; each commit is
    a version numbered by the last day it holds, and a rerun resumes with that day, since more of
    its rows may have arrived. ``days_per_commit``
    (default: all pending days) bounds a commit; ``stop_after`` stops after that many days.
    """
    table = VersionedTable(spark, store_dir, ROLLUP_SCHEMA, KEYS)
    done = last_merged_delivery(spark, store_dir)
    days = delivery_days(daily)
    again = [d for d in days if int(d.strftime("%Y%m%d")) == done]
    pending = [d for d in days if done is None or int(d.strftime("%Y%m%d")) > done]
    if stop_after is not None:
        pending = pending[:stop_after]
    step = days_per_commit or max(len(pending), 1)
    groups = [pending[i:i + step] for i in range(0, len(pending), step)] or [[]]
    groups[0] = again + groups[0]
    for group in filter(None, groups):
        start = dt.datetime.combine(group[0], dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(group[-1], dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        delivery = daily.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        delta = cut_lineage(roll_up_counties(delivery, keep_first_date=True))
        changed = table.read().join(delta.select(*KEYS), KEYS, "left_semi")
        version = max(int(group[-1].strftime("%Y%m%d")) * COMMITS_PER_DAY, (table.latest() or 0) + 1)
        table.commit(version, merge_rollups(
            changed, delta, KEYS, ["cases", "deaths", "last_record_on"], {"fips": "first_seen"}, ["first_seen"]))
    stored = table.read().drop("first_seen")
    return attach_survey(stored, standardize_survey(mask_use))


def last_merged_delivery(spark: SparkSession, store_dir: str) -> int | None:
    """The last delivery day in the stored table, as the number yyyyMMdd."""
    latest = VersionedTable(spark, store_dir, ROLLUP_SCHEMA, KEYS).latest()
    return latest and latest // COMMITS_PER_DAY


def county_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The county table maintained by merging each delivery day into a fresh stored table."""
    from tidystage.plans.county import read_inputs
    daily, masks = read_inputs(spark, root)
    return upsert_county_table(spark, daily, masks, fresh_dir(spark, "county-upsert"))


# ---------------------------------------------------------------- statements of the results in DuckDB SQL

STATE_DAILY_REPORTS_SQL = """
SELECT lower(state) AS state, CAST(date AS DATE) AS date,
       count(DISTINCT CASE WHEN lower(county) <> 'unknown' THEN lower(county) END) AS reporting,
       count(*) AS rows, max(cases) AS max_cases
FROM county_daily
WHERE timezone('UTC', loaded_at) < CAST(date AS DATE) + INTERVAL 15 DAY
GROUP BY 1, 2
"""
