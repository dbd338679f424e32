"""Landed responses of the series web service, parsed inside the JVM.

Responses are landed once as rows ``(request_id, endpoint, series_id, tag_names, page,
fetched_at, status, body)``; every job parses the stored bodies, so recomputing a plan never
fetches again. A response is *usable* when its status is 200 and its JSON body holds the array
expected for its endpoint. ``from_json`` gives NULL for a missing key, so usability is checked
explicitly and jobs that require usable responses fail on any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.functions.dates import strict_iso_date
from tidystage.operators.quality import guard, problems
from tidystage.session import spread

TAGS = "tags"
SEARCH = "tags/series"
OBSERVATIONS = "series/observations"

# The array each endpoint's body must hold.
RECORDS_KEY = {TAGS: "tags", SEARCH: "seriess", OBSERVATIONS: "observations"}

SERIES_RECORD = ("id string, title string, frequency_short string, seasonal_adjustment_short string, "
                 "units string")
TAG_RECORD = "name string, group_id string, notes string, created string, popularity bigint, series_count bigint"
OBSERVATION_RECORD = "realtime_start string, realtime_end string, date string, value string"
MISSING_VALUE = "."


def holds_array(body: Column, key: str) -> Column:
    """True when ``body`` is a JSON object whose ``key`` holds an array."""
    return F.coalesce(F.json_array_length(F.get_json_object(body, f"$.{key}")).isNotNull(), F.lit(False))


def usable(endpoint: Column | None = None) -> Column:
    """Status 200 and the endpoint's array present in the body."""
    ep = F.col("endpoint") if endpoint is None else endpoint
    body = F.col("body")
    has = F.lit(False)
    for name, key in RECORDS_KEY.items():
        has = F.when(ep == name, holds_array(body, key)).otherwise(has)
    return (F.col("status") == 200) & has


def unusable_reason(key: str) -> Column:
    return (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
            .when(~holds_array(F.col("body"), key), F.lit(f"no {key} array")))


def response_problems(responses: DataFrame, endpoint: str) -> DataFrame:
    """``problem`` rows for responses of ``endpoint`` that are not usable."""
    key = RECORDS_KEY[endpoint]
    bad = (responses.where(F.col("endpoint") == endpoint)
           .select("request_id", unusable_reason(key).alias("reason")).where(F.col("reason").isNotNull()))
    return problems(bad, F.concat(F.lit(f"unusable {endpoint} response "), F.col("request_id"), F.lit(": "),
                                  F.col("reason")))


def records(responses: DataFrame, endpoint: str, record_ddl: str, keep: list[str]) -> DataFrame:
    """One row per element of each response's records array, with its 0-based ``pos``.

    Pair with ``response_problems``: a job built on these rows fails if any response is unusable.
    """
    key = RECORDS_KEY[endpoint]
    rows = responses.where(F.col("endpoint") == endpoint)
    parsed = rows.select(*keep, F.from_json("body", f"struct<{key}: array<struct<{record_ddl}>>>")[key].alias("_a"))
    return parsed.select(*keep, F.posexplode("_a").alias("pos", "_r"))


def search_rows(responses: DataFrame) -> DataFrame:
    out = records(responses, SEARCH, SERIES_RECORD, ["request_id", "tag_names", "page"])
    return out.select("request_id", "tag_names", "page", F.col("pos").cast("int"),
                      "_r.id", "_r.title", "_r.frequency_short", "_r.seasonal_adjustment_short", "_r.units")


def search_records(responses: DataFrame) -> DataFrame:
    """Catalogue rows of the landed tag searches; fails on any unusable search response."""
    return guard(search_rows(responses), response_problems(responses, SEARCH))


def tag_rows(responses: DataFrame) -> DataFrame:
    out = records(responses, TAGS, TAG_RECORD, ["request_id", "fetched_at"])
    pick = F.max_by(F.struct("_r.group_id", "_r.popularity", "_r.series_count", "_r.created"),
                    F.struct("fetched_at", "request_id", "pos"))
    return (out.groupBy(F.col("_r.name").alias("name")).agg(pick.alias("_t"))
            .select("name", "_t.group_id", "_t.popularity", "_t.series_count", "_t.created"))


def tag_catalog(responses: DataFrame) -> DataFrame:
    """The tag vocabulary: one row per tag name, from the latest response that lists it."""
    return guard(tag_rows(responses), response_problems(responses, TAGS))


def observation_responses(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("endpoint") == OBSERVATIONS)


def chosen_observation_responses(responses: DataFrame) -> DataFrame:
    """Per series, the usable observation response with the latest ``fetched_at``
    (ties: greatest ``request_id``), as ``(series_id, request_id, body)``."""
    obs = spread(observation_responses(responses).where(usable(F.lit(OBSERVATIONS))), "series_id")
    pick = F.max_by(F.struct("request_id", "body"), F.struct("fetched_at", "request_id"))
    return obs.groupBy("series_id").agg(pick.alias("_c")).select("series_id", "_c.request_id", "_c.body")


def parse_value(text: Column) -> Column:
    """Observation value text as a double; ``.`` is missing, other bad text raises."""
    return F.when(text == MISSING_VALUE, F.lit(None).cast("double")).otherwise(text.cast("double"))


def observations(responses: DataFrame) -> DataFrame:
    """The long observations table ``(series_id, date, value, request_id)``."""
    chosen = chosen_observation_responses(responses)
    parsed = chosen.select("series_id", "request_id",
                           F.from_json("body", f"struct<observations: array<struct<{OBSERVATION_RECORD}>>>")
                           .observations.alias("_a"))
    rows = parsed.select("series_id", "request_id", F.explode("_a").alias("_o"))
    return rows.select("series_id", strict_iso_date(F.col("_o.date")).alias("date"),
                       parse_value(F.col("_o.value")).alias("value"), "request_id")


def store_observations(responses: DataFrame, path: str) -> DataFrame:
    """Parse every series once, write the long table to ``path`` partitioned by series, and read it back.

    Each series lies in one file, in order of date, so a job that needs a few series reads only those.
    """
    (observations(responses).repartition("series_id").sortWithinPartitions("series_id", "date")
     .write.partitionBy("series_id").parquet(path))
    return read_observations(responses.sparkSession, path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema("date date, value double, request_id string, series_id string").parquet(path)
    return stored.select("series_id", "date", "value", "request_id")


def quarantine(responses: DataFrame) -> DataFrame:
    """Observation responses set aside: unusable ones and usable ones replaced by a later fetch."""
    obs = observation_responses(responses)
    chosen = chosen_observation_responses(responses).select("series_id", F.col("request_id").alias("_chosen"))
    reason = F.coalesce(unusable_reason("observations"),
                        F.when(F.col("_chosen") != F.col("request_id"), F.lit("superseded")))
    return (obs.join(chosen, "series_id", "left")
            .select("request_id", "series_id", "status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def fetch_status(responses: DataFrame) -> DataFrame:
    """Fetch history per requested series and the response a parse would use."""
    obs = observation_responses(responses).withColumn("_ok", usable(F.lit(OBSERVATIONS)))
    return obs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("responses"), F.max("_ok").alias("usable"),
        F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by(F.when(F.col("_ok"), F.col("request_id")),
                 F.when(F.col("_ok"), F.struct("fetched_at", "request_id"))).alias("chosen_request"))


def status_summary(responses: DataFrame) -> DataFrame:
    return (responses.withColumn("usable", usable())
            .groupBy("endpoint", "status", "usable")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("series_id").alias("series"),
                 F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")))
