"""Requests to the series web service, made from Spark tasks and landed once.

A transport is any picklable callable ``(endpoint, query, request_id) -> (status, body)``.

The request table is built with DataFrame operations: one request per tag search (and per
further page once the first page tells how many records there are) and one per series id.
Requests are spread over a fixed number of partitions and sent from ``mapInPandas`` through a
*transport*, a small picklable object that turns a request into ``(status, body)``. The service
key is held by the transport and added only when a request is sent, so it never appears in a
column, a plan or a landed row.

Payloads are written to Parquet as soon as they are fetched and read back from there, so
recomputing a downstream plan never calls the service again. The landed rows are also the ledger of
requests: one with a usable answer is never sent again into the same folder, so a job that stopped
halfway goes on where it was. Whether an answer is usable depends on its body as well as its status;
``latest_responses`` gives the last answer to each request.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.sinks.files import list_files
from tidystage.sources.payloads import OBSERVATIONS, RECORDS_KEY, SEARCH, TAGS, usable
from tidystage.sources.tables import SCHEMAS

PAGE_SIZE = 1000
REQUEST_SCHEMA = "request_id string, endpoint string, series_id string, tag_names string, page int, query string"


class Pace(NamedTuple):
    """How requests are sent: one without a usable answer up to ``attempts`` times, ``wait`` seconds
    apart at first and twice as long each time, and all tasks together at most ``per_minute``."""

    attempts: int = 5
    wait: float = 2.0
    per_minute: int | None = 100


def request_key(endpoint: str, series_id: str | None, tag_names: str | None, page: int) -> str:
    """Stable id of a request: a hash of what is asked for (never of the key)."""
    text = f"{endpoint}|{series_id or ''}|{tag_names or ''}|{page}"
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def _with_ids(df: DataFrame, excluded: str = "") -> DataFrame:
    text = F.concat_ws("|", F.col("endpoint"), F.coalesce("series_id", F.lit("")),
                       F.coalesce("tag_names", F.lit("")), F.col("page").cast("string"),
                       *([F.lit(excluded)] if excluded else []))
    return (df.withColumn("request_id", F.substring(F.sha1(text), 1, 20))
            .select(*[c.split()[0] for c in REQUEST_SCHEMA.split(", ")]))


def search_requests(spark: SparkSession, searches: Sequence[Sequence[str]], pages: DataFrame | None = None,
                    excluded: Sequence[str] = ()) -> DataFrame:
    """Page 0 of each tag search, plus ``pages`` rows ``(tag_names, page)`` if given. Series with
    any of the ``excluded`` tags are left out by the service."""
    first = spark.createDataFrame([(";".join(tags), 0) for tags in searches], "tag_names string, page int")
    rows = first if pages is None else first.unionByName(pages).distinct()
    without = f"&exclude_tag_names={urllib.parse.quote(';'.join(excluded))}" if excluded else ""
    query = F.concat(F.lit("tag_names="), F.url_encode("tag_names"), F.lit(f"{without}&limit={PAGE_SIZE}&offset="),
                     (F.col("page") * PAGE_SIZE).cast("string"))
    return _with_ids(rows.select(F.lit(SEARCH).alias("endpoint"), F.lit(None).cast("string").alias("series_id"),
                                 "tag_names", "page", query.alias("query")), ";".join(excluded))


def tag_requests(spark: SparkSession) -> DataFrame:
    row = spark.createDataFrame([(0,)], "page int")
    return _with_ids(row.select(F.lit(TAGS).alias("endpoint"), F.lit(None).cast("string").alias("series_id"),
                                F.lit(None).cast("string").alias("tag_names"), "page", F.lit("").alias("query")))


def series_requests(series: DataFrame) -> DataFrame:
    """One request for the observations of each distinct ``series_id``."""
    ids = series.select("series_id").where(F.col("series_id").isNotNull()).distinct()
    return _with_ids(ids.select(F.lit(OBSERVATIONS).alias("endpoint"), "series_id",
                                F.lit(None).cast("string").alias("tag_names"), F.lit(0).alias("page"),
                                F.concat(F.lit("series_id="), F.url_encode("series_id")).alias("query")))


def observation_requests(catalog: DataFrame, frequency: str | None = "Q", adjustment: str | None = "NSA") -> DataFrame:
    """One request per catalogue series of the given frequency and seasonal adjustment, by default
    those the panels are made of; None takes every value."""
    wanted = F.lit(True)
    for column, value in (("frequency_short", frequency), ("seasonal_adjustment_short", adjustment)):
        wanted = wanted if value is None else wanted & (F.col(column) == value)
    return series_requests(catalog.where(wanted).select(F.col("id").alias("series_id")))


class HttpTransport:
    """Sends requests to the service over HTTPS; the key is appended only when sending."""

    def __init__(self, base_url: str, key: str, timeout: float = 30.0):
        self.base_url, self._key, self.timeout = base_url.rstrip("/"), key, timeout

    def __call__(self, endpoint: str, query: str, request_id: str) -> tuple[int, str]:
        sep = "&" if query else ""
        url = f"{self.base_url}/{endpoint}?{query}{sep}api_key={urllib.parse.quote(self._key)}&file_type=json"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def is_usable(endpoint: str, status: int, body: str) -> bool:
    """Status 200 and the endpoint's array of records in the body."""
    try:
        return status == 200 and isinstance(json.loads(body).get(RECORDS_KEY[endpoint]), list)
    except (ValueError, AttributeError):
        return False


def fetch(requests: DataFrame, transport, partitions: int = 8, pace: Pace = Pace()) -> DataFrame:
    """Send every request from the executors; rows as landed: ``api_responses`` columns.

    Only the last answer to a request is returned when it had to be repeated.
    """
    gap = 60 * partitions / pace.per_minute if pace.per_minute else 0.0

    def send(endpoint: str, query: str, request_id: str) -> tuple[int, str]:
        for attempt in range(pace.attempts):
            time.sleep(max(gap, pace.wait * 2 ** (attempt - 1) if attempt else 0))
            try:
                status, body = transport(endpoint, query, request_id)
            except OSError as err:
                status, body = 599, json.dumps({"error_message": str(err)})
            if is_usable(endpoint, status, body):
                break
        return status, body

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers, times = [], []
            for rid, ep, q in zip(b["request_id"], b["endpoint"], b["query"]):
                answers.append(send(ep, q, rid))
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame({"request_id": b["request_id"], "endpoint": b["endpoint"],
                                "series_id": b["series_id"], "tag_names": b["tag_names"], "page": b["page"],
                                "fetched_at": times, "status": [s for s, _ in answers], "body": [t for _, t in answers]})

    return requests.repartition(partitions, "request_id").mapInPandas(call, SCHEMAS["api_responses"])


def landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """The rows landed under ``path`` so far."""
    if not list_files(spark, f"{path}/*.parquet"):
        return spark.createDataFrame([], SCHEMAS["api_responses"])
    return spark.read.schema(SCHEMAS["api_responses"]).parquet(path)


def fetch_and_land(spark: SparkSession, requests: DataFrame, transport, path: str, partitions: int = 8,
                   pace: Pace = Pace()) -> DataFrame:
    """Send the requests that have no usable answer under ``path`` yet, add the answers there, and
    return all that is landed."""
    answered = landed_responses(spark, path).where(usable()).select("request_id")
    open_requests = requests.join(answered, "request_id", "left_anti").select(requests.columns)
    fetch(open_requests, transport, partitions, pace).write.mode("append").parquet(path)
    return landed_responses(spark, path)


def latest_responses(landed: DataFrame) -> DataFrame:
    """The last response to each request, so that a refusal counts only until the request succeeds."""
    row = F.max_by(F.struct(*landed.columns), "fetched_at").alias("_r")
    return landed.groupBy("request_id").agg(row).select("_r.*")


def more_pages(landed: DataFrame) -> DataFrame:
    """``(tag_names, page)`` for every page after the first that a search's count calls for."""
    first = landed.where((F.col("endpoint") == SEARCH) & (F.col("page") == 0) & (F.col("status") == 200))
    count = F.get_json_object("body", "$.count").cast("bigint")
    last = F.greatest(F.lit(0), ((count + PAGE_SIZE - 1 - F.pmod(count + PAGE_SIZE - 1, F.lit(PAGE_SIZE)))
                                 / PAGE_SIZE).cast("int") - 1)
    return (first.select("tag_names", last.alias("_last")).where(F.col("_last") >= 1)
            .select("tag_names", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("page")))


def fetch_searches(spark: SparkSession, searches: Sequence[Sequence[str]], transport, landing: str,
                   partitions: int = 8, pace: Pace = Pace(), excluded: Sequence[str] = ()) -> DataFrame:
    """Fetch every page of each search, without series that have an ``excluded`` tag, and land them
    under ``landing``; returns the landed table."""
    landed = fetch_and_land(spark, search_requests(spark, searches, excluded=excluded), transport, landing, partitions, pace)
    extra = more_pages(landed)
    if not extra.isEmpty():
        pages = search_requests(spark, searches, extra, excluded).where(F.col("page") >= 1)
        landed = fetch_and_land(spark, pages, transport, landing, partitions, pace)
    return landed


def fetch_payloads(spark: SparkSession, catalog: DataFrame, searches: Sequence[Sequence[str]], transport,
                   landing: str, partitions: int = 8, pace: Pace = Pace()) -> DataFrame:
    """Fetch the tag vocabulary, every page of each search and the observations of a stored
    catalogue's series, and land them under ``landing``; returns the landed table."""
    fetch_and_land(spark, tag_requests(spark), transport, landing, partitions, pace)
    fetch_searches(spark, searches, transport, landing, partitions, pace)
    return fetch_and_land(spark, observation_requests(catalog), transport, landing, partitions, pace)
