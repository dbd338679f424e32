"""Data vintage: how the observations of a series changed from one fetch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.functions.dates import strict_iso_date
from tidystage.plans.panel import _usable_sql
from tidystage.session import spread
from tidystage.sources import payloads
from tidystage.sources.tables import read_table


def revisions(responses: DataFrame) -> DataFrame:
    """One row per date that a usable response adds, removes or revises against the one before it.

    Responses of a series are numbered by time. A date's rows then stand next to each other in a window:
    a gap in their numbers means that the date was absent, so no pair of responses is ever joined.
    """
    usable = payloads.observation_responses(responses).where(payloads.usable(F.lit(payloads.OBSERVATIONS)))
    by_time = Window.partitionBy("series_id").orderBy("fetched_at", "request_id")
    fetch = F.struct("request_id", "fetched_at")
    fetches = usable.select("series_id", "request_id", "fetched_at").distinct().select(
        "series_id", "request_id", F.row_number().over(by_time).alias("n"), fetch.alias("fetch"),
        F.lead(fetch).over(by_time).alias("next_fetch"))
    record = f"struct<observations: array<struct<{payloads.OBSERVATION_RECORD}>>>"
    values = (spread(usable, "series_id", "request_id")
              .select("series_id", "request_id", F.explode(F.from_json("body", record).observations).alias("o"))
              .select("series_id", "request_id", strict_iso_date(F.col("o.date")).alias("date"),
                      payloads.parse_value(F.col("o.value")).alias("value"))
              .groupBy("series_id", "request_id", "date").agg(F.max("value").alias("value")))
    by_date = Window.partitionBy("series_id", "date").orderBy("n")
    placed = spread(values.join(fetches, ["series_id", "request_id"]), "series_id", "date").select(
        "*", F.lag("n").over(by_date).alias("before"), F.lag("value").over(by_date).alias("old"),
        F.lead("n").over(by_date).alias("after"))
    none = F.lit(None).cast("double")

    def change(kind: str, when, fetch: str, old, new):
        return F.when(when, F.struct(F.col(fetch).alias("fetch"), F.lit(kind).alias("change"), old.alias("old"), new.alias("new")))

    value, follows = F.col("value"), F.coalesce(F.col("before") == F.col("n") - 1, F.lit(False))
    changes = F.array(
        change("added", (F.col("n") > 1) & ~follows, "fetch", none, value),
        change("revised", follows & ~value.eqNullSafe(F.col("old")), "fetch", F.col("old"), value),
        change("removed", F.col("next_fetch").isNotNull() & ~F.coalesce(F.col("after") == F.col("n") + 1, F.lit(False)),
               "next_fetch", value, none))
    return (placed.select("series_id", "date", F.explode(changes).alias("c")).where("c IS NOT NULL")
            .select("series_id", "c.fetch.request_id", "c.fetch.fetched_at", "date", "c.change",
                    F.col("c.old").alias("old_value"), F.col("c.new").alias("new_value")))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions(read_table(spark, root, "api_responses"))


OBSERVATION_REVISIONS_SQL = f"""
WITH u AS (SELECT series_id, request_id, fetched_at, body,
                  row_number() OVER (PARTITION BY series_id ORDER BY fetched_at, request_id) AS n
           FROM api_responses WHERE endpoint = 'series/observations' AND {_usable_sql('observations')}),
e AS (SELECT series_id, n, unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS el FROM u),
v AS (SELECT series_id, n, CAST(json_extract_string(el, '$.date') AS DATE) AS date,
             max(TRY_CAST(json_extract_string(el, '$.value') AS DOUBLE)) AS value FROM e GROUP BY ALL),
p AS (SELECT coalesce(b.series_id, a.series_id) AS series_id, coalesce(b.n, a.n + 1) AS n, coalesce(b.date, a.date) AS date,
             a.n IS NULL AS added, b.n IS NULL AS removed, a.value AS old_value, b.value AS new_value
      FROM v a FULL JOIN v b ON a.series_id = b.series_id AND a.date = b.date AND b.n = a.n + 1)
SELECT p.series_id, u.request_id, u.fetched_at, p.date,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'revised' END AS change, old_value, new_value
FROM p JOIN u ON u.series_id = p.series_id AND u.n = p.n
WHERE p.n > 1 AND (added OR removed OR old_value IS DISTINCT FROM new_value)
"""
