"""Quarterly series without their yearly pattern, by the ratio to a centred moving average."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystage.plans.panel import SERIES_OBSERVATIONS_SQL
from tidystage.sources import payloads
from tidystage.sources.tables import read_table

#: Weights of the values 6 and 3 months before, at, and 3 and 6 months after a date.
TREND_WEIGHTS = {-6: 0.125, -3: 0.25, 0: 0.25, 3: 0.25, 6: 0.125}


def adjust(observations: DataFrame) -> DataFrame:
    """``(series_id, date, value, trend, seasonal, adjusted)`` for every series and date.

    Of a date listed more than once, the greatest value counts. A trend needs all five values. Series with a
    value of 0 or below, or with a calendar quarter that never has a trend, are not adjusted. Every step is
    grouped within a series, so rows that are already placed by series are not moved again.
    """
    values = observations.groupBy("series_id", "date").agg(F.max("value").alias("value"))
    month = F.year("date") * 12 + F.month("date")
    same_day = Window.partitionBy("series_id", F.day("date")).orderBy(month)
    terms = [F.max("value").over(same_day.rangeBetween(k, k)) * w for k, w in TREND_WEIGHTS.items()]
    series = Window.partitionBy("series_id")
    ratio = F.try_divide("value", "trend")
    factors = [F.avg(F.when(F.quarter("date") == q, ratio)).over(series) for q in range(1, 5)]
    told = (values.withColumn("trend", reduce(add, terms))
            .select("*", F.array(*factors).alias("factors"), F.min("value").over(series).alias("least")))
    mean = reduce(add, [F.get("factors", F.lit(i)) for i in range(4)]) / 4
    seasonal = F.when(F.col("least") > 0, F.get("factors", F.quarter("date") - 1) / mean)
    return (told.withColumn("seasonal", seasonal)
            .select("series_id", "date", "value", "trend", "seasonal", (F.col("value") / F.col("seasonal")).alias("adjusted")))


def seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    return adjust(payloads.observations(read_table(spark, root, "api_responses")))


SEASONAL_ADJUSTMENT_SQL = f"""
WITH v AS (SELECT series_id, date, max(value) AS value FROM ({SERIES_OBSERVATIONS_SQL}) o GROUP BY ALL),
t AS (SELECT v.*, (a.value / 2 + b.value + v.value + d.value + e.value / 2) / 4 AS trend FROM v
      LEFT JOIN v a ON a.series_id IS NOT DISTINCT FROM v.series_id AND a.date = v.date - INTERVAL 6 MONTH
      LEFT JOIN v b ON b.series_id IS NOT DISTINCT FROM v.series_id AND b.date = v.date - INTERVAL 3 MONTH
      LEFT JOIN v d ON d.series_id IS NOT DISTINCT FROM v.series_id AND d.date = v.date + INTERVAL 3 MONTH
      LEFT JOIN v e ON e.series_id IS NOT DISTINCT FROM v.series_id AND e.date = v.date + INTERVAL 6 MONTH),
l AS (SELECT *, min(value) OVER (PARTITION BY series_id) AS least FROM t),
f AS (SELECT series_id, quarter(date) AS q, avg(value / trend) AS factor, min(least) AS least FROM l WHERE trend IS NOT NULL GROUP BY ALL),
m AS (SELECT series_id, avg(factor) AS mean FROM f GROUP BY ALL HAVING count(*) = 4 AND min(least) > 0)
SELECT t.series_id, t.date, t.value, t.trend, f.factor / m.mean AS seasonal, t.value / (f.factor / m.mean) AS adjusted
FROM t LEFT JOIN m ON m.series_id IS NOT DISTINCT FROM t.series_id LEFT JOIN f ON m.mean IS NOT NULL AND f.series_id IS NOT DISTINCT FROM m.series_id AND f.q = quarter(t.date)
"""
