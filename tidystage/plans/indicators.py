"""Indicators that the catalogue holds for several countries, found from titles and tags alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.functions.dates import strict_iso_date
from tidystage.plans.panel import _usable_sql
from tidystage.sources import payloads
from tidystage.sources.tables import read_table

#: What parts the indicator from the country at the end of a title.
BEFORE_COUNTRY = " for "


def with_country(catalog: DataFrame) -> DataFrame:
    """``catalog`` with the lower-cased ``country`` and ``indicator`` of each title; both null without a country.

    The country is the longest tag that ends the title after ' for ', whatever the case of either.
    """
    title = F.lower("title")
    ending = F.filter(F.transform("tags", F.lower), lambda tag: title.endswith(F.concat(F.lit(BEFORE_COUNTRY), tag)))
    country = F.array_max(F.transform(ending, lambda tag: F.struct(F.length(tag).alias("n"), tag.alias("tag")))).tag
    rest = F.length(title) - F.length("country") - len(BEFORE_COUNTRY)
    return catalog.withColumn("country", country).withColumn("indicator", F.substring(title, F.lit(1), rest))


def without_country(catalog: DataFrame) -> DataFrame:
    """``(id, title)`` of the series that no country can be told for."""
    return with_country(catalog).where("country IS NULL").select("id", "title")


def comparable(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per indicator, frequency, units and adjustment that two or more countries share.

    ``common_start`` and ``common_end`` bound the time that all its series cover; both are null if there is
    none. ``fetched`` counts the series that have a usable response.
    """
    usable = payloads.observation_responses(responses).where(payloads.usable(F.lit(payloads.OBSERVATIONS)))
    fetched = usable.select(F.col("series_id").alias("id")).distinct().withColumn("fetched", F.lit(1))
    start, end = F.max(strict_iso_date("observation_start")), F.min(strict_iso_date("observation_end"))
    groups = (with_country(catalog).where("country IS NOT NULL").join(fetched, "id", "left")
              .groupBy("indicator", "frequency_short", "units", "seasonal_adjustment_short")
              .agg(F.array_sort(F.collect_set("country")).alias("countries"), F.count(F.lit(1)).alias("series"),
                   F.count("fetched").alias("fetched"), start.alias("_start"), end.alias("_end")))
    covered = F.col("_start") <= F.col("_end")
    return groups.where(F.size("countries") >= 2).select(
        "indicator", "frequency_short", "units", "seasonal_adjustment_short", "countries", "series", "fetched",
        F.when(covered, F.col("_start")).alias("common_start"), F.when(covered, F.col("_end")).alias("common_end"))


def comparable_series(spark: SparkSession, root: str) -> DataFrame:
    return comparable(read_table(spark, root, "series_catalog"), read_table(spark, root, "api_responses"))


COMPARABLE_SERIES_SQL = f"""
WITH t AS (SELECT *, lower(title) AS l, list_max(list_transform(
               list_filter(tags, lambda x: ends_with(lower(title), ' for ' || lower(x))), lambda x: length(lower(x)))) AS n
           FROM series_catalog),
c AS (SELECT *, right(l, n) AS country, left(l, length(l) - n - 5) AS indicator FROM t WHERE n IS NOT NULL),
g AS (SELECT indicator, frequency_short, units, seasonal_adjustment_short, list_sort(list(DISTINCT country)) AS countries,
             count(*) AS series, count(*) FILTER (WHERE id IN (
                 SELECT series_id FROM api_responses WHERE endpoint = 'series/observations' AND {_usable_sql('observations')})) AS fetched,
             max(CAST(observation_start AS DATE)) AS s, min(CAST(observation_end AS DATE)) AS e
      FROM c GROUP BY ALL)
SELECT indicator, frequency_short, units, seasonal_adjustment_short, countries, series, fetched,
       CASE WHEN s <= e THEN s END AS common_start, CASE WHEN s <= e THEN e END AS common_end
FROM g WHERE len(countries) >= 2
"""
