"""Which date format a delivered text column uses, judged by all its rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystage.operators.quality import guard, problems

FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")


def read_strictly(text: Column, format: str) -> Column:
    """The date that ``text`` holds if it is a real one written exactly in ``format``; null otherwise."""
    shape = re.sub("[yMd]", "[0-9]", format)
    return F.when(text.rlike(rf"\A{shape}\z"), F.try_to_date(text, format))


def date_formats(deliveries: DataFrame, delivery: str, column: str, formats: Sequence[str] = FORMATS) -> DataFrame:
    """``(delivery, rows, formats, first_date, last_date)``, with the formats that fit every text of a delivery.

    Each row has a bit for each format that fits it, and the bits are combined by *and*, on the mappers
    already: one row is enough to rule a format out. Missing texts fit any format. The dates are null unless
    exactly one format fits.
    """
    formats = sorted(formats)
    text = F.col(column)
    dates = deliveries.select(delivery, text.alias("text"), *[read_strictly(text, f).alias(f"d{i}") for i, f in enumerate(formats)])
    bits = sum((F.when(F.col(f"d{i}").isNotNull(), 1 << i).otherwise(0) for i in range(len(formats))), F.lit(0))
    found = dates.groupBy(delivery).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bit_and(F.when(F.col("text").isNotNull(), bits)), F.lit((1 << len(formats)) - 1)).alias("bits"),
        *[f(f"d{i}").alias(f"{name}{i}") for i in range(len(formats)) for name, f in (("first", F.min), ("last", F.max))])

    def only(name: str) -> Column:
        return F.coalesce(*[F.when(F.col("bits") == 1 << i, F.col(f"{name}{i}")) for i in range(len(formats))])

    fitting = F.filter(F.array(*[F.when(F.col("bits").bitwiseAND(1 << i) > 0, F.lit(f)) for i, f in enumerate(formats)]),
                       lambda f: f.isNotNull())
    return found.select(delivery, "rows", fitting.alias("formats"), only("first").alias("first_date"), only("last").alias("last_date"))


def convert_dates(deliveries: DataFrame, delivery: str, column: str, formats: Sequence[str] = FORMATS) -> DataFrame:
    """``deliveries`` with the text ``column`` as dates, read in each delivery's own format.

    Fails, naming the delivery, if not exactly one format fits it.
    """
    found = date_formats(deliveries, delivery, column, formats).select(F.col(delivery).alias("_delivery"), F.col("formats").alias("_formats"))
    unclear = problems(found.where(F.size("_formats") != 1), F.concat(
        F.lit("no single date format fits delivery "), F.coalesce("_delivery", F.lit("without a name")), F.lit(": ["),
        F.array_join("_formats", ", "), F.lit("]")))
    used = F.get("_formats", F.lit(0))
    date = F.coalesce(*[F.when(used == f, read_strictly(F.col(column), f)) for f in formats])
    joined = deliveries.join(found, deliveries[delivery].eqNullSafe(found["_delivery"]), "left")
    return guard(joined.withColumn(column, date).select(deliveries.columns), unclear)
