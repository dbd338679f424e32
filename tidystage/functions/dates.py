"""Strict date parsing over a list of accepted text forms."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted hire-date forms: ISO, US month-first, and an English month abbreviation (any case).
HIRE_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "MMM dd, yyyy"]


def parse_dates(col: Column | str, formats: Iterable[str], label: str = "date") -> Column:
    """Parse text with the first format that fits; NULL or empty text gives NULL.

    Any other text that no format accepts raises, so a bad value fails the job instead of
    silently turning into a missing date.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.coalesce(*[F.try_to_date(c, f) for f in formats])
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {label}: "), c)).cast("date"))
            .otherwise(parsed))


ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL stays NULL and any other text raises.

    The shape is checked first and the text is then cast with Spark's native date parser,
    which is about twice as fast as a pattern-based parse. An impossible date such as
    ``2020-02-30`` raises too, whether ANSI mode is on or off.
    """
    c = F.col(col) if isinstance(col, str) else col
    bad = F.raise_error(F.concat(F.lit("unparseable date: "), c)).cast("date")
    return F.when(c.isNotNull(), F.coalesce(F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date")), bad))


def midnight_utc(day: Column) -> Column:
    """The instant at which ``day`` begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def utc_day(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
