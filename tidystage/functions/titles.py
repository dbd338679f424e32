"""Parsing of catalogue series titles: the employment tail and the GDP country.

The rules follow the project's title conventions: an employment title reads
``Employment to Population Rate: All Ages: <Gender> for [the ]<Country>`` and a GDP title ends
in ``for [the] <country>``. Letters outside ASCII, digits, hyphens and punctuation other than
``[\\]^_``` make a title unusable, and such titles yield NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title prefixes and exclusion phrases of the two catalogue searches.
EMPLOYMENT_PREFIXES = ["Employment to Population Rate: All Ages: Females",
                       "Employment to Population Rate: All Ages: Males"]
EMPLOYMENT_EXCLUDED = "DISCONTINUED"
GDP_PREFIX = "gross domestic product"
GDP_EXCLUDED = "euro/ecu series"

# The tail after the last colon: letters A..z (which include [\]^_`) and white space only.
TAIL_PATTERN = r"(?U):\s+([A-z\s]+)$"
# Gender and country are separated by " for ", optionally followed by "the ".
FOR_SPLIT_PATTERN = r"(?U)\sfor\s(?:the\s)?"
# GDP country: group 2 of the leftmost match in the lower-cased title.
GDP_COUNTRY_PATTERN = r"(?U)for\s*(the)?\s*([A-z\s]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_employment_title(title: Column | str) -> Column:
    t = _col(title)
    return t.startswith(EMPLOYMENT_PREFIXES[0]) | t.startswith(EMPLOYMENT_PREFIXES[1])


def is_gdp_title(title: Column | str) -> Column:
    return F.lower(_col(title)).startswith(GDP_PREFIX)


def title_tail(title: Column | str) -> Column:
    """Text after the last colon and the white space that follows it, if it is all letters."""
    return F.nullif(F.regexp_extract(_col(title), TAIL_PATTERN, 1), F.lit(""))


def split_title(title: Column | str) -> tuple[Column, Column]:
    """``(gender, country)`` of an employment title; the country is lower-cased."""
    parts = F.split(title_tail(title), FOR_SPLIT_PATTERN)
    return F.get(parts, 0), F.lower(F.get(parts, 1))


def gdp_country(title: Column | str) -> Column:
    """Country of a GDP title, taken from the lower-cased title."""
    return F.nullif(F.regexp_extract(F.lower(_col(title)), GDP_COUNTRY_PATTERN, 2), F.lit(""))
