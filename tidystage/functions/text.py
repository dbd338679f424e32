"""Text clean-up: lower-casing, missing-value tokens and header normalisation rules."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cell texts that pandas' CSV reader treats as missing by default (besides the empty cell).
DEFAULT_NA_TOKENS = ["", "N/A", "n/a", "NA", "#N/A", "#NA", "<NA>", "NULL", "null",
                     "NaN", "-NaN", "nan", "-nan"]


def lower_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Lower-case every text column, or only ``columns``; NULL stays NULL, nothing is trimmed."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        name = field.name
        hit = isinstance(field.dataType, StringType) if wanted is None else name in wanted
        exprs.append(F.lower(F.col(name)).alias(name) if hit else F.col(name))
    return df.select(*exprs)


def sentinel_to_null(col: Column | str, tokens: Iterable[str]) -> Column:
    """NULL when the whole cell equals one of ``tokens``; other values pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def survey_rule(name: str) -> str:
    """Survey headers: lower-case, then the county code header becomes ``fips``."""
    return name.lower().replace("countyfp", "fips")


def payroll_rule(name: str) -> str:
    """Payroll headers: lower-case, white-space runs to ``_``, then drop every ``employee_``."""
    return re.sub(r"\s+", "_", name.lower()).replace("employee_", "")


def canopy_rule(name: str) -> str:
    """Canopy attribute headers: lower-case only."""
    return name.lower()


HEADER_RULES: dict[str, Callable[[str], str]] = {
    "survey": survey_rule,
    "payroll": payroll_rule,
    "canopy": canopy_rule,
}


def normalized_names(names: list[str], rule: Callable[[str], str]) -> list[str]:
    """Apply ``rule`` to each header and fail when two headers end up with the same name."""
    out = [rule(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        key = new.lower()
        if key in seen:
            raise ValueError(f"headers {seen[key]!r} and {raw!r} both normalise to {new!r}")
        seen[key] = raw
    return out


def normalize_names(df: DataFrame, rule: Callable[[str], str] | str) -> DataFrame:
    """Rename all columns by a header rule (a rule name from ``HEADER_RULES`` or a function)."""
    fn = HEADER_RULES[rule] if isinstance(rule, str) else rule
    return df.toDF(*normalized_names(df.columns, fn))


def prefix_names(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Put ``prefix`` once before every column name except those in ``keep``."""
    kept = set(keep)
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in kept})
