"""Column selection, strict casts, unique pivots, unions and row caps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystage.operators.quality import guard, problems


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names from ``first`` to ``last`` inclusive, in schema order (resolved without a job)."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"{last!r} comes before {first!r}")
    return cols[i:j + 1]


def project_columns(df: DataFrame, keep: Sequence[str | int] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None, between: tuple[str, str] | None = None) -> DataFrame:
    """Keep columns by name or position (or an inclusive name range), drop some, rename some."""
    names = list(df.columns)
    if between is not None:
        names = column_range(df, *between)
    if keep is not None:
        names = [df.columns[k] if isinstance(k, int) else k for k in keep]
    names = [n for n in names if n not in set(drop)]
    out = df.select(*names)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def strict_integer(col: Column | str, nullable: bool = True) -> Column:
    """Whole-number cast through double, so ``'1001.0'`` is accepted; a fraction, bad text or
    (when not ``nullable``) a NULL raises instead of being truncated or passed on."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    bad = d.isNotNull() & (d != F.floor(d))
    out = F.when(bad, F.raise_error(F.concat(F.lit("not a whole number: "), c.cast("string"))).cast("bigint"))
    if not nullable:
        out = out.when(c.isNull(), F.raise_error(F.lit("missing value in a required column")).cast("bigint"))
    return out.otherwise(d.cast("bigint"))


def cast_columns(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Cast columns strictly: ``int`` (nullable whole number), ``int!`` (required whole number)
    or ``float``; other columns pass unchanged."""
    exprs = []
    for name in df.columns:
        kind = kinds.get(name)
        if kind == "int":
            exprs.append(strict_integer(name).alias(name))
        elif kind == "int!":
            exprs.append(strict_integer(name, nullable=False).alias(name))
        elif kind == "float":
            exprs.append(F.col(name).cast("double").alias(name))
        elif kind is None:
            exprs.append(F.col(name))
        else:
            raise ValueError(f"unknown cast {kind!r} for {name!r}")
    return df.select(*exprs)


def title_filter(df: DataFrame, column: str, prefixes: Sequence[str], excluded: str,
                 lower_first: bool = False) -> DataFrame:
    """Rows whose text starts with one of ``prefixes`` and does not contain ``excluded``."""
    c = F.lower(F.col(column)) if lower_first else F.col(column)
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | c.startswith(p)
    return df.where(starts & ~c.contains(excluded))


def pivot_cells(df: DataFrame, key: str, column: str, values: Sequence[str], value: str) -> DataFrame:
    """Spread ``value`` into one column per listed value of ``column``; an absent cell is NULL."""
    return df.groupBy(key).pivot(column, list(values)).agg(F.max(value))


def duplicate_cells(df: DataFrame, key: str, column: str) -> DataFrame:
    """``problem`` rows for each ``(key, column)`` cell claimed by more than one row."""
    dupes = df.groupBy(key, column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return problems(dupes, F.concat(F.lit("duplicate cell for "), F.col(key).cast("string"), F.lit(" / "),
                                    F.col(column).cast("string")))


def pivot_unique(df: DataFrame, key: str, column: str, values: Sequence[str], value: str) -> DataFrame:
    """``pivot_cells`` as a final output: two rows for one ``(key, column)`` cell fail the job."""
    return guard(pivot_cells(df, key, column, values, value), duplicate_cells(df, key, column))


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def cap_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def derive_year(col: Column | str) -> Column:
    """Calendar year of a date, NULL with the date."""
    return F.year(F.col(col) if isinstance(col, str) else col)
