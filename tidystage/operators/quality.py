"""Data-quality gates.

A gate is a *violations* DataFrame: empty means the data passes. Two ways to enforce it:

* ``require_empty`` is an action for jobs that write files: it looks for one violation before
  anything is written and raises on the driver;
* ``fail_if_any`` keeps a plan lazy: it appends to the result a branch that raises as soon as
  it is evaluated and a violation exists. It fires even when the result itself is empty,
  and column pruning cannot remove it because the check sits in a filter.

The guard belongs on a query's *final* output. Placed mid-plan, a later join, filter or limit
may let the optimizer prune the guard branch, so building blocks return their violations as
``problem`` tables and only the query that returns the result applies the guard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GateError(RuntimeError):
    """Raised when a data-quality gate finds a violation."""


def fail_if_any(df: DataFrame, violations: DataFrame, message: Column | str) -> DataFrame:
    msg = F.lit(message) if isinstance(message, str) else message
    tripped = violations.limit(1).where(F.raise_error(msg.cast("string")).isNull())
    filler = tripped.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(filler)


def problems(violations: DataFrame, message: Column | str) -> DataFrame:
    """A violations table reduced to one text column, ``problem``, so several can be unioned."""
    msg = F.lit(message) if isinstance(message, str) else message
    return violations.select(msg.cast("string").alias("problem"))


def guard(df: DataFrame, *problem_tables: DataFrame) -> DataFrame:
    """``fail_if_any`` over the union of ``problem`` tables; apply to a query's final output."""
    tables = [t for t in problem_tables if t is not None]
    if not tables:
        return df
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return fail_if_any(df, union, F.col("problem"))


def require_empty(violations: DataFrame, message: str) -> None:
    row = violations.first()
    if row is not None:
        raise GateError(f"{message}: {row.asDict()}")
