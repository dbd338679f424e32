"""Roll-ups of cumulative counters.

Counters that arrive as running totals are reduced with ``max``: repeated rows, late rows and
downward revisions can never lower a result. A value that belongs to the first observation of a
group (such as a county code) is taken with ``min_by`` on the ordering column, which keeps a
NULL value when the first row has one. All of these are plain aggregates with map-side partial
aggregation, so a hot group is combined on every mapper before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cumulative_rollup(df: DataFrame, keys: Sequence[str], maxima: Mapping[str, str],
                      firsts: Mapping[str, tuple[str, str]] | None = None,
                      minima: Mapping[str, str] | None = None) -> DataFrame:
    """One row per key: ``maxima`` as ``{out: column}``, ``firsts`` as ``{out: (value, order)}``.

    Rows with a NULL key are dropped, as a missing county is not a county.
    """
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    aggs = [F.max(src).alias(out) for out, src in maxima.items()]
    aggs += [F.min_by(value, order).alias(out) for out, (value, order) in (firsts or {}).items()]
    aggs += [F.min(src).alias(out) for out, src in (minima or {}).items()]
    return kept.groupBy(*keys).agg(*aggs)


def merge_rollups(stored: DataFrame, delta: DataFrame, keys: Sequence[str],
                  maxima: Sequence[str], firsts: Mapping[str, str],
                  minima: Sequence[str]) -> DataFrame:
    """Combine two partial roll-ups of the same shape into one.

    ``firsts`` maps a first-row value to the column holding its ordering value, which must
    itself be listed in ``minima``. Merging is idempotent: merging a delta twice changes nothing.
    """
    both = stored.unionByName(delta)
    aggs = [F.max(c).alias(c) for c in maxima]
    aggs += [F.min_by(value, order).alias(value) for value, order in firsts.items()]
    aggs += [F.min(c).alias(c) for c in minima]
    return both.groupBy(*keys).agg(*aggs).select(*stored.columns)
