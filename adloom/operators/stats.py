"""Grouped statistics: count, sum, maximum and minimum per key.

Counts and sums add, maxima and minima combine, so the statistics are
associative: partial summaries (per file, per day, per stream batch) merge into
the same answer as one pass over all rows. Spark computes them with map-side
partial aggregation, so a hot key costs one partial row per task before the
shuffle.

NaN amounts are counted and make the sum NaN, but the maximum and minimum are
taken over the non-NaN amounts only (NULL when there are none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS_COLUMNS = ("count", "sum", "max", "min")


def stats_aggs(amount: str = "amount") -> list[Column]:
    """The four statistics of ``amount`` as aggregate expressions (NaN-aware max and min)."""
    value = F.col(amount)
    finite_or_inf = F.when(~F.isnan(value), value)
    return [F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"),
            F.max(finite_or_inf).alias("max"), F.min(finite_or_inf).alias("min")]


def group_stats(df: DataFrame, keys: list[str] | str, amount: str = "amount") -> DataFrame:
    """Count, sum, max and min of ``amount`` per key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*stats_aggs(amount))


def merge_stats(partials: DataFrame, keys: list[str] | str) -> DataFrame:
    """Merge partial summaries (count, sum, max, min) into one row per key; NULL partials are ignored."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return partials.groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("sum").alias("sum"),
        F.max("max").alias("max"), F.min("min").alias("min"))
