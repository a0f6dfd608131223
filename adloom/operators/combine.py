"""Combining inputs: tagged unions and keeping one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tagged(inputs: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Bag union of DataFrames with the same columns, each row tagged with its input's name."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def one_row_per_key(df: DataFrame, keys: list[str] | str, order: Column | str | None = None) -> DataFrame:
    """Keep one row per key: the row with the greatest ``order`` (by default the greatest whole row).

    Implemented as a ``max_by`` aggregate, which Spark pre-aggregates inside
    each task, so a key with many rows never gathers them in one place.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*rest)
    ordering = row if order is None else (F.col(order) if isinstance(order, str) else order)
    return df.groupBy(*keys).agg(F.max_by(row, ordering).alias("_row")).select(*keys, "_row.*")
