"""Values carried from row to row in order, for keys with any number of rows.

A window over a key puts all its rows into one task, so a tracker or user that
holds a third of a log would stop it. Here rows are sorted over the whole
cluster first and cut into blocks of similar size. A window then runs inside
each key and block, and what a block needs from earlier ones comes from a table
with one row per key and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.session import cut_lineage

BLOCK = "_block"


def in_blocks(df: DataFrame, keys: list[str], order: list[str], blocks: int | None = None) -> DataFrame:
    """``df`` stored with a ``_block`` number that rises with ``keys`` and ``order``.

    Keys must not be null. Without ``blocks``, their number follows the size of
    the data, up to the session's shuffle partitions. Rows that are equal in all
    of ``keys`` and ``order`` share a block.
    """
    columns = [*keys, *order]
    spread = df.repartitionByRange(blocks, *columns) if blocks else df.repartitionByRange(*columns)
    return cut_lineage(spread.withColumn(BLOCK, F.spark_partition_id()))


def _blocks_before(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)


def last_before(blocked: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the key's latest earlier row that has one, else null. ``blocked`` comes from :func:`in_blocks`."""
    rows = blocked.withColumn("_value", value)
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order)))
    carried = (rows.groupBy(*keys, BLOCK).agg(latest.alias("_value"))
               .select(*keys, BLOCK, F.last("_value", ignorenulls=True).over(_blocks_before(keys)).alias("_carried"))
               .where("_carried is not null"))
    found = rows.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside)).join(carried, [*keys, BLOCK], "left")
    return found.withColumn(name, F.coalesce("_inside", "_carried")).drop("_value", "_inside", "_carried")


def running_sum(blocked: DataFrame, keys: list[str], order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the key's rows up to this one. ``blocked`` comes from :func:`in_blocks`."""
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = (blocked.groupBy(*keys, BLOCK).agg(F.sum(amount).alias("_sum"))
               .select(*keys, BLOCK, F.sum("_sum").over(_blocks_before(keys)).alias("_carried")).where("_carried is not null"))
    found = blocked.withColumn("_inside", F.sum(amount).over(inside)).join(carried, [*keys, BLOCK], "left")
    return found.withColumn(name, F.col("_inside") + F.coalesce("_carried", F.lit(0))).drop("_inside", "_carried")
