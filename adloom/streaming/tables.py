"""Stored tables that streaming and incremental jobs keep up to date.

Jobs append: each micro-batch or run writes its changed rows to a folder of its
own, ``version=<number>``, and readers take the newest row per key. No run
touches what earlier ones wrote, so a stop at any point loses nothing, and a
batch replayed after a failure only replaces its own folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Schema of line-table files arriving in a stream folder.
LINE_SCHEMA = StructType([StructField("file", StringType()), StructField("offset", LongType()),
                          StructField("line", StringType())])


def read_table_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path`` (optionally with a fixed schema), or None when nothing is there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        # A folder without data files has no schema to read; anything else is a real failure.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_version(updates: DataFrame, path: str, version: int) -> None:
    """Store ``updates`` (at most one row per key) as one version of the table at ``path``."""
    updates.write.mode("overwrite").parquet(f"{path}/version={version}")


def append_version(updates: DataFrame, path: str) -> None:
    """Store ``updates`` (at most one row per key) as the version after all that the table at ``path`` has."""
    stored = read_table_if_exists(updates.sparkSession, path)
    last = None if stored is None else stored.agg(F.max("version")).first()[0]
    write_version(updates, path, 0 if last is None else last + 1)


def read_newest(spark: SparkSession, path: str, keys: list[str], order: tuple[str, ...] = ("version",)) -> DataFrame:
    """The newest row of each key in a table of versions, with its ``version``; the row largest in ``order`` is the newest."""
    rows = spark.read.parquet(path)
    others = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return newest.select(*keys, "_row.*")


def compact_versions(spark: SparkSession, path: str, keys: list[str], target: str, order: tuple[str, ...] = ("version",)) -> None:
    """Write the newest rows of the table at ``path`` to the new folder ``target``, where jobs can go on."""
    read_newest(spark, path, keys, order).repartition("version", *keys).write.partitionBy("version").parquet(target)
