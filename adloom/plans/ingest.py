"""Ingest raw (optionally gzip-compressed) text logs into a columnar table.

A gzip file cannot be split, so Spark reads each one in a single task. The
job therefore only tags each line with where it came from, spreads the rows
over ``tasks`` partitions and stages them as Parquet before any further work.
Line numbers are derived without gathering a file into one task: each input
split's rows are contiguous and in order, so a line's number is its position
in its split plus the row count of the file's earlier splits, which comes from
a small per-split table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.session import remove_work_dir, work_dir
from adloom.sources.tables import path_below, read_line_table


def read_tagged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line below ``folder`` with its file path, split start and a read-order id."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return raw.select(F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block_start"),
                      F.monotonically_increasing_id().alias("rid"),
                      F.col("value").alias("line"))


def number_lines(staged: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based position in its file) to staged (file, block_start, rid, line) rows."""
    splits = staged.groupBy("file", "block_start").agg(F.min("rid").alias("first_rid"),
                                                       F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = staged.join(splits, ["file", "block_start"])
    return numbered.select("file", (F.col("rid") - F.col("first_rid") + F.col("before") + 1).alias("line_no"),
                           "line")


def ingest_text_logs(spark: SparkSession, folder: str, out_dir: str, tasks: int = 64) -> DataFrame:
    """Read every (gzip) text file below ``folder`` into a Parquet table (file, line_no, line) at ``out_dir``.

    The read-order ids are fixed by writing the tagged rows once (spread over
    ``tasks`` partitions), so a retried task cannot renumber lines.
    """
    staged_path = work_dir(spark, "ingest-staging")
    read_tagged_lines(spark, folder).repartition(tasks).write.parquet(staged_path)
    try:
        number_lines(spark.read.parquet(staged_path)).write.parquet(out_dir)
    finally:
        remove_work_dir(spark, staged_path)
    return spark.read.parquet(out_dir)


def raw_files_to_lines(spark: SparkSession, folders: dict[str, str], carriage_returns: tuple[str, ...] = ()) -> DataFrame:
    """Line tables (source, file, offset, line) of all raw files, plain or gzip, below each source's folder.

    ``file`` is the path below the folder. Sources named in ``carriage_returns``
    end their lines with CRLF, all others with LF.
    """
    tables = [read_line_table(spark, folder, carriage_returns=name in carriage_returns)
              .select(F.lit(name).alias("source"), path_below("file", folder).alias("file"), "offset", "line") for name, folder in folders.items()]
    return reduce(DataFrame.unionByName, tables)
