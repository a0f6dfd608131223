"""Line tables: raw text files held as one row per physical line.

A line table has columns ``file`` (path of the source file), ``offset`` (byte
offset of the line in that file) and ``line`` (the text without its
terminator). Jobs read them from Parquet so that filters and column pruning
reach the scan; :func:`read_line_table` builds the same shape from raw text.
"""

from __future__ import annotations

import itertools
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Tasks get this module's functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_COLUMNS = ("file", "offset", "line")


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` below ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a line table (file, offset, line)."""
    return read_table(spark, base_dir, name).select(*LINE_COLUMNS)


def _raw_lines(spark: SparkSession, path: str, recursive: bool, carriage_returns: bool = True) -> DataFrame:
    line = F.regexp_replace("value", r"\r\z", "") if carriage_returns else F.col("value")
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                    F.octet_length("value").alias("size"), line.alias("line"))


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Raw text files below ``path``, plain or gzip, as (file, line). LF or CRLF ends a line."""
    return _raw_lines(spark, path, recursive).select("file", "line")


def read_line_table(spark: SparkSession, path: str, recursive: bool = True, carriage_returns: bool = True) -> DataFrame:
    """Raw text files below ``path``, plain or gzip, as a line table: (file, offset, line).

    LF or CRLF ends a line; without ``carriage_returns`` only LF does, and a CR before it belongs to the line.

    ``offset`` counts the bytes of the uncompressed file, without a byte order
    mark. Each task adds up the bytes of the lines it reads; an input split
    begins where the file's earlier splits end, which a table with one row per
    split tells. Only compression keeps a file in one task.
    """
    raw = _raw_lines(spark, path, recursive, carriage_returns)
    splits = raw.groupBy("file", "block").agg(F.sum(F.col("size") + 1).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("begin"))
    placed = raw.mapInArrow(_offsets_in_split, "file string, block long, offset long, line string").join(begins, ["file", "block"])
    return placed.select("file", (F.col("begin") + F.col("offset")).alias("offset"), "line")


def path_below(file: str, folder: str) -> Column:
    """The part of a file's address after ``folder``, decoded, without a ``.gz`` that names its compression."""
    path = F.url_decode(F.replace(F.col(file), F.lit("+"), F.lit("%2B")))
    root = folder.split(":", 1)[-1].rstrip("/") + "/"
    return F.regexp_replace(F.substring_index(path, root, -1), r"\.gz\z", "")


def _offsets_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, block, offset, line) from (file, block, size, line) rows in reading order; offsets start at 0 in each split."""
    split, at = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1).tolist(), batch.num_rows]
        ends = np.cumsum(batch.column(2).to_numpy().astype(np.int64) + 1)
        offsets = np.concatenate([[0], ends[:-1]])
        for a, b in itertools.pairwise(edges):
            own = (batch.column(0)[a].as_py(), int(blocks[a]))
            if own != split:
                split, at = own, 0
            first = offsets[a]
            offsets[a:b] += at - first
            at += int(ends[b - 1] - first)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(offsets), batch.column(3)], names=["file", "block", "offset", "line"])
