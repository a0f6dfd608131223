"""Delimited text files without quoting (tab- or comma-separated records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t",
                   recursive: bool = True) -> DataFrame:
    """Read headerless delimited files with no quote character, fields bound by position.

    Malformed numbers read as NULL rather than failing the job; short rows are
    padded with NULLs and extra fields are dropped.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("quote", "").option("header", "false")
              .option("mode", "PERMISSIVE"))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)
