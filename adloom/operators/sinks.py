"""Text sinks and file layouts.

Layouts are expressed as partition columns and ``repartition`` calls so that
Spark's writers place the rows: a shard column becomes a ``shard=N`` folder,
and hash partitioning by a key keeps equal keys in one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def render_fields(*cols: Column | str, sep: str = "\t") -> Column:
    """Join fields into one text value; NULL fields render as empty text so positions never shift."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def write_text(df: DataFrame, text: Column | str, out: str, mode: str = "errorifexists",
               compression: str | None = None, partition_by: list[str] | None = None) -> None:
    """Write one text column (plus partition columns) as text files."""
    value = (F.col(text) if isinstance(text, str) else text).alias("value")
    cols = [value] + [F.col(p) for p in (partition_by or [])]
    writer = df.select(*cols).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(out)


def initial_shard(key: Column | str, shards: int = 26) -> Column:
    """Shard of a key: (code of its lower-cased first character mod ``shards``) + 1."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.pmod(F.ascii(F.lower(k)), F.lit(shards)) + F.lit(1)).cast("int")


def write_by_initial(df: DataFrame, key: str, text: Column | str, out: str, shards: int = 26,
                     mode: str = "errorifexists") -> None:
    """Write text lines into ``shard=N`` folders by the first character of ``key``.

    Adaptive execution splits a large shard over several tasks, a file each.
    """
    laid_out = df.withColumn("shard", initial_shard(key, shards)).hint("rebalance", F.col("shard"))
    write_text(laid_out, text, out, mode=mode, partition_by=["shard"])


def write_by_key_hash(df: DataFrame, key: str, text: Column | str, out: str, files: int | None = None,
                      compression: str | None = "gzip", sort_by_key: bool = False,
                      mode: str = "errorifexists") -> None:
    """Write text files in which equal keys share a file; optionally each file sorted by key.

    Without ``files``, their number follows the size of the data, up to the session's shuffle partitions.
    """
    laid_out = df.repartition(files, key) if files else df.repartition(key)
    if sort_by_key:
        laid_out = laid_out.sortWithinPartitions(key)
    write_text(laid_out, text, out, mode=mode, compression=compression)


def class_shard(label: Column | str, payload: Column | str, shards: int, positive: str = "1") -> Column:
    """Shard of a labelled line: ``shards - 1`` for positives, a stable hash spread over the rest otherwise."""
    lab = F.col(label) if isinstance(label, str) else label
    pay = F.col(payload) if isinstance(payload, str) else payload
    spread = F.pmod(F.xxhash64(lab.cast("string"), pay), F.lit(shards - 1))
    return F.when(lab.cast("string") == positive, F.lit(shards - 1)).otherwise(spread).cast("int")


def write_by_class(df: DataFrame, label: str, text: Column | str, out: str,
                   compression: str | None = "gzip", mode: str = "errorifexists") -> None:
    """Write labelled lines with a ``shard`` column into ``label=L/shard=N`` folders; the label also stays in each line.

    Adaptive execution splits a large shard over several tasks, a file each, so
    no task writes a whole class however many rows it has.
    """
    laid_out = df.hint("rebalance", F.col(label), F.col("shard"))
    write_text(laid_out, text, out, mode=mode, compression=compression, partition_by=[label, "shard"])


def merge_part_files(spark: SparkSession, src: str, out: str, files: int, mode: str = "errorifexists") -> DataFrame:
    """Concatenate the text part files below ``src`` into exactly ``files`` files (when there are enough lines).

    Lines are spread round-robin, so the output files have equal size whatever
    the sizes of the inputs. Returns the merged lines read back.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(src)
    lines.repartition(files).write.mode(mode).text(out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))
