"""Jobs whose product is a file layout: labelled raw logs, consolidated logs and class shards.

Each writes text files laid out by Spark's writers (hash partitioning by key,
``label=``/``shard=`` folders, gzip compression) and returns what it wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.strings import split_first, trim_ctl
from adloom.operators.labels import add_label, key_set
from adloom.operators.sinks import class_shard, write_by_class, write_by_key_hash
from adloom.plans.impressions import clicks_table, impressions_table
from adloom.session import work_dir
from adloom.sources.adlog import click_lines, tracker, valid_impressions
from adloom.sources.tables import read_lines, read_text_lines

RAW_LOG_FILES = 10


def labelled_raw_rows(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per impression tracker (plain comma split, at least 19 fields): greatest line and click label."""
    imps = valid_impressions(impressions, min_fields=19, quote_aware=False)
    per_tracker = imps.groupBy(tracker().alias("tracker_id")).agg(F.max("line").alias("line"))
    keys = key_set(click_lines(clicks, min_fields=19, quote_aware=False), tracker())
    return add_label(per_tracker, "tracker_id", keys).select("tracker_id", "line", "label")


def parse_labelled_raw(lines: DataFrame) -> DataFrame:
    """Read back ``tracker<TAB>line,label``; the tracker is taken again from the line itself."""
    body = F.regexp_extract("value", r"(?s)^[^\t]*\t(.*),([01])\z", 1)
    label = F.regexp_extract("value", r",([01])\z", 1).cast("int")
    fields = F.regexp_replace(body, r",+\z", "")
    tracker_id = trim_ctl(F.get(F.split(fields, ",", -1), 18))
    return lines.select(tracker_id.alias("tracker_id"), body.alias("line"), label.alias("label"))


def labelled_raw_log(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     files: int = RAW_LOG_FILES) -> DataFrame:
    """Label each distinct impression tracker, keep one raw line, and write ``files`` gzip shards by tracker."""
    rows = labelled_raw_rows(impressions_table(spark, base_dir), clicks_table(spark, base_dir))
    text = F.concat(F.col("tracker_id"), F.lit("\t"), F.col("line"), F.lit(","), F.col("label").cast("string"))
    target = out_dir or work_dir(spark, "labelled-raw-log")
    write_by_key_hash(rows, "tracker_id", text, target, files, compression="gzip")
    return parse_labelled_raw(spark.read.text(target, lineSep="\n"))


def labelled_raw_log_from_folders(spark: SparkSession, impression_dir: str, click_dir: str, out_dir: str,
                                  files: int = RAW_LOG_FILES) -> DataFrame:
    """:func:`labelled_raw_log` over raw log files: every (gzip) text file below both folders."""
    impressions = read_text_lines(spark, impression_dir)
    clicks = read_text_lines(spark, click_dir)
    rows = labelled_raw_rows(impressions, clicks)
    text = F.concat(F.col("tracker_id"), F.lit("\t"), F.col("line"), F.lit(","), F.col("label").cast("string"))
    write_by_key_hash(rows, "tracker_id", text, out_dir, files, compression="gzip")
    return parse_labelled_raw(spark.read.text(out_dir, lineSep="\n"))


def consolidated_rows(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Valid impression lines and click lines with at least 19 fields, tagged by origin, with their tracker."""
    imps = valid_impressions(impressions).select(F.lit("impression").alias("source"), tracker().alias("tracker_id"),
                                                 "line")
    clks = click_lines(clicks).select(F.lit("click").alias("source"), tracker().alias("tracker_id"), "line")
    return imps.unionByName(clks)


def consolidate_logs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     files: int | None = None) -> DataFrame:
    """Merge validated impression and click lines into gzip files by tracker, each file ordered by tracker.

    Written lines are ``tracker<TAB>source<TAB>line``.
    """
    rows = consolidated_rows(impressions_table(spark, base_dir), clicks_table(spark, base_dir))
    text = F.concat_ws("\t", "tracker_id", "source", "line")
    target = out_dir or work_dir(spark, "consolidated-logs")
    write_by_key_hash(rows, "tracker_id", text, target, files, compression="gzip", sort_by_key=True)
    return parse_consolidated(spark.read.text(target, lineSep="\n"))


# A written consolidated line: tracker, tab, source, tab, the raw line.
CONSOLIDATED_LINE = r"(?s)^(.*?)\t(impression|click)\t(.*)\z"


def parse_consolidated(lines: DataFrame) -> DataFrame:
    """Read back ``tracker<TAB>source<TAB>line`` lines as (source, tracker_id, line)."""
    return lines.select(
        F.regexp_extract("value", CONSOLIDATED_LINE, 2).alias("source"),
        F.regexp_extract("value", CONSOLIDATED_LINE, 1).alias("tracker_id"),
        F.regexp_extract("value", CONSOLIDATED_LINE, 3).alias("line"))


def labelled_pairs(lines: DataFrame) -> DataFrame:
    """Lines holding a tab, split at the first tab into trimmed ``label`` and ``features`` texts."""
    label, features = split_first("line", "\t")
    return lines.select(label.alias("label"), features.alias("features")).where(F.col("label").isNotNull())


def labelled_text(label: Column | str = "label", features: Column | str = "features") -> Column:
    """``label<TAB>features`` text of a labelled pair."""
    return F.concat(F.col(label) if isinstance(label, str) else label, F.lit("\t"),
                    F.col(features) if isinstance(features, str) else features)


def read_back_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``label<TAB>features`` lines below ``folder`` (labels are kept inside the lines)."""
    back = spark.read.text(folder, lineSep="\n")
    label = F.substring_index("value", "\t", 1)
    features = F.expr("substr(value, instr(value, '\t') + 1)")
    return back.select(label.alias("label"), features.alias("features"), F.col("shard").cast("int").alias("shard"))


def resplit_labelled(spark: SparkSession, base_dir: str, out_dir: str | None = None, shards: int = 10) -> DataFrame:
    """Re-read labelled feature lines, trim label and features, and rewrite them gzip-compressed by class."""
    pairs = labelled_pairs(read_lines(spark, base_dir, "labelled_lines"))
    laid_out = pairs.withColumn("shard", class_shard("label", "features", shards))
    target = out_dir or work_dir(spark, "resplit-labelled")
    write_by_class(laid_out, "label", labelled_text(), target, compression="gzip")
    return read_back_pairs(spark, target).select("label", "features")


def resplit_labelled_folder(spark: SparkSession, in_dir: str, out_dir: str, shards: int = 10) -> DataFrame:
    """:func:`resplit_labelled` over raw files: every (gzip) text file below ``in_dir``."""
    pairs = labelled_pairs(read_text_lines(spark, in_dir))
    laid_out = pairs.withColumn("shard", class_shard("label", "features", shards))
    write_by_class(laid_out, "label", labelled_text(), out_dir, compression="gzip")
    return read_back_pairs(spark, out_dir).select("label", "features")


def split_by_class(spark: SparkSession, base_dir: str, out_dir: str | None = None, shards: int = 80) -> DataFrame:
    """Lay out labelled lines in ``label=/shard=`` folders: positives in the last shard, negatives spread."""
    pairs = labelled_pairs(read_lines(spark, base_dir, "labelled_lines"))
    laid_out = pairs.withColumn("shard", class_shard("label", "features", shards))
    target = out_dir or work_dir(spark, "split-by-class")
    write_by_class(laid_out, "label", labelled_text(), target, compression=None)
    return read_back_pairs(spark, target)


def labelled_line_reasons(lines: DataFrame) -> DataFrame:
    """LIBSVM-style lines that fail validation, with the first failed check."""
    label, features = split_first("line", "\t")
    pairs = F.when(features == "", F.array().cast("array<string>")).otherwise(F.split(features, " +", -1))
    bad_pair = F.exists(pairs, lambda p: ~p.rlike(r"^[0-9]+:-?[0-9]+\z"))
    # Numbers of any length compare by their digits: the longer is larger, equal lengths compare as text.
    digits = F.transform(pairs, lambda p: F.regexp_replace(F.substring_index(p, ":", 1), "^0+(?=[0-9])", ""))
    indices = F.transform(digits, lambda d: F.struct(F.length(d).alias("length"), d.alias("digits")))
    # Strictly ascending exactly when sorting the distinct indices changes nothing.
    ascending = F.array_sort(F.array_distinct(indices)) == indices
    reason = (F.when(label.isNull(), "no_tab")
              .when(~label.isin("0", "1"), "bad_label")
              .when(bad_pair, "bad_pair")
              .when(~ascending, "order"))
    return lines.select("file", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def labelled_line_rejects(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine malformed LIBSVM-style lines with a reason (written as Parquet, read back)."""
    target = quarantine_dir or work_dir(spark, "labelled-quarantine")
    labelled_line_reasons(read_lines(spark, base_dir, "labelled_lines")).write.parquet(target)
    return spark.read.parquet(target)

