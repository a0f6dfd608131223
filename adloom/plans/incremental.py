"""Incremental batch jobs: daily label partitions, a person directory and folded statistics.

Each job updates a stored Parquet table so that reruns are safe: a day's
labels replace only that day's partition, directory rows keep the newest
record per id, and measure files are recorded once applied so they are never
counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.strings import folder_day
from adloom.operators.stats import group_stats, merge_stats
from adloom.plans.impressions import clicks_table, impressions_table
from adloom.session import cut_lineage, work_dir
from adloom.sources.adlog import click_lines, tracker, valid_impressions
from adloom.sources.measures import readable_measures
from adloom.sources.tables import read_lines
from adloom.sources.xml import PERSON_FIELDS, person_records
from adloom.streaming.tables import append_version, read_newest, read_table_if_exists


def labels_for_days(impressions: DataFrame, clicks: DataFrame, days: list[dt.date]) -> DataFrame:
    """Valid impressions of the given day folders, each labelled by clicks in its own or the next day's folder.

    A click in folder C can label impressions of day C and day C - 1, so each
    click key is emitted for both days and joined to impressions on (day, key):
    one join builds any number of days. ``final`` tells whether the next day's
    clicks have landed; until then the day's labels may still change.
    """
    wanted = list(days)
    complete = [d - dt.timedelta(days=1) for d in folder_days(clicks)]
    imps = (valid_impressions(impressions).withColumn("day", folder_day("file"))
            .where(F.col("day").isin(wanted)).withColumn("key", tracker(lower=True)))
    click_days = (click_lines(clicks).select(folder_day("file").alias("click_day"), tracker(lower=True).alias("key"))
                  .select(F.explode(F.array(F.col("click_day"), F.date_sub("click_day", 1))).alias("day"), "key")
                  .where(F.col("day").isin(wanted))
                  .distinct().withColumn("_hit", F.lit(1)))
    labelled = imps.join(click_days, ["day", "key"], "left")
    return labelled.select("day", "file", "offset", F.col("key").alias("tracker_id"),
                           F.coalesce("_hit", F.lit(0)).cast("int").alias("label"), F.col("day").isin(complete).alias("final"))


def labels_for_day(impressions: DataFrame, clicks: DataFrame, day: dt.date) -> DataFrame:
    """Valid impressions of folder ``day`` labelled by clicks in folder ``day`` or the next day's."""
    return labels_for_days(impressions, clicks, [day])


def write_day(labels: DataFrame, table: str) -> None:
    """Replace the ``day`` partition of ``table`` with ``labels`` (other days untouched)."""
    (labels.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def folder_days(lines: DataFrame) -> list[dt.date]:
    """The day folders present in a line table (one value per day, metadata-sized)."""
    return sorted(r[0] for r in lines.select(folder_day("file")).distinct().collect() if r[0] is not None)


def written_days(spark: SparkSession, table: str) -> set[dt.date]:
    """Days already present as partitions of the label table."""
    stored = read_table_if_exists(spark, table)
    return set() if stored is None else {r[0] for r in stored.select("day").distinct().collect()}


def pending_days(spark: SparkSession, impressions: DataFrame, clicks: DataFrame, table: str,
                 require_next_day: bool = True) -> list[dt.date]:
    """Impression days to build: those whose next day of clicks has landed since they were last written.

    Without ``require_next_day``, also days never written that still wait for those clicks.
    """
    click_days = set(folder_days(clicks))
    stored = read_table_if_exists(spark, table)
    done = {} if stored is None else dict(stored.groupBy("day").agg(F.min("final")).collect())  # one row per day
    landed = {d: d + dt.timedelta(days=1) in click_days for d in folder_days(impressions)}
    return [d for d, complete in landed.items()
            if (complete and not done.get(d, False)) or (d not in done and not require_next_day)]


def build_pending_days(spark: SparkSession, impressions: DataFrame, clicks: DataFrame, table: str,
                       require_next_day: bool = True) -> list[dt.date]:
    """Build every pending day in one job; only those days' partitions are replaced. Returns the days built."""
    days = pending_days(spark, impressions, clicks, table, require_next_day)
    if days:
        write_day(labels_for_days(impressions, clicks, days), table)
    return days


def daily_label_increment(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Build the labelled-impression table day by day and return all its rows.

    Days whose next day of clicks has landed are built first; the remaining
    days (the latest ones) are then built with the clicks available so far, and
    built again by a later run once their next day of clicks has landed.
    """
    target = table or work_dir(spark, "daily-labels")
    imps, clicks = impressions_table(spark, base_dir), clicks_table(spark, base_dir)
    build_pending_days(spark, imps, clicks, target, require_next_day=True)
    build_pending_days(spark, imps, clicks, target, require_next_day=False)
    return spark.read.parquet(target).select("day", "file", "offset", "tracker_id", "label")


# A person's newest record is the one that starts last, by file path and offset.
RECORD_ORDER = ("source_file", "source_offset")


def apply_person_lines(lines: DataFrame, directory: str) -> None:
    """Add the person records of the given XML lines to the directory, the newest of each id.

    :func:`person_directory` picks the newest record of all runs by its place,
    so files may be applied in any order and again.
    """
    recs = person_records(lines).where(F.col("id").isNotNull())
    latest = (recs.groupBy("id")
              .agg(F.max_by(F.struct(*PERSON_FIELDS[1:], F.col("file").alias("source_file"),
                                     F.col("offset").alias("source_offset")),
                             F.struct("file", "offset")).alias("r"))
              .select("id", "r.*"))
    append_version(latest, directory)


def person_directory(spark: SparkSession, directory: str) -> DataFrame:
    """The newest record of each person in the directory."""
    return read_newest(spark, directory, ["id"], RECORD_ORDER).select(*PERSON_FIELDS)


def upsert_person_directory(spark: SparkSession, base_dir: str, directory: str | None = None) -> DataFrame:
    """Apply all XML person files to a directory table, later paths over earlier ones; return the directory."""
    target = directory or work_dir(spark, "person-directory")
    apply_person_lines(read_lines(spark, base_dir, "person_xml"), target)
    return person_directory(spark, target)


# Stored partial statistics; ``file`` is the partition column, read as text.
PARTIALS_SCHEMA = "key string, count bigint, sum double, max double, min double, file string"


def apply_measure_files(spark: SparkSession, lines: DataFrame, table: str, applied_log: str) -> int:
    """Fold the statistics of measure files not applied yet into the stored per-key table.

    Three idempotent steps, so a run stopped at any point can simply be rerun:

    1. each new file's per-key partial statistics are written as its own
       partition of ``<applied_log>/partials`` (a rerun rewrites the same rows);
    2. for every key of the partials not yet folded, the total is recomputed
       from all stored partials of that key (never incremented) and appended as a new version;
    3. the folded files are recorded in ``<applied_log>/folded``.

    A file is applied once however often it is delivered or the job is rerun.
    Returns how many files this run folded; files without a readable line count too.
    """
    partials_path, folded_path = f"{applied_log}/partials", f"{applied_log}/folded"
    stored_partials = read_table_if_exists(spark, partials_path, PARTIALS_SCHEMA)
    arrived = lines.select("file").distinct()
    if stored_partials is not None:
        lines = lines.join(stored_partials.select("file").distinct(), "file", "left_anti")
    partials = group_stats(readable_measures(lines), ["file", "key"])
    (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file").parquet(partials_path))
    all_partials = spark.read.schema(PARTIALS_SCHEMA).parquet(partials_path)
    folded = read_table_if_exists(spark, folded_path)
    pending = all_partials.select("file").union(arrived).distinct()
    if folded is not None:
        pending = pending.join(folded, "file", "left_anti")
    pending = cut_lineage(pending)
    count = pending.count()
    if not count:
        return 0
    touched = all_partials.join(pending, "file", "left_semi").select("key").distinct()
    totals = merge_stats(all_partials.join(touched.withColumnRenamed("key", "_touched"), F.col("key").eqNullSafe(F.col("_touched"))), "key")
    append_version(totals, table)
    pending.write.mode("append").parquet(folded_path)
    return count


def upsert_daily_stats(spark: SparkSession, base_dir: str, table: str | None = None,
                       applied_log: str | None = None) -> DataFrame:
    """Fold each measure file's statistics into a stored table once; return the table."""
    target = table or work_dir(spark, "daily-stats")
    log = applied_log or f"{target}-applied"
    apply_measure_files(spark, read_lines(spark, base_dir, "measure_lines"), target, log)
    return read_newest(spark, target, ["key"]).select("key", "count", "sum", "max", "min")
