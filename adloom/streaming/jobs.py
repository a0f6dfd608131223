"""Structured Streaming jobs over folders where line-table files arrive.

Each source folder receives Parquet files of (file, offset, line) rows, one
file per delivered log file. Jobs read them with ``readStream`` and a fixed
schema, run with an ``availableNow`` trigger (process what has arrived, then
stop) and keep their progress in a checkpoint folder, so a rerun picks up
only new files. Aggregating jobs keep running totals in Spark's state store
and add changed rows to a table of versions; appending jobs use the
exactly-once Parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.strings import folder_day, words
from adloom.operators.stats import stats_aggs
from adloom.plans.activity import activity_events
from adloom.plans.messaging import delivery_rows, pairs, status_lookup
from adloom.sources.adlog import is_header, tracker, valid_impressions, with_fields
from adloom.sources.measures import readable_measures
from adloom.streaming.tables import LINE_SCHEMA, write_version

# Files per micro-batch for jobs whose result does not depend on arrival order.
BATCH_FILES = 16


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of line-table rows from Parquet files arriving in ``folder``."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_updating_aggregation(aggregated: DataFrame, table: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode; each micro-batch adds its changed rows to ``table`` as a version.

    :func:`adloom.streaming.tables.read_newest` gives the current rows.
    """
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: write_version(batch, table, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


def run_append(rows: DataFrame, table: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet table with the exactly-once file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(writer.trigger(availableNow=True).start(table))


def stream_word_counts(spark: SparkSession, prose_folder: str, table: str, checkpoint: str,
                       files_per_batch: int = BATCH_FILES) -> None:
    """Keep running word counts of arriving prose files in ``table`` (word, n)."""
    counts = (read_line_stream(spark, prose_folder, files_per_batch).select(F.explode(words("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_updating_aggregation(counts, table, checkpoint)


def stream_group_stats(spark: SparkSession, measure_folder: str, table: str, checkpoint: str,
                       files_per_batch: int = BATCH_FILES) -> None:
    """Maintain count, sum, max and min per measure key in ``table`` as measure files arrive."""
    stats = readable_measures(read_line_stream(spark, measure_folder, files_per_batch)).groupBy("key").agg(*stats_aggs("amount"))
    run_updating_aggregation(stats, table, checkpoint)


def stream_activity_duration(spark: SparkSession, activity_folder: str, table: str, checkpoint: str,
                             files_per_batch: int = BATCH_FILES) -> None:
    """Maintain each user's activity span (largest minus smallest time) in ``table``."""
    spans = (activity_events(read_line_stream(spark, activity_folder, files_per_batch)).groupBy("user")
             .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    run_updating_aggregation(spans.withColumn("duration", F.col("last_time") - F.col("first_time")), table, checkpoint)


def stream_delivery_report(spark: SparkSession, delivery_folder: str, subscriber_lines: DataFrame,
                           status_lines: DataFrame, table: str, checkpoint: str,
                           files_per_batch: int = BATCH_FILES) -> None:
    """Append delivery report rows for arriving delivery files, joined to static subscribers and codes."""
    deliveries = pairs(read_line_stream(spark, delivery_folder, files_per_batch), "phone", "code")
    subscribers = pairs(subscriber_lines, "phone", "name")
    rows = delivery_rows(subscribers, deliveries, status_lookup(status_lines))
    run_append(rows, table, checkpoint)


def stream_dedupe_impressions(spark: SparkSession, impression_folder: str, table: str, checkpoint: str,
                            files_per_batch: int = BATCH_FILES) -> None:
    """Keep each distinct valid impression line once, with the day folder of its first file in path order.

    Files may arrive in any order: the state keeps, per digest of a line, the line
    and the smallest path seen so far, and what changes is added to ``table``
    (digest, line, day, first_file) as a version. So a file that arrives late
    corrects the day.
    """
    lines = valid_impressions(read_line_stream(spark, impression_folder, files_per_batch)).select(
        F.sha2("line", 256).alias("digest"), "file", "line")
    first = lines.groupBy("digest").agg(F.min_by(F.struct("line", "file"), "file").alias("first"))
    rows = first.select("digest", F.col("first.line").alias("line"), folder_day("first.file").alias("day"),
                        F.col("first.file").alias("first_file"))
    run_updating_aggregation(rows, table, checkpoint)


def stream_consolidate_logs(spark: SparkSession, impression_folder: str, click_folder: str, table: str,
                            quarantine: str, checkpoint: str, files_per_batch: int = BATCH_FILES) -> None:
    """Ingest arriving impression and click files into one validated table partitioned by delivery day.

    Header and short lines go to ``quarantine`` with their reason; both outputs
    use the exactly-once file sink, so each file is ingested once, also after a restart.
    """
    imps = with_fields(read_line_stream(spark, impression_folder, files_per_batch)).select(
        F.lit("impression").alias("source"), "file", "offset", "line", "fields", "n_fields",
        F.when(is_header("line"), "header").when(F.col("n_fields") < 32, "short").alias("reason"))
    clks = with_fields(read_line_stream(spark, click_folder, files_per_batch)).select(
        F.lit("click").alias("source"), "file", "offset", "line", "fields", "n_fields",
        F.when(F.col("n_fields") < 19, "short").alias("reason"))
    both = imps.unionByName(clks)
    valid = both.where(F.col("reason").isNull()).select(
        "source", folder_day("file").alias("day"), "file", "offset", tracker().alias("tracker_id"), "line")
    rejected = both.where(F.col("reason").isNotNull()).select("source", "file", "offset", "line", "reason")
    run_append(valid, table, f"{checkpoint}/valid", partition_by=["day"])
    run_append(rejected, quarantine, f"{checkpoint}/quarantine")
