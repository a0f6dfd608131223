"""Click labels of impressions, kept up to date while impression and click files arrive in any order.

An impression is clicked if its tracker is clicked from its time to 24 hours
after it. Each micro-batch labels the impressions it brings by all clicks known
so far, and corrects stored impressions that its clicks now reach. Both tables
are laid out by day, so a batch reads only the days within 24 hours of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_epoch_ms
from adloom.session import cut_lineage
from adloom.sources.adlog import EVENT_TIME, click_lines, ft, tracker, valid_impressions
from adloom.streaming.jobs import BATCH_FILES, read_line_stream, run_to_end
from adloom.streaming.tables import read_table_if_exists

WINDOW_MS = 24 * 3_600_000  # a click counts for impressions up to so long before it; days are as long

LABELS = "file string, offset bigint, tracker_id string, event_ms bigint, label int, version bigint, day bigint"
CLICKS = "tracker_id string, click_ms bigint, version bigint, day bigint"


def _day(ms: str) -> Column:
    """Whole days since 1970, rounded down."""
    return F.expr(f"{ms} div {WINDOW_MS} - if({ms} % {WINDOW_MS} < 0, 1, 0)")


def label_by_clicks(shown: DataFrame, clicks: DataFrame) -> DataFrame:
    """``shown`` (tracker_id, event_ms, ...) with ``label`` 1 if one of ``clicks`` (tracker_id, click_ms) is in its window, else 0.

    The window is as long as a day, so an impression is clicked if the last
    click of its day is not before it, or if the first click of the next day is
    at most 24 hours after it. Clicks are reduced to these two per tracker and
    day. So each impression meets one row, and a tracker with many impressions
    and clicks makes no pairs.
    """
    days = clicks.groupBy("tracker_id", _day("click_ms").alias("click_day")).agg(
        F.min("click_ms").alias("first"), F.max("click_ms").alias("last"))
    same = days.select("tracker_id", F.col("click_day").alias("shown_day"), F.col("last").alias("same_day"), F.lit(None).cast("long").alias("next_day"))
    after = days.select("tracker_id", F.col("click_day") - 1, F.lit(None).cast("long"), "first")
    reached = same.union(after).groupBy("tracker_id", "shown_day").agg(F.max("same_day").alias("same_day"), F.min("next_day").alias("next_day"))
    clicked = (F.col("same_day") >= F.col("event_ms")) | (F.col("next_day") - F.col("event_ms") <= WINDOW_MS)
    # The size of a stored table says little about its rows in memory, so neither side is sent to every executor whole.
    return (shown.withColumn("shown_day", _day("event_ms")).join(reached.hint("merge"), ["tracker_id", "shown_day"], "left")
            .select(*shown.columns, F.coalesce(clicked, F.lit(False)).cast("int").alias("label")))


def _write(rows: DataFrame, ms: str, table: str, batch: int) -> None:
    """Store what a batch adds to ``table``; a batch that runs again replaces its own rows."""
    rows.withColumn("day", _day(ms)).write.mode("overwrite").partitionBy("day").parquet(f"{table}/version={batch}")


def _take_in(rows: DataFrame, labels: str, clicks: str, batch: int) -> None:
    spark = rows.sparkSession
    arrived = cut_lineage(rows)
    clicked = arrived.where("is_click").select("tracker_id", F.col("ms").alias("click_ms"))
    shown = arrived.where("not is_click").select("file", "offset", "tracker_id", F.col("ms").alias("event_ms"))
    _write(clicked, "click_ms", clicks, batch)
    found = []
    first, last = shown.agg(F.min(_day("event_ms")), F.max(_day("event_ms"))).first()
    known = read_table_if_exists(spark, clicks, CLICKS)
    if first is not None:
        near = spark.createDataFrame([], CLICKS) if known is None else known.where(F.col("day").between(first, last + 1) & (F.col("version") <= batch))
        found.append(label_by_clicks(shown, near))
    first, last = clicked.agg(F.min(_day("click_ms")), F.max(_day("click_ms"))).first()
    stored = read_table_if_exists(spark, labels, LABELS)
    if first is not None and stored is not None:
        missed = stored.where(F.col("day").between(first - 1, last) & (F.col("version") < batch) & (F.col("label") == 0))
        found.append(label_by_clicks(missed.select(shown.columns), clicked).where("label = 1"))
    if found:
        _write(found[0] if len(found) == 1 else found[0].unionByName(found[1]), "event_ms", labels, batch)


def stream_click_labels(spark: SparkSession, impression_folder: str, click_folder: str, labels: str, clicks: str,
                        checkpoint: str, files_per_batch: int = BATCH_FILES) -> None:
    """Label arriving impressions in the table ``labels`` and correct stored labels when clicks arrive late.

    ``clicks`` keeps the clicks for impressions that arrive after them.
    :func:`click_labels` gives one row per impression. A stop at any point loses
    nothing: the batch at work runs again from ``checkpoint`` and replaces what it wrote.
    """
    time = parse_epoch_ms(ft(EVENT_TIME)).alias("ms")
    shown = valid_impressions(read_line_stream(spark, impression_folder, files_per_batch)).select(
        F.lit(False).alias("is_click"), "file", "offset", tracker(lower=True).alias("tracker_id"), time)
    clicked = click_lines(read_line_stream(spark, click_folder, files_per_batch)).select(
        F.lit(True).alias("is_click"), "file", "offset", tracker(lower=True).alias("tracker_id"), time)
    query = (shown.unionByName(clicked).where("ms is not null").writeStream
             .foreachBatch(lambda rows, batch: _take_in(rows, labels, clicks, batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def click_labels(spark: SparkSession, labels: str) -> DataFrame:
    """Every impression taken in so far with its current label; a correction only ever turns 0 into 1."""
    return (spark.read.schema(LABELS).parquet(labels).groupBy("file", "offset")
            .agg(F.any_value("tracker_id").alias("tracker_id"), F.any_value("event_ms").alias("event_ms"), F.max("label").alias("label")))
