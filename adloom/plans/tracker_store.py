"""Both ad logs stored by tracker, so that later joins and lookups need not move them again.

The stored tables are bucketed and sorted by tracker in the catalog. Spark joins
and groups them by tracker as they lie, bucket by bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_epoch_ms
from adloom.plans.clicks import COST, exact_amount
from adloom.plans.impressions import clicks_table, impressions_table
from adloom.session import work_dir
from adloom.sources.adlog import EVENT_TIME, click_lines, ft, tracker, valid_impressions


def store_by_tracker(rows: DataFrame, name: str, folder: str, buckets: int) -> DataFrame:
    """Store ``rows`` as the catalog table ``name`` below ``folder``, in one sorted file per bucket of ``tracker_id``."""
    (rows.repartition(buckets, "tracker_id").write.bucketBy(buckets, "tracker_id").sortBy("tracker_id")
     .option("path", folder).saveAsTable(name))
    return rows.sparkSession.table(name)


def store_logs(spark: SparkSession, impressions: DataFrame, clicks: DataFrame, folder: str, name: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Valid impression lines and click lines with tracker, time and cost, stored as tables ``<name>_impressions`` and ``<name>_clicks``."""
    columns = ["file", "offset", tracker(lower=True).alias("tracker_id"), parse_epoch_ms(ft(EVENT_TIME)).alias("ms"), "line"]
    return (store_by_tracker(valid_impressions(impressions).select(*columns), f"{name}_impressions", f"{folder}/impressions", buckets),
            store_by_tracker(click_lines(clicks).select(*columns, exact_amount(ft(COST)).alias("cost")), f"{name}_clicks", f"{folder}/clicks", buckets))


def summarize_trackers(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """What happened to each tracker of the stored logs: how often and when it was shown and clicked, and what that cost."""
    shown = impressions.groupBy("tracker_id").agg(F.count("*").alias("impressions"), F.min("ms").alias("first_shown_ms"), F.max("ms").alias("last_shown_ms"))
    clicked = clicks.groupBy("tracker_id").agg(F.count("*").alias("clicks"), F.min("ms").alias("first_click_ms"), F.max("ms").alias("last_click_ms"),
                                               F.sum("cost").alias("cost"))
    zero = F.lit(0)
    return shown.join(clicked, "tracker_id", "full").select(
        "tracker_id", F.coalesce("impressions", zero).alias("impressions"), F.coalesce("clicks", zero).alias("clicks"), "first_shown_ms",
        "last_shown_ms", "first_click_ms", "last_click_ms", F.coalesce("cost", zero).cast("double").alias("cost"))


def tracker_history(spark: SparkSession, base_dir: str, folder: str | None = None, buckets: int | None = None) -> DataFrame:
    """Each tracker's impressions, clicks and cost, from both logs stored by tracker.

    The number of buckets is that of the session's shuffle partitions unless given.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"ad_logs_{uuid.uuid4().hex[:12]}"
    stored = store_logs(spark, impressions_table(spark, base_dir), clicks_table(spark, base_dir), folder or work_dir(spark, "tracker-store"), name, buckets)
    return summarize_trackers(*stored)
