"""Audience reach of advertiser accounts over any span of days, from stored daily summaries.

A summary is a sketch of the devices that an account reached on a delivery day.
Sketches of several days merge into that of their union, so a device seen on
many days counts once and repeated or late lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.strings import folder_day
from adloom.plans.impressions import impressions_table
from adloom.session import work_dir
from adloom.sources.adlog import ft, valid_impressions

ACCOUNT, DEVICE = 0, 12
SPANS = (1, 7, 30)
SKETCH_BITS = 14  # 2**14 registers: a standard error of 0.8 %


def add_daily_reach(impressions: DataFrame, table: str) -> None:
    """Append one summary per account and delivery day of ``impressions`` to ``table``, without reading what it holds."""
    device = F.when(ft(DEVICE) != "", ft(DEVICE))
    rows = valid_impressions(impressions).select(ft(ACCOUNT).alias("account"), folder_day("file").alias("day"), device.alias("device"))
    daily = rows.where("day is not null").groupBy("account", "day").agg(F.hll_sketch_agg("device", F.lit(SKETCH_BITS)).alias("devices"))
    daily.write.mode("append").partitionBy("day").parquet(table)


def reach_over_spans(spark: SparkSession, table: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated distinct devices of each account in the ``spans`` of days that end on each delivery day."""
    stored = spark.read.parquet(table)
    last_days = stored.select(F.col("day").alias("last_day")).distinct()
    covering = F.explode(F.array(*[F.struct(F.lit(later).alias("later"), F.lit(n).alias("days")) for n in spans for later in range(n)]))
    shares = stored.select("account", "devices", "day", covering.alias("span")).select(
        "account", "devices", F.date_add("day", F.col("span.later")).alias("last_day"), "span.days")
    merged = shares.join(last_days, "last_day").groupBy("account", "last_day", "days").agg(F.hll_union_agg("devices").alias("devices"))
    return merged.select("account", "last_day", "days", F.hll_sketch_estimate("devices").cast("double").alias("devices_est"))


def reach_by_span(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Devices that each account reached in the 1, 7 and 30 days up to each delivery day; summaries are stored in ``table``."""
    table = table or work_dir(spark, "daily-reach")
    add_daily_reach(impressions_table(spark, base_dir), table)
    return reach_over_spans(spark, table)
