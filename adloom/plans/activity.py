"""User activity spans from ``user,event,time`` lines (time in epoch seconds).

The user is kept exactly as written (untrimmed, case-sensitive); the time is
trimmed and must be an integer. Lines with fewer than three fields or a bad
time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_bigint
from adloom.functions.strings import field, split_keep_all, trim_ctl
from adloom.operators.ordered import in_blocks, last_before
from adloom.sources.tables import read_lines


def activity_events(lines: DataFrame) -> DataFrame:
    """Parsed activity lines: user, event (trimmed), time (bigint seconds)."""
    fields = split_keep_all("line", ",")
    time_text = trim_ctl(F.get(fields, 2))
    return (lines.select(field(fields, 0).alias("user"), trim_ctl(F.get(fields, 1)).alias("event"),
                         parse_bigint(time_text).alias("time"),
                         F.size(fields).alias("n_fields"))
            .where((F.col("n_fields") >= 3) & F.col("time").isNotNull())
            .drop("n_fields"))


def durations(events: DataFrame) -> DataFrame:
    """Largest minus smallest event time per user (0 for one event); event kinds are ignored."""
    return events.groupBy("user").agg((F.max("time") - F.min("time")).alias("duration"))


def activity_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's activity span, ordered by user in byte order (upper-case first)."""
    return durations(activity_events(read_lines(spark, base_dir, "activity_lines"))).orderBy("user")


def activity_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose activity is not exactly one START followed (not preceded) by one STOP."""
    events = activity_events(read_lines(spark, base_dir, "activity_lines"))
    start = F.col("event") == "START"
    stop = F.col("event") == "STOP"
    per_user = events.groupBy("user").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(start, 1)).alias("starts"),
        F.count(F.when(stop, 1)).alias("stops"),
        F.min(F.when(start, F.col("time"))).alias("first_start"),
        F.max(F.when(start, F.col("time"))).alias("last_start"),
        F.min(F.when(stop, F.col("time"))).alias("first_stop"))
    paired = ((F.col("events") == 2) & (F.col("starts") == 1) & (F.col("stops") == 1)
              & (F.col("last_start") <= F.col("first_stop")))
    reversed_ = F.coalesce(F.col("first_stop") < F.col("first_start"), F.lit(False))
    return per_user.where(~paired).select("user", "events", "starts", "stops", reversed_.alias("reversed"))


def sessions(events: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each START whose next event of the same user is a STOP, as (user, start_time, stop_time, seconds).

    At equal times a STOP comes before a START. Repeated events count once.
    """
    known = events.where(F.col("event").isin("START", "STOP")).select("user", "time", (F.col("event") == "START").alias("starts")).distinct()
    order = ["time", "starts"]
    found = last_before(in_blocks(known, ["user"], order, blocks), ["user"], order, F.struct("starts", "time"), "previous")
    return found.where("not starts and previous.starts").select(
        "user", F.col("previous.time").alias("start_time"), F.col("time").alias("stop_time"), (F.col("time") - F.col("previous.time")).alias("seconds"))


def activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """True active time: each user's START paired with the STOP that follows it."""
    return sessions(activity_events(read_lines(spark, base_dir, "activity_lines")))
