"""What clicks say about the impressions before them, and what advertisers owe for them.

Jobs read the line tables ``impression_log`` and ``click_log``. Trackers compare
trimmed and lower-cased. Amounts are summed and compared as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import is_decimal, parse_double, parse_epoch_ms, utc_day
from adloom.operators.key_filter import with_likely_partner
from adloom.operators.ordered import in_blocks, last_before, running_sum
from adloom.plans.impressions import clicks_table, impressions_table
from adloom.session import cut_lineage, work_dir
from adloom.sources.adlog import EVENT_TIME, click_lines, ft, tracker, valid_impressions

CAMPAIGN, COST = 2, 21
OUTLIER_FACTOR = 3
AMOUNT = "decimal(30,12)"
AMOUNT_LIMIT = 10**18


def exact_amount(text: Column) -> Column:
    """Text as a decimal with twelve decimal places, null if it is no number; numbers from 10^18 on count as 10^18 less one."""
    size = parse_double(text, allow_nan=False)
    largest = F.lit(AMOUNT_LIMIT - 1).cast(AMOUNT)
    return (F.when(size >= AMOUNT_LIMIT - 1, largest).when(size <= 1 - AMOUNT_LIMIT, -largest)
            .otherwise(F.when(size.isNotNull(), text.try_cast(AMOUNT))))


def attribute_clicks(impressions: DataFrame, clicks: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every timed click line with the latest impression of its tracker that was not after it.

    Impressions and clicks are put in one order of time and the latest
    impression is carried forward, so a tracker with many of both makes no pairs.
    Of impressions at the same time, the first by file path and offset counts.
    Impressions that nobody clicked are dropped where they are read.
    """
    time = parse_epoch_ms(ft(EVENT_TIME))
    clicked = (click_lines(clicks, min_fields=21).select(tracker(lower=True).alias("tracker_id"), time.alias("ms"), F.struct("file", "offset").alias("at"))
               .where("ms is not null"))
    timed = (valid_impressions(impressions).select(tracker(lower=True).alias("tracker_id"), time.alias("ms"), F.struct("file", "offset").alias("at"))
             .where("tracker_id <> '' and ms is not null"))
    shown = with_likely_partner(timed, "tracker_id", clicked.select("tracker_id")).groupBy("tracker_id", "ms").agg(F.min("at").alias("at"))
    events = shown.withColumn("is_click", F.lit(0)).unionByName(clicked.withColumn("is_click", F.lit(1)))
    order = ["ms", "is_click", "at"]
    shown_at = F.when(F.col("is_click") == 0, F.struct("at", "ms"))
    found = last_before(in_blocks(events, ["tracker_id"], order, blocks), ["tracker_id"], order, shown_at, "shown")
    return found.where("is_click = 1").select(
        "at.file", "at.offset", "tracker_id", F.col("shown.at.file").alias("impression_file"),
        F.col("shown.at.offset").alias("impression_offset"), (F.col("ms") - F.col("shown.ms")).alias("delay_ms"))


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The impression that led to each click, so that clicks can be analysed by what was shown."""
    return attribute_clicks(impressions_table(spark, base_dir), clicks_table(spark, base_dir))


def settle_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Timed click lines with their ``account``, ``amount`` and the ``reason`` for refusing them, null if billed.

    ``orphan``: no impression has the tracker. ``double``: the tracker was clicked before, in order of time, file path and offset.
    """
    lines = click_lines(clicks, min_fields=22, drop_headers=True).select(
        "file", "offset", ft(0).alias("account"), tracker(lower=True).alias("tracker_id"),
        parse_epoch_ms(ft(EVENT_TIME)).alias("ms"), exact_amount(ft(COST)).alias("amount")).where("ms is not null")
    turn = F.struct("ms", "file", "offset")
    first = lines.where("tracker_id <> ''").groupBy("tracker_id").agg(F.min(turn).alias("first"))
    shown = with_likely_partner(valid_impressions(impressions).select(tracker(lower=True).alias("tracker_id")), "tracker_id", lines.select("tracker_id"))
    billable = first.join(shown.distinct(), "tracker_id", "left_semi")
    reason = F.when(F.col("first").isNull(), "orphan").when(turn != F.col("first"), "double")
    return lines.join(billable, "tracker_id", "left").select("file", "offset", "account", "tracker_id", "amount", reason.alias("reason"))


def account_invoices(spark: SparkSession, base_dir: str, refused_dir: str | None = None) -> DataFrame:
    """Billed clicks and their cost per advertiser account, with the clicks refused as doubles or orphans.

    Refused clicks are written with their reason as Parquet to ``refused_dir``
    (a fresh folder below the checkpoint folder by default).
    """
    settled = cut_lineage(settle_clicks(impressions_table(spark, base_dir), clicks_table(spark, base_dir)))
    settled.where("reason is not null").write.parquet(refused_dir or work_dir(spark, "refused-clicks"))
    cost = F.sum(F.when(F.col("reason").isNull(), F.col("amount")))
    return settled.groupBy("account").agg(
        F.count_if(F.col("reason").isNull()).alias("billed"), F.count_if(F.col("reason") == "double").alias("doubles"),
        F.count_if(F.col("reason") == "orphan").alias("orphans"), F.coalesce(cost, F.lit(0)).cast("double").alias("cost"))


def twice_the_median(rows: DataFrame, keys: list[str], value: str, blocks: int | None = None) -> DataFrame:
    """Sum ``twice`` of the two middle values of each group (of an odd number, the middle one counts twice).

    Exact, from counts of distinct values, so no group is gathered. Keys must not be null.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n"))
    ranked = running_sum(in_blocks(counts, keys, [value], blocks), keys, [value], "n", "upto")
    total = rows.groupBy(*keys).agg(F.count("*").alias("total"))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"upto - n < {rank} and {rank} <= upto"), F.col(value)))

    return ranked.join(total, keys).groupBy(*keys).agg((at("(total + 1) div 2") + at("total div 2 + 1")).alias("twice"))


def expensive_clicks(clicks: DataFrame, factor: int = OUTLIER_FACTOR, blocks: int | None = None) -> DataFrame:
    """Click lines that cost more than ``factor`` times the median of their campaign and UTC day."""
    lines = click_lines(clicks, min_fields=22, drop_headers=True).where(is_decimal(ft(COST), allow_nan=False)).select(
        "file", "offset", ft(CAMPAIGN).alias("campaign"), parse_epoch_ms(ft(EVENT_TIME)).alias("ms"),
        parse_double(ft(COST), allow_nan=False).alias("cost"), exact_amount(ft(COST)).alias("amount")).where("ms is not null")
    lines = lines.withColumn("day", utc_day("ms")).where("day is not null")
    typical = twice_the_median(lines, ["campaign", "day"], "amount", blocks)
    return (lines.join(typical, ["campaign", "day"]).where(F.col("amount") * 2 > F.col("twice") * factor)
            .select("file", "offset", "campaign", "day", "cost", (F.col("twice") * F.lit("0.5").cast("decimal(1,1)")).cast("double").alias("typical_cost")))


def click_cost_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks far above their campaign's typical cost that day, to find wrong or fraudulent charges."""
    return expensive_clicks(clicks_table(spark, base_dir))
