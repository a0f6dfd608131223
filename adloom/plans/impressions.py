"""Reports and audits over the impression and click logs.

Every function takes a Spark session and the folder holding the line tables
``impression_log`` and ``click_log`` and returns a lazy DataFrame; the plans
are pure DataFrame expressions, so Catalyst prunes columns at the Parquet scan
and partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.functions.encoders import ad_type_slots, flag_two_slot, page_type_slots, platform_slots
from adloom.functions.hashing import murmur3_abs
from adloom.functions.numbers import (float32_truncated, is_decimal, parse_epoch_ms, utc_day, utc_hour,
                                      utc_weekday)
from adloom.functions.strings import folder_day
from adloom.operators.labels import add_label, key_set
from adloom.session import work_dir
from adloom.sources.adlog import (MIN_CLICK_FIELDS, MIN_IMPRESSION_FIELDS, click_lines, f, ft,
                                  is_header, tracker, valid_impressions, with_fields)
from adloom.sources.tables import read_lines


def impressions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The impression log line table below ``base_dir``."""
    return read_lines(spark, base_dir, "impression_log")


def clicks_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log line table below ``base_dir``."""
    return read_lines(spark, base_dir, "click_log")


def labelled_impressions(spark: SparkSession, base_dir: str, lower: bool = True,
                         columns: list | None = None) -> DataFrame:
    """Valid impression lines with ``key`` (field 18 trimmed, optionally lower-cased) and a click ``label``.

    ``columns`` (expressions over the parsed fields) are computed before the
    join, so only they and the key travel through it, not the whole line.
    """
    imps = valid_impressions(impressions_table(spark, base_dir))
    imps = imps.select(tracker(lower).alias("key"), *(columns if columns is not None else ["*"]))
    clicks = click_lines(clicks_table(spark, base_dir))
    return add_label(imps, "key", key_set(clicks, tracker(lower)))


def scan_impression_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every impression line split quote-aware into fields, headers and short rows included."""
    return with_fields(impressions_table(spark, base_dir)).select("file", "offset", "n_fields", "fields")


def reject_reason() -> Column:
    """Why a parsed impression line cannot become a product training row, NULL if it can.

    Checks in order: header line, fewer than 33 fields, an unparsable number
    (account, price, and the optional relevancy, rating and discount), then not
    a product ad with a positive price. The training exports keep exactly the
    lines that pass.
    """

    def bad_number(i: int, optional: bool):
        text = ft(i)
        bad = ~is_decimal(text, allow_nan=True, allow_infinity=True)
        return (text != "") & bad if optional else bad

    unparsable = bad_number(0, False) | bad_number(24, False)
    for i in (21, 25, 26):
        unparsable = unparsable | bad_number(i, True)
    price = ft(24).try_cast("double")
    not_product = (F.lower(ft(15)) != "product") | ~F.coalesce(price > 0, F.lit(False)) | F.isnan(price)
    return (F.when(is_header("line"), "header")
            .when(F.col("n_fields") < 33, "short")
            .when(unparsable, "unparsable")
            .when(not_product, "not_product"))


def impression_reject_reasons(impressions: DataFrame) -> DataFrame:
    """Impression lines that cannot become product training rows, with the first failed check."""
    df = with_fields(impressions)
    return df.select("file", "offset", "line", reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def impression_rejects(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine impression lines that cannot become product training rows.

    The rejected lines with their reason are written as Parquet to
    ``quarantine_dir`` (a fresh folder below the checkpoint folder by default)
    and the written quarantine is returned.
    """
    target = quarantine_dir or work_dir(spark, "impression-quarantine")
    impression_reject_reasons(impressions_table(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target).select("file", "offset", "reason")


# Hashed categorical features of the training rows: (index, name, position, trimmed).
HASHED_IMPRESSION_FEATURES = (
    (2, "brand", 1, False),
    (3, "category", 5, False),
    (10, "sellerCode", 8, True),
    (11, "pog", 11, True),
    (17, "relevancy_category", 22, False),
    (23, "os", 31, True),
    (24, "browser", 32, True),
)


def feature_hash_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (index, value) pairs of the hashed features with their hash.

    Values are made distinct before hashing, so each distinct value is hashed once.
    """
    imps = valid_impressions(impressions_table(spark, base_dir))
    entries = F.array(*[
        F.struct(F.lit(idx).alias("idx"), F.lit(name).alias("name"), (ft(pos) if trimmed else f(pos)).alias("value"))
        for idx, name, pos, trimmed in HASHED_IMPRESSION_FEATURES])
    pairs = (imps.select(F.inline(entries))
             .where(F.col("value").isNotNull())
             .distinct())
    return pairs.select("idx", "name", "value", murmur3_abs("value").alias("hash"))


def impression_slot_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator slots of page type, platform site, ad type and seller flag per valid line."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    return imps.select(
        "file", "offset",
        page_type_slots(ft(6)).alias("page_slots"),
        platform_slots(ft(7)).alias("platform_slots"),
        ad_type_slots(ft(15)).alias("adtype_slots"),
        flag_two_slot(ft(27)).alias("sdplus_slots"))


def impression_numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric training features of each valid line: float32 values cut toward zero, hour and weekday."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    ms = parse_epoch_ms(ft(20))
    return imps.select(
        "file", "offset",
        float32_truncated(ft(0)).alias("account"),
        float32_truncated(ft(21)).alias("relevancy"),
        float32_truncated(ft(24)).alias("price"),
        float32_truncated(ft(25)).alias("rating"),
        float32_truncated(ft(26)).alias("discount"),
        utc_hour(ms).alias("hour"),
        utc_weekday(ms).alias("weekday"))


def _rate(clicked: str, total: str):
    return (F.col(clicked) / F.col(total)).cast("double")


def ctr_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-through rate by page type, platform site and ad type."""
    rows = labelled_impressions(spark, base_dir, lower=True, columns=[
        F.lower(ft(6)).alias("pagetype"), ft(7).alias("site"), F.lower(ft(15)).alias("ad_type")])
    return (rows.groupBy("pagetype", "site", "ad_type")
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("bigint").alias("clicked"))
            .withColumn("ctr", _rate("clicked", "impressions")))


def daily_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and UTC day: impressions, distinct trackers, clicked trackers and spend.

    Aggregated in two levels: first per (account, day, tracker), where the click
    label is a property of the tracker, then per (account, day). Both levels are
    partially aggregated, and the plan has no row-duplicating expansion for the
    two distinct counts.
    """
    amount = ft(9)
    rows = labelled_impressions(spark, base_dir, lower=False, columns=[
        ft(0).alias("account"), utc_day(parse_epoch_ms(ft(20))).alias("day"),
        F.when(is_decimal(amount, allow_nan=False), amount.try_cast("decimal(30,9)")).alias("spend")])
    per_tracker = (rows.where(F.col("day").isNotNull())
                   .groupBy("account", "day", "key")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("label").alias("label"), F.sum("spend").alias("spend")))
    return per_tracker.groupBy("account", "day").agg(
        F.sum("n").cast("bigint").alias("impressions"),
        F.count(F.lit(1)).alias("trackers"),
        F.sum("label").cast("bigint").alias("clicked_trackers"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("spend"))


def hourly_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-through rate by UTC weekday and hour of the impression."""
    rows = labelled_impressions(spark, base_dir, lower=True, columns=[parse_epoch_ms(ft(20)).alias("ms")])
    return (rows.where(F.col("ms").isNotNull())
            .groupBy(utc_weekday("ms").alias("weekday"), utc_hour("ms").alias("hour"))
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("bigint").alias("clicked"))
            .withColumn("ctr", _rate("clicked", "impressions")))


def top_brands_by_clicks(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` brands by distinct clicked trackers (ties by brand in byte order)."""
    rows = labelled_impressions(spark, base_dir, lower=False, columns=[f(1).alias("brand")])
    per_brand = (rows.where(F.col("label") == 1)
                 .groupBy("brand")
                 .agg(F.countDistinct("key").alias("clicked")))
    ranked = per_brand.orderBy(F.col("clicked").desc(), F.col("brand").asc()).limit(top)
    # The window runs over at most ``top`` rows left by the limit.
    order = Window.orderBy(F.col("clicked").desc(), F.col("brand").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "brand", "clicked")


def tracker_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trackers logged with two or more distinct valid impression lines."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    return (imps.groupBy(tracker().alias("tracker_id"))
            .agg(F.countDistinct(F.sha2("line", 256)).alias("versions"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("versions") >= 2))


def click_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milliseconds from a tracker's first impression time to its first click."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    shown = (imps.select(tracker().alias("tracker_id"), parse_epoch_ms(ft(20)).alias("ms"))
             .where((F.col("tracker_id") != "") & F.col("ms").isNotNull())
             .groupBy("tracker_id").agg(F.min("ms").alias("shown_ms")))
    clicks = click_lines(clicks_table(spark, base_dir), min_fields=21)
    first = (clicks.select(tracker().alias("tracker_id"), parse_epoch_ms(ft(20)).alias("ms"))
             .where(F.col("ms").isNotNull())
             .groupBy("tracker_id").agg(F.min("ms").alias("first_click_ms")))
    return (shown.join(first, "tracker_id")
            .select("tracker_id", "first_click_ms", (F.col("first_click_ms") - F.col("shown_ms")).alias("latency_ms")))


def impression_labels_per_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per impression tracker (case kept): its greatest line and whether any click matches."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    per_tracker = imps.groupBy(tracker().alias("tracker_id")).agg(F.max("line").alias("line"))
    keys = key_set(click_lines(clicks_table(spark, base_dir)), tracker())
    return add_label(per_tracker, "tracker_id", keys).select("tracker_id", "line", "label")


def impression_labels_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid impression line labelled by a case-insensitive tracker match."""
    rows = labelled_impressions(spark, base_dir, lower=True, columns=["file", "offset"])
    return rows.select("file", "offset", F.col("key").alias("tracker_id"), "label")


def label_rule_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trackers whose label differs between case-sensitive and case-insensitive matching."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    trackers = imps.select(tracker().alias("tracker_id")).distinct().withColumn("loose_key", F.lower("tracker_id"))
    clicks = click_lines(clicks_table(spark, base_dir))
    strict = add_label(trackers, "tracker_id", key_set(clicks, tracker()), label="strict")
    both = add_label(strict, "loose_key", key_set(clicks, tracker(lower=True)), label="loose")
    return both.where(F.col("strict") != F.col("loose")).select("tracker_id", "strict", "loose")


def orphan_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click trackers (case kept) that match no valid impression tracker, with their click counts."""
    per_tracker = (click_lines(clicks_table(spark, base_dir))
                   .groupBy(tracker().alias("tracker_id")).agg(F.count(F.lit(1)).alias("clicks")))
    shown = key_set(valid_impressions(impressions_table(spark, base_dir)), tracker(), "tracker_id")
    return per_tracker.join(shown, "tracker_id", "left_anti")


def log_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: lines read, header lines, short rows and kept rows."""
    def report(lines: DataFrame, source: str, min_fields: int, count_headers: bool) -> DataFrame:
        df = with_fields(lines)
        header = is_header("line") if count_headers else F.lit(False)
        short = ~header & (F.col("n_fields") < min_fields)
        return (df.groupBy(F.lit(source).alias("source"), "file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(header, 1)).alias("headers"),
                     F.count(F.when(short, 1)).alias("short"))
                .withColumn("kept", F.col("lines") - F.col("headers") - F.col("short")))

    return report(impressions_table(spark, base_dir), "impression", MIN_IMPRESSION_FIELDS, True).unionByName(
        report(clicks_table(spark, base_dir), "click", MIN_CLICK_FIELDS, False))


def distinct_impression_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct valid impression line once, with its copy count and first (file, offset)."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    return (imps.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("file", "offset")).alias("first"))
            .select("line", "copies", F.col("first.file").alias("first_file"),
                    F.col("first.offset").alias("first_offset")))


def double_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trackers (case-insensitive) clicked at least twice, with first and second click times.

    The second smallest time is found without collecting a tracker's clicks:
    clicks are pre-counted per (tracker, time), the first time is joined back,
    and the second is either the first again (two clicks share it) or the
    smallest later time.
    """
    clicks = (click_lines(clicks_table(spark, base_dir), min_fields=21, drop_headers=True)
              .select(tracker(lower=True).alias("tracker_id"), parse_epoch_ms(ft(20)).alias("ms"))
              .where((F.col("tracker_id") != "") & F.col("ms").isNotNull()))
    per_time = clicks.groupBy("tracker_id", "ms").agg(F.count(F.lit(1)).alias("n"))
    first = (per_time.groupBy("tracker_id")
             .agg(F.min("ms").alias("first_click_ms"), F.sum("n").alias("clicks"))
             .where(F.col("clicks") >= 2))
    joined = per_time.join(first, "tracker_id")
    summary = joined.groupBy("tracker_id", "first_click_ms", "clicks").agg(
        F.sum(F.when(F.col("ms") == F.col("first_click_ms"), F.col("n"))).alias("at_first"),
        F.min(F.when(F.col("ms") > F.col("first_click_ms"), F.col("ms"))).alias("next_ms"))
    second = F.when(F.col("at_first") >= 2, F.col("first_click_ms")).otherwise(F.col("next_ms"))
    return summary.select("tracker_id", F.col("clicks").cast("bigint").alias("clicks"), "first_click_ms",
                          second.alias("second_click_ms"),
                          (second - F.col("first_click_ms")).alias("gap_ms"))


def campaign_click_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, distinct clicked trackers and exact click cost per campaign and UTC click day."""
    clicks = click_lines(clicks_table(spark, base_dir), min_fields=22, drop_headers=True)
    ms = parse_epoch_ms(ft(20))
    cost_text = ft(21)
    cost = F.when(is_decimal(cost_text, allow_nan=False), cost_text.try_cast("decimal(20,2)"))
    key = tracker(lower=True)
    return (clicks.withColumn("day", utc_day(ms)).where(F.col("day").isNotNull())
            .groupBy(ft(2).alias("campaign"), "day")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.countDistinct(F.when(key != "", key)).alias("trackers"),
                 F.coalesce(F.sum(cost), F.lit(0)).cast("double").alias("cost")))


def label_balance_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicked and unclicked valid impressions per delivery-day folder."""
    rows = labelled_impressions(spark, base_dir, lower=True, columns=[folder_day("file").alias("day")])
    return (rows.groupBy("day")
            .agg(F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
                 F.count(F.when(F.col("label") == 0, 1)).alias("negatives")))


def campaign_ctr_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicked impressions and click-through rate per campaign and delivery-day folder."""
    rows = labelled_impressions(spark, base_dir, lower=True, columns=[ft(2).alias("campaign"), folder_day("file").alias("day")])
    return (rows.groupBy("campaign", "day")
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("bigint").alias("clicks"))
            .withColumn("ctr", _rate("clicks", "impressions")))


def late_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery-day folder: lines with a time, and those whose UTC event day is before or after it."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    rows = (imps.select(folder_day("file").alias("folder_day"), utc_day(parse_epoch_ms(ft(20))).alias("event_day"))
            .where(F.col("event_day").isNotNull()))
    return (rows.groupBy("folder_day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("event_day") < F.col("folder_day"), 1)).alias("late"),
                 F.count(F.when(F.col("event_day") > F.col("folder_day"), 1)).alias("early")))


def seller_click_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller code and UTC day: valid impressions, clicked impressions and click-through rate.

    The label is the case-insensitive tracker match; impressions without an
    integer time are left out.
    """
    rows = labelled_impressions(spark, base_dir, lower=True, columns=[
        ft(8).alias("seller"), utc_day(parse_epoch_ms(ft(20))).alias("day")])
    return (rows.where(F.col("day").isNotNull())
            .groupBy("seller", "day")
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("bigint").alias("clicked"))
            .withColumn("ctr", _rate("clicked", "impressions")))
