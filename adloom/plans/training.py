"""LIBSVM training sets from the impression and click logs.

Two label rules give two training sets:

* per tracker — impressions are reduced to one line per tracker (the greatest
  line, chosen before any filtering), the whole line is lower-cased before
  encoding, and the label is a case-sensitive tracker match;
* per row — every product impression line is kept, with a case-insensitive
  tracker match as label and no operating-system feature.

Both keep exactly the lines that :func:`adloom.plans.impressions.reject_reason`
passes, encode up to 24 sparse features from one specification, and write ``label<TAB>idx:value ...`` lines with positives and negatives in
separate shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.encoders import flag_two_slot, page_type_slots, platform_slots
from adloom.functions.features import Feature, assemble, integer_feature, libsvm_line, slot_features
from adloom.functions.hashing import murmur3_abs
from adloom.functions.numbers import float32_truncated, parse_epoch_ms, utc_hour, utc_weekday
from adloom.functions.strings import field, trim_ctl
from adloom.operators.labels import add_label, key_set
from adloom.operators.sinks import class_shard, write_by_class
from adloom.plans.impressions import clicks_table, impressions_table, reject_reason
from adloom.session import work_dir
from adloom.sources.adlog import click_lines, ft, tracker, valid_impressions, with_fields

IMPRESSION_FEATURE_COUNT = 24
DEFAULT_SHARDS = 80

# Hashed fields: (index, name, position, trimmed, optional).
HASHED = (
    (2, "brand", 1, False, False),
    (3, "category", 5, False, False),
    (10, "sellerCode", 8, True, False),
    (11, "pog", 11, True, False),
    (12, "device_id", 12, True, False),
    (13, "email", 13, True, False),
    (17, "relevancy_category", 22, False, True),
    (23, "os", 31, True, True),
    (24, "browser", 32, True, True),
)
# Float fields cut toward zero: (index, name, position, optional).
TRUNCATED = ((1, "accountId", 0, False), (16, "relevancy_score", 21, True), (18, "offer_price", 24, False),
             (19, "rating", 25, True), (20, "discount", 26, True))


def with_feature_inputs(df: DataFrame, lower_row: bool) -> DataFrame:
    """Add the parsed inputs of every feature as columns, computed once per row.

    ``lower_row`` lower-cases every text field first; numbers are read as written.
    """
    # Every field, optionally lower-cased, and its trimmed form, each computed once as an array column.
    source = F.transform("fields", lambda x: F.lower(x)) if lower_row else F.col("fields")
    df = df.withColumn("_raw", source).withColumn("_trimmed", F.transform("_raw", lambda x: trim_ctl(x)))

    def raw(i: int) -> Column:
        return field("_raw", i)

    def trimmed(i: int) -> Column:
        return field("_trimmed", i)

    as_written = ft if lower_row else trimmed
    cols = []
    for idx, _, pos, trim, _ in HASHED:
        cols.append((trimmed(pos) if trim else raw(pos)).alias(f"_text_{idx}"))
        cols.append(trimmed(pos).alias(f"_present_{idx}"))
    for idx, _, pos, _ in TRUNCATED:
        cols.append(trimmed(pos).alias(f"_numtext_{idx}"))
        cols.append(float32_truncated(as_written(pos)).alias(f"_num_{idx}"))
    cols += [parse_epoch_ms(trimmed(20)).alias("_ms"),
             page_type_slots(trimmed(6)).alias("_page"), platform_slots(trimmed(7)).alias("_platform"),
             flag_two_slot(trimmed(27)).alias("_sdplus")]
    staged = df.select("*", *cols)
    hashes = [murmur3_abs(F.col(f"_text_{idx}")).alias(f"_hash_{idx}") for idx, *_ in HASHED]
    return staged.select("*", *hashes).drop("_raw", "_trimmed")


def feature_spec(include_os: bool) -> list[Feature]:
    """The impression features, read from the columns of :func:`with_feature_inputs`."""
    spec: list[Feature] = []
    for idx, name, _, optional in TRUNCATED:
        keep = (F.col(f"_numtext_{idx}") != "") if optional else None
        spec.append(integer_feature(idx, name, F.col(f"_num_{idx}"), keep))
    for idx, name, _, _, optional in HASHED:
        if idx == 23 and not include_os:
            continue
        keep = (F.col(f"_present_{idx}") != "") if optional else None
        spec.append(integer_feature(idx, name, F.col(f"_hash_{idx}"), keep))
    spec += slot_features(4, "pagetype", F.col("_page"), 3)
    spec += slot_features(7, "site", F.col("_platform"), 3)
    has_time = F.col("_ms").isNotNull()
    spec.append(integer_feature(14, "hour", utc_hour("_ms"), has_time))
    spec.append(integer_feature(15, "weekday", utc_weekday("_ms"), has_time))
    spec += slot_features(21, "sdplus", F.col("_sdplus"), 2, F.col("_sdplus").isNotNull())
    return spec


def encode(df: DataFrame, lower_row: bool, include_os: bool) -> DataFrame:
    """Rows fit for training, with ``features`` and the LIBSVM ``text`` (label column required)."""
    staged = with_feature_inputs(df.where(reject_reason().isNull()), lower_row)
    encoded = staged.withColumn("features", assemble(feature_spec(include_os)))
    return encoded.withColumn("text", libsvm_line("label", "features"))


def rows_per_tracker(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """One encoded row per impression tracker: greatest line, case-sensitive click label."""
    per_tracker = (valid_impressions(impressions)
                   .groupBy(tracker().alias("tracker_id")).agg(F.max("line").alias("line")))
    labelled = add_label(per_tracker, "tracker_id", key_set(click_lines(clicks), tracker()))
    return encode(with_fields(labelled), lower_row=True, include_os=True).select(
        "tracker_id", "label", "features", "text")


def rows_per_impression(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every product impression line encoded, labelled by a case-insensitive tracker match."""
    imps = valid_impressions(impressions).withColumn("key", tracker(lower=True))
    labelled = add_label(imps, "key", key_set(click_lines(clicks), tracker(lower=True)))
    return encode(labelled, lower_row=False, include_os=False).select(
        "file", "offset", "label", "features", "text")


def write_training_set(spark: SparkSession, rows: DataFrame, out_dir: str, shards: int) -> DataFrame:
    """Write LIBSVM lines by class (positives in the last shard) and read them back as (label, shard, line)."""
    laid_out = rows.withColumn("shard", class_shard("label", "text", shards))
    write_by_class(laid_out, "label", "text", out_dir)
    back = spark.read.text(out_dir, lineSep="\n")
    return back.select(F.col("label").cast("int").alias("label"), F.col("shard").cast("int").alias("shard"),
                       F.col("value").alias("line"))


def training_set_per_tracker(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             shards: int = DEFAULT_SHARDS) -> DataFrame:
    """LIBSVM rows, one per impression tracker, written split by class."""
    rows = rows_per_tracker(impressions_table(spark, base_dir), clicks_table(spark, base_dir))
    return write_training_set(spark, rows, out_dir or work_dir(spark, "training-per-tracker"), shards)


def training_set_per_row(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         shards: int = DEFAULT_SHARDS) -> DataFrame:
    """LIBSVM rows, one per product impression line, written split by class."""
    rows = rows_per_impression(impressions_table(spark, base_dir), clicks_table(spark, base_dir))
    return write_training_set(spark, rows, out_dir or work_dir(spark, "training-per-row"), shards)
