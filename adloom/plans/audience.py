"""Who saw what, how often, and how complete the impression log is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_epoch_ms
from adloom.functions.strings import folder_day, trim_ctl
from adloom.operators.labels import add_label, key_set
from adloom.operators.ordered import in_blocks, running_sum
from adloom.plans.clicks import CAMPAIGN
from adloom.plans.impressions import clicks_table, impressions_table
from adloom.sources.adlog import EVENT_TIME, click_lines, ft, tracker, valid_impressions

USER = 14
# The impression log's fields in order.
FIELD_NAMES = ("accountId", "brand", "campaignId", "inverseTimestamp", "supc", "category", "pagetype", "site", "sellerCode", "amount",
               "publisherRevenue", "pog", "device_id", "email", "user_id", "adType", "url", "cookieId", "trackerId", "creativeId", "timestamp",
               "relevancy_score", "relevancy_category", "ref_tag", "offer_price", "rating", "discount", "sdplus", "no_of_rating", "created_time",
               "normalized_rating", "os", "browser", "city", "state", "country")


def impression_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery day and field: how often it is filled, its distinct values and the commonest one, to spot broken feeds."""
    values = [F.struct(F.lit(i).alias("position"), F.coalesce(trim_ctl(F.get("fields", F.lit(i))), F.lit("")).alias("value")) for i in range(len(FIELD_NAMES))]
    rows = valid_impressions(impressions_table(spark, base_dir)).select(folder_day("file").alias("day"), F.inline(F.array(*values)))
    counts = rows.groupBy("day", "position", "value").agg(F.count("*").alias("n"))
    filled = F.col("value") != ""
    profile = counts.groupBy("day", "position").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"), F.count_if(filled).alias("distinct_values"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("rarer"), "value"))).alias("top"))
    name = F.element_at(F.array(*map(F.lit, FIELD_NAMES)), F.col("position") + 1)
    return profile.select("day", "position", name.alias("field"), "lines", "filled", "distinct_values", F.col("top.value").alias("top_value"),
                          F.coalesce(-F.col("top.rarer"), F.lit(0)).alias("top_lines"))


def exposures(impressions: DataFrame, clicks: DataFrame, blocks: int | None = None) -> DataFrame:
    """Distinct timed impressions of known users with their click ``label`` and ``exposure``: the how many-th of the campaign the user was shown."""
    shown = valid_impressions(impressions).select(
        "line", ft(USER).alias("user"), ft(CAMPAIGN).alias("campaign"), parse_epoch_ms(ft(EVENT_TIME)).alias("ms"), tracker(lower=True).alias("key"))
    labelled = add_label(shown.where("user <> '' and ms is not null").distinct(), "key", key_set(click_lines(clicks), tracker(lower=True)))
    keys, order = ["user", "campaign"], ["ms", "line"]
    rows = in_blocks(labelled.drop("key").withColumn("one", F.lit(1)), keys, order, blocks)
    return running_sum(rows, keys, order, "one", "exposure").select("user", "campaign", "ms", "label", "exposure")


def ctr_by_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-through rate by how many times the user had been shown the campaign, to decide when to stop showing it."""
    rows = exposures(impressions_table(spark, base_dir), clicks_table(spark, base_dir))
    return rows.groupBy("exposure").agg(F.count("*").alias("impressions"), F.sum("label").alias("clicks"), F.avg("label").alias("ctr"))


def campaign_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users that two campaigns have in common, for every pair of campaigns that share any.

    The rows made are the pairs of campaigns of each user, summed up in each task before they travel.
    """
    seen = (valid_impressions(impressions_table(spark, base_dir)).select(ft(USER).alias("user"), ft(CAMPAIGN).alias("campaign"))
            .where("user <> ''").distinct())
    sizes = seen.groupBy("campaign").agg(F.count("*").alias("users"))
    a, b = (seen.withColumnRenamed("campaign", f"campaign_{x}") for x in "ab")
    shared = a.join(b, "user").where("campaign_a < campaign_b").groupBy("campaign_a", "campaign_b").agg(F.count("*").alias("shared_users"))
    for x in "ab":
        shared = shared.join(sizes.toDF(f"campaign_{x}", f"users_{x}"), f"campaign_{x}")
    return shared.select("campaign_a", "campaign_b", "shared_users", "users_a", "users_b",
                         (F.col("shared_users") / F.least("users_a", "users_b")).alias("overlap"))
