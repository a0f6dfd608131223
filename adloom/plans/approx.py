"""Approximate reach, price quantiles and heavy words, with stated error bounds.

Distinct devices use HyperLogLog sketches (``hll_sketch_agg``) and price
quantiles use Spark's mergeable quantile summaries (``percentile_approx``):
both are partial aggregates whose per-group state has a fixed size, so a hot
account or category costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_double
from adloom.operators.text import count_words
from adloom.plans.impressions import impressions_table
from adloom.sources.adlog import ft, valid_impressions
from adloom.session import cut_lineage
from adloom.sources.tables import read_lines

# The distinct-count sketch has 2**14 registers: exact for small groups, errors well within 5% for large ones.
DISTINCT_SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct non-empty devices per advertiser account."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    device = ft(12)
    return (imps.groupBy(ft(0).alias("account"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(device != "", device), F.lit(DISTINCT_SKETCH_BITS))), F.lit(0))
                 .cast("double").alias("devices_est")))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive offer prices per category."""
    imps = valid_impressions(impressions_table(spark, base_dir))
    price = parse_double(ft(24), allow_nan=True)
    priced = imps.select(ft(5).alias("category"), price.alias("price")).where(
        F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0))
    q = F.percentile_approx("price", list(QUANTILES), QUANTILE_ACCURACY)
    stats = priced.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                        F.col("q")[2].alias("p99"))


def heavy_words(counts: DataFrame, share: float) -> DataFrame:
    """Words whose count is at least ``share`` of all words.

    The total is one scalar aggregate computed first; the filter then runs
    on the distributed counts with no global window or cross join.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total))


def approx_heavy_words(spark: SparkSession, base_dir: str, share: float = 0.005) -> DataFrame:
    """Words of the prose files holding at least ``share`` of all word occurrences, with their counts.

    Counts come from a partially aggregated word count (memory per task is
    bounded by spilling), so they are exact, which is within any error bound.
    """
    counts = cut_lineage(count_words(read_lines(spark, base_dir, "prose_lines")))
    return heavy_words(counts, share).select("word", F.col("n").alias("est_n"))
