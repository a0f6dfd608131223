"""Approximate queries stay within their stated error bounds of exact answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from adloom.functions.numbers import parse_double
from adloom.plans import approx
from adloom.plans.impressions import impressions_table
from adloom.operators.text import count_words
from adloom.sources.adlog import ft, valid_impressions
from adloom.sources.tables import read_lines


def test_distinct_devices_within_five_percent(spark, sf_small):
    imps = valid_impressions(impressions_table(spark, sf_small))
    exact = {r.account: r.n for r in imps.groupBy(ft(0).alias("account")).agg(
        F.countDistinct(F.when(ft(12) != "", ft(12))).alias("n")).collect()}
    est = {r.account: r.devices_est for r in approx.approx_distinct_devices(spark, sf_small).collect()}
    assert set(est) == set(exact)
    for account, n in exact.items():
        assert abs(est[account] - n) <= 0.05 * n, account


def test_price_quantiles_within_rank_error(spark, sf_small):
    imps = valid_impressions(impressions_table(spark, sf_small))
    prices = imps.select(ft(5).alias("category"), parse_double(ft(24)).alias("p")).where(
        F.col("p").isNotNull() & ~F.isnan("p") & (F.col("p") > 0)).toPandas()
    groups = {c: np.sort(g.p.to_numpy()) for c, g in prices.groupby("category")}
    for row in approx.approx_price_quantiles(spark, sf_small).collect():
        values = groups[row.category]
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_words_thresholds(spark, sf_small):
    counts = {r.word: r.n for r in count_words(read_lines(spark, sf_small, "prose_lines")).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_n for r in approx.approx_heavy_words(spark, sf_small).collect()}
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.0025 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * total
