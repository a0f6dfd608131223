"""Properties of the operators: merges are split-independent, labels ignore repeats, plans stay in the JVM."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adloom.operators.combine import one_row_per_key, union_tagged
from adloom.operators.labels import add_label, key_set
from adloom.operators.stats import group_stats, merge_stats
from adloom.plans import impressions
from adloom.sources.adlog import click_lines, tracker, valid_impressions


def _rows(df):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "g1", "G1", ""]),
                          st.one_of(st.floats(-50, 50, allow_nan=False), st.just(float("nan")))),
                min_size=1, max_size=40),
       st.integers(1, 5))
def test_merged_partials_equal_one_pass(spark, rows, parts):
    df = spark.createDataFrame([(k, v, random.Random(i).randrange(parts)) for i, (k, v) in enumerate(rows)],
                               "key string, amount double, part int")
    direct = group_stats(df, "key")
    merged = merge_stats(group_stats(df, ["part", "key"]), "key")
    assert _rows(direct.select("key", "count", "sum", "max", "min")) == \
        _rows(merged.select("key", "count", "sum", "max", "min"))


def test_repeated_clicks_and_partitioning_change_no_label(spark, sf_small):
    imps = impressions.impressions_table(spark, sf_small)
    clicks = impressions.clicks_table(spark, sf_small)
    rows = valid_impressions(imps).withColumn("key", tracker(lower=True)).select("file", "offset", "key")
    once = add_label(rows, "key", key_set(click_lines(clicks), tracker(lower=True)))
    twice = add_label(rows.repartition(7), "key", key_set(click_lines(clicks.unionByName(clicks)), tracker(lower=True)))
    assert once.count() == rows.count()
    assert _rows(once) == _rows(twice)


def test_label_queries_run_without_python(spark, sf_small):
    for query in (impressions.impression_labels_per_tracker, impressions.impression_labels_per_row,
                  impressions.ctr_by_dimension):
        plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_row_per_key_keeps_greatest(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 3, "y"), ("j", 2, "z"), ("k", 2, "w")],
                               "key string, ord int, v string")
    assert sorted(one_row_per_key(df, "key", "ord").collect()) == [("j", 2, "z"), ("k", 3, "y")]
    assert sorted(one_row_per_key(df, "key").collect()) == [("j", 2, "z"), ("k", 3, "y")]


def test_union_tagged(spark):
    a = spark.createDataFrame([("1",)], "v string")
    b = spark.createDataFrame([("2",), ("2",)], "v string")
    out = union_tagged({"left": a, "right": b})
    assert sorted(out.collect()) == [("1", "left"), ("2", "right"), ("2", "right")]
    assert out.groupBy("source").count().where(F.col("source") == "right").first()["count"] == 2


def test_small_lookups_are_broadcast_without_hints(spark, sf_small):
    from adloom.plans import messaging

    report = messaging.delivery_rows(messaging.subscribers(spark, sf_small), messaging.deliveries(spark, sf_small),
                                     messaging.status_codes(spark, sf_small))
    for df in (impressions.impression_labels_per_row(spark, sf_small), report):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan


def test_salted_labels_equal_plain_labels(spark, sf_small):
    imps = impressions.impressions_table(spark, sf_small)
    clicks = impressions.clicks_table(spark, sf_small)
    rows = valid_impressions(imps).select("file", "offset", tracker(lower=True).alias("key"))
    keys = key_set(click_lines(clicks), tracker(lower=True))
    plain = add_label(rows, "key", keys)
    salted = add_label(rows, "key", keys, salt_buckets=7)
    assert salted.columns == plain.columns
    assert _rows(salted) == _rows(plain)
