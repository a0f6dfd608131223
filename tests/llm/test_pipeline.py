"""The pipeline's stages on small tables. All texts written here are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_that_share_four_fifths_are_near_duplicates(spark):
    def text(pair, other):  # 80 of 100 distinct runs of five words are shared
        return " ".join([f"w{pair}x{k}" for k in range(84)] + [f"{other}{pair}x{k}" for k in range(10)])

    docs = spark.createDataFrame([(2 * p + k, text(p, "ab"[k])) for p in range(30) for k in range(2)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 60, 2))


def test_long_documents_enter_the_mix_at_the_rate_of_their_source(spark):
    # Every source has one long document and ten short ones; sources with the middle weight give 5/3 of their words.
    docs = spark.range(900 * 11).select(F.col("id").alias("doc_id"), F.format_string("s%03d", F.floor(F.col("id") / 11)).alias("source"),
                                        F.repeat(F.lit("word "), F.when(F.col("id") % 11 == 0, 100).otherwise(10)).alias("text"))
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").where("cast(substring(source, 2) as int) % 3 = 1")
    times = mixed.groupBy((F.col("doc_id") % 11 == 0).alias("long")).count().collect()
    times = {r.long: r["count"] for r in times}
    assert abs(times[True] / 300 - 5 / 3) < 0.07
    assert abs(times[False] / 3000 - 5 / 3) < 0.07


def test_stages_keep_columns_and_hand_on_all_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, odd_dir).cache()
        counts.append((name, docs.count(), out.count()))
        if name != "sentence_pieces":
            assert out.dtypes == docs.dtypes, name
        if name == "near_duplicates":
            assert max(Counter(r[0] for r in out.select("text").where(F.trim("text") != "").collect()).values()) == 1
        docs = out
    assert columns[0] == "doc_id" and "piece_ids" in docs.columns
    kept = {name: after / before for name, before, after in counts}
    assert kept["language_id"] > 0.9 and kept["line_dedup"] == 1 and 0.8 < kept["near_duplicates"] < 1 and kept["sentence_pieces"] == 1
