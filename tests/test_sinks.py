"""Sink round trips: file layouts, compression, order and shard membership."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from adloom.operators.sinks import class_shard, initial_shard, write_by_class, write_by_initial, write_by_key_hash
from adloom.sources.delimited import scan_delimited


def _files(root, suffix=""):
    out = []
    for dirpath, _, names in os.walk(root):
        out += [os.path.join(dirpath, n) for n in names if n.startswith("part-") and n.endswith(suffix)]
    return out


def test_key_hash_files_keep_keys_together_sorted_and_gzipped(spark):
    root = tempfile.mkdtemp(prefix="keyhash-")
    df = spark.createDataFrame([(f"k{i % 13}", f"line {i}") for i in range(300)], "k string, v string")
    write_by_key_hash(df, "k", F.concat_ws("\t", "k", "v"), f"{root}/out", files=5, sort_by_key=True)
    files = _files(f"{root}/out", ".gz")
    assert 1 <= len(files) <= 5
    seen = {}
    total = 0
    for path in files:
        with gzip.open(path, "rt") as fh:
            keys = [line.split("\t")[0] for line in fh.read().splitlines()]
        total += len(keys)
        assert keys == sorted(keys)
        for k in set(keys):
            assert seen.setdefault(k, path) == path
    assert total == 300


def test_class_layout_puts_positives_in_last_shard(spark):
    root = tempfile.mkdtemp(prefix="classes-")
    rows = [("1" if i % 9 == 0 else "0", f"{i}:1 ") for i in range(500)]
    df = spark.createDataFrame(rows, "label string, features string")
    laid = df.withColumn("shard", class_shard("label", "features", 10))
    write_by_class(laid, "label", F.concat_ws("\t", "label", "features"), f"{root}/out", compression=None)
    back = spark.read.text(f"{root}/out")
    assert back.count() == 500
    assert {r.shard for r in back.where("label = 1").select("shard").distinct().collect()} == {9}
    negative_shards = {r.shard for r in back.where("label = 0").select("shard").distinct().collect()}
    assert negative_shards == set(range(9))
    assert back.where(F.substring_index("value", "\t", 1).cast("int") != F.col("label")).count() == 0


def test_a_large_shard_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(0, 60_000, 1, 8).select(F.lit(1).alias("label"), F.lit(9).alias("shard"), F.sha2(F.col("id").cast("string"), 256).alias("line"))
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "256k")
    try:
        write_by_class(rows, "label", "line", f"{scratch_dir}/out", compression=None)
    finally:
        spark.conf.set(advisory, before)
    back = spark.read.text(f"{scratch_dir}/out")
    assert back.select("value").distinct().count() == 60_000
    assert back.select(F.input_file_name()).distinct().count() > 3


def test_initial_shards(spark, scratch_dir):
    df = spark.createDataFrame([("apple",), ("G77",), ("élan",), ("",)], "k string")
    shards = {r.k: r.s for r in df.select("k", initial_shard("k").alias("s")).collect()}
    assert shards == {"apple": (97 % 26) + 1, "G77": (103 % 26) + 1, "élan": (233 % 26) + 1, "": 1}
    write_by_initial(df, "k", "k", f"{scratch_dir}/out")
    back = spark.read.text(f"{scratch_dir}/out")
    assert sorted((r.value, r.shard) for r in back.collect()) == sorted((k, s) for k, s in shards.items())


def test_scan_delimited(spark, scratch_dir):
    with open(f"{scratch_dir}/m.tsv", "w") as fh:
        fh.write("a\tx\t1.5\r\nb\ty\tn/a\r\nc\r\n")
    df = scan_delimited(spark, scratch_dir, "key string, place string, amount double")
    assert sorted(df.collect(), key=lambda r: r.key) == [("a", "x", 1.5), ("b", "y", None), ("c", None, None)]


def test_split_by_class_rows_and_shards(spark, sf_small):
    from collections import Counter

    from adloom.plans.equivalent_sql import equivalent_sql
    from adloom.plans.layouts import split_by_class
    from tests.oracle import assert_same

    out = split_by_class(spark, sf_small)
    assert_same(out.select("label", "features"), equivalent_sql("resplit_labelled"), sf_small)
    rows = out.collect()
    assert {r.shard for r in rows if r.label == "1"} == {79}
    per_line = {}
    for r in rows:
        per_line.setdefault((r.label, r.features), set()).add(r.shard)
    assert all(len(s) == 1 for s in per_line.values())
    negatives = Counter(r.shard for r in rows if r.label != "1")
    assert set(negatives) <= set(range(79))
    mean = sum(negatives.values()) / 79
    assert len(negatives) > 60 and max(negatives.values()) <= 4 * mean + 3


def test_consolidated_log_layout(spark, sf_small, scratch_dir):
    from adloom.plans.layouts import consolidate_logs

    out = f"{scratch_dir}/consolidated"
    rows = consolidate_logs(spark, sf_small, out_dir=out)
    files = _files(out, ".gz")
    assert 1 <= len(files) <= 10
    owner, total = {}, 0
    for path in files:
        with gzip.open(path, "rt", encoding="utf-8") as fh:
            trackers = [line.split("\t", 1)[0] for line in fh.read().split("\n") if line]
        total += len(trackers)
        assert trackers == sorted(trackers, key=lambda t: t.encode("utf-8"))
        for t in set(trackers):
            assert owner.setdefault(t, path) == path
    assert total == rows.count()


def test_labelled_raw_log_layout(spark, sf_small, scratch_dir):
    from adloom.plans.layouts import labelled_raw_log

    out = f"{scratch_dir}/raw"
    rows = labelled_raw_log(spark, sf_small, out_dir=out)
    files = _files(out, ".gz")
    assert 1 <= len(files) <= 10
    owner, total = {}, 0
    for path in files:
        with gzip.open(path, "rt", encoding="utf-8") as fh:
            written = [line for line in fh.read().split("\n") if line]
        total += len(written)
        for line in written:
            assert line.endswith(",0") or line.endswith(",1")
            assert owner.setdefault(line.split("\t", 1)[0], path) == path
    assert total == rows.count() == len(owner)


def test_delivery_report_written_lines(spark, sf_small, scratch_dir):
    from adloom.plans.messaging import delivery_report

    rows = delivery_report(spark, sf_small, out_dir=f"{scratch_dir}/report").collect()
    written = [r.value for r in spark.read.text(f"{scratch_dir}/report").collect()]
    assert sorted(written) == sorted(f"{r.name}\t{r.status or ''}" for r in rows)


def test_activity_duration_is_ordered_by_user_bytes(spark, sf_small):
    from adloom.plans.activity import activity_duration

    users = [r.user for r in activity_duration(spark, sf_small).collect()]
    assert users == sorted(users, key=lambda u: u.encode("utf-8"))
    assert any(u[:1].isupper() for u in users) and users[0][:1].isupper()
