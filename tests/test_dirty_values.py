"""Values that once stopped a job or vanished. All rows here are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F
from adloom.functions.numbers import parse_epoch_ms, utc_day, utc_weekday
from adloom.functions.strings import split_quote_aware
from adloom.plans.layouts import labelled_line_reasons, parse_consolidated, parse_labelled_raw
from adloom.plans.training import training_set_per_row, training_set_per_tracker
from adloom.sources.adlog import valid_impressions
from adloom.sources.catalog import define_table, load_lines


def column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select("i", expression("v").alias("x"))
    return [r.x for r in sorted(rows.collect())]


def test_times_of_any_length(spark):
    assert column(spark, ["0000001772400000000", "999999999999999999", "9" * 30, "x"], parse_epoch_ms) == [1772400000000, 999999999999999999, None, None]
    assert column(spark, ["1772400000000", "999999999999999999", "0"], lambda v: utc_day(parse_epoch_ms(v))) == [
        datetime.date(2026, 3, 1), None, datetime.date(1970, 1, 1)]
    assert column(spark, ["1772400000000", "0", "-1"], lambda v: utc_weekday(parse_epoch_ms(v))) == [1, 5, 4]


def test_line_of_many_quotes(spark):
    quotes = '"' * 40_000
    assert column(spark, [f'a,{quotes},"b,c",d'], split_quote_aware) == [["a", quotes, '"b,c"', "d"]]


@pytest.mark.parametrize("separator", ["\u0085", " "])
def test_lines_with_rare_line_separators_are_read_back(spark, separator):
    line = ",".join(["1", f"bra{separator}nd", *["x"] * 16, "t1", "c"])
    written = spark.createDataFrame([(f"t1\timpression\t{line}",)], "value string")
    assert [tuple(r) for r in parse_consolidated(written).collect()] == [("impression", "t1", line)]
    written = spark.createDataFrame([(f"t1\t{line},1",)], "value string")
    assert [tuple(r) for r in parse_labelled_raw(written).collect()] == [("t1", line, 1)]


def test_indices_of_forty_digits(spark):
    lines = [f"1\t2:1 {'9' * 40}:1", f"1\t{'9' * 40}:1 2:1", "0\t02:1 3:1"]
    frame = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, offset long, line string")
    assert [(r.offset, r.reason) for r in labelled_line_reasons(frame).collect()] == [(1, "order")]


def test_blank_catalog_lines_are_rows(spark, scratch_dir):
    name = define_table(spark, "dirty_values", "titles", f"{scratch_dir}/titles", database_location=f"{scratch_dir}/db")
    load_lines(spark, name, spark.createDataFrame([("2001,a,b,c,d",), ("",), ("  ",), ("2002,a,b,c,e",)], "line string"))
    assert sorted(r.year or 0 for r in spark.table(name).collect()) == [0, 0, 2001, 2002]


def test_managed_table_is_not_dropped(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS dirty_values LOCATION '{scratch_dir}/db'")
    spark.range(3).write.mode("overwrite").saveAsTable("dirty_values.own")
    with pytest.raises(ValueError):
        define_table(spark, "dirty_values", "own", f"{scratch_dir}/own")
    assert spark.table("dirty_values.own").count() == 3


def test_each_line_is_split_once(spark, sf_tiny):
    lines = spark.read.parquet(f"{sf_tiny}/impression_log.parquet")
    fields = valid_impressions(lines).where(F.col("fields")[3] != "").where(F.col("fields")[5] != "")
    plan = fields._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Contains(line#") <= 3  # the header filter and one split


@pytest.mark.parametrize("job", [training_set_per_row, training_set_per_tracker])
def test_written_training_lines(spark, sf_tiny, scratch_dir, job):
    rows = job(spark, sf_tiny, f"{scratch_dir}/out").count()
    written = spark.read.text(f"{scratch_dir}/out")
    assert rows == written.count() > 0
    assert written.where(~F.col("value").rlike(r"^[01]\t?\s*[0-9]+:")).count() == 0
    assert written.where((F.col("label").cast("string") != F.substring("value", 1, 1))).count() == 0
    # Positives have the last shard to themselves.
    shards = {r.label: r.shards for r in written.groupBy("label").agg(F.collect_set("shard").alias("shards")).collect()}
    assert len(shards[1]) == 1 and max(shards[0]) < shards[1][0]
