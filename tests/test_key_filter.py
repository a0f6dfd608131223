"""The key filter loses no row with a partner, drops most others and keeps them out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from adloom.operators.key_filter import with_likely_partner


@pytest.mark.parametrize("n", [0, 1, 30_000])
def test_rows_with_a_partner_stay(spark, n):
    keys = spark.range(n).select(F.concat(F.lit("é"), F.col("id")).alias("any name")).union(spark.sql("select cast(null as string)"))
    rows = spark.range(100_000).select(F.concat(F.lit("é"), F.col("id")).alias("key"), "id").union(spark.sql("select null, -1L"))
    found = with_likely_partner(rows, "key", keys.union(keys))
    assert found.columns == rows.columns
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(n)) and -1 not in ids
    assert len(ids) - n < 0.01 * (100_000 - n)


def test_too_many_keys_leave_all_rows(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    assert {r.key for r in with_likely_partner(rows, "key", rows, most_keys=1).collect()} == {"a", "b"}


def test_rows_are_tested_where_they_are_read(spark, sf_tiny):
    lines = spark.read.parquet(f"{sf_tiny}/impression_log.parquet").select("file", "line")
    found = with_likely_partner(lines, "file", spark.createDataFrame([("none",)], "file string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[:plan.index("FileScan")].splitlines()[-4:]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any("Exchange" in line for line in above_scan)
