"""Audit of the written training sets: how their classes are laid out over the shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.plans.training import training_set_per_row, training_set_per_tracker
from adloom.plans.wide import training_set_wide

SHARDS = 80


def training_set_balance(spark: SparkSession, base_dir: str, shards: int = SHARDS) -> DataFrame:
    """Positive and negative lines written to each shard of the three training sets; empty shards count 0."""
    exports = {"per_tracker": training_set_per_tracker, "per_row": training_set_per_row, "wide": training_set_wide}
    lines = reduce(DataFrame.unionByName, [
        export(spark, base_dir, shards=shards).select(F.lit(name).alias("training_set"), "shard", "label")
        for name, export in exports.items()])
    counts = lines.groupBy("training_set", "shard").agg(F.count_if(F.col("label") == 1).alias("positives"),
                                                        F.count_if(F.col("label") == 0).alias("negatives"))
    every = spark.range(shards).select(F.explode(F.array(*map(F.lit, exports))).alias("training_set"), F.col("id").cast("int").alias("shard"))
    return every.join(counts, ["training_set", "shard"], "left").na.fill(0, ["positives", "negatives"])
