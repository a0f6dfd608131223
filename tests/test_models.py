"""Click-through models: Spark's weights and AUC against brute-force computations on the same rows."""

import numpy as np
from pyspark.sql import functions as F

from adloom.functions.features import dense_values


def test_dense_values_read_the_features_of_a_row_once(spark):
    # The made-up value grows each time it is read.
    feature = F.struct(F.lit(2).alias("idx"), F.monotonically_increasing_id().cast("double").alias("value"))
    found = spark.range(3, numPartitions=1).select(dense_values(F.array(feature), 3).alias("values")).collect()
    assert [r["values"] for r in found] == [[0.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 2.0, 0.0]]
