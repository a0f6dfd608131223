"""Click labels: does an impression's tracker appear among the clicks?

The label is an existence join. Click keys are reduced to a distinct set first
(map-side partial aggregation keeps a hot key cheap), then joined to the
impression side with a left join. Spark chooses the strategy at run time:
adaptive execution broadcasts the key set when its measured size is under the
broadcast threshold and otherwise runs a sort-merge join whose skewed
partitions (one tracker holding a large share of impressions) it splits.
No size is assumed, so no broadcast hint is forced. For sessions without
adaptive skew handling, ``add_label(..., salt_buckets=n)`` salts the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_set(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Distinct values of ``key`` as a one-column DataFrame."""
    return df.select(key.alias(name)).distinct()


def add_label(left: DataFrame, left_key: str, keys: DataFrame, keys_col: str = "key",
              label: str = "label", salt_buckets: int = 1) -> DataFrame:
    """Add ``label`` = 1 when ``left[left_key]`` is in ``keys[keys_col]``, else 0.

    Row count and order-insensitive content of ``left`` are preserved because
    ``keys`` is distinct. With ``salt_buckets > 1`` the join is salted for
    sessions without adaptive skew handling: each left row gets a stable salt
    from a hash of the whole row, and every key is repeated once per salt, so
    one hot key is spread over ``salt_buckets`` join partitions at the cost of
    ``salt_buckets`` copies of the (distinct) key set.
    """
    hits = keys.select(F.col(keys_col).alias("_label_key"), F.lit(1).alias("_hit"))
    if salt_buckets > 1:
        left = left.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                                               F.lit(salt_buckets)).cast("int"))
        hits = hits.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        condition = (left[left_key] == hits["_label_key"]) & (left["_salt"] == hits["_salt"])
        joined = left.join(hits, condition, "left").drop(hits["_salt"]).drop("_salt")
    else:
        joined = left.join(hits, left[left_key] == hits["_label_key"], "left")
    return joined.withColumn(label, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_label_key", "_hit")
