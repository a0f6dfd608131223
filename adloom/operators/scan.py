"""Ordered scans within files without moving a whole file into one task.

Multi-line records (an XML ``<record>`` block) need, for every line, the most
recent marker line before it in the same file. A window partitioned by file
would put a whole file, however large, into one task. Instead each file is cut
into fixed byte blocks by offset: a window runs inside each (file, block), and
a block's missing prefix comes from a small per-block table (one row per block)
scanned per file. This is a two-level prefix scan; every task holds at most
one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_BYTES = 8 * 1024 * 1024


def last_marker(df: DataFrame, markers: dict[str, tuple[Column, bool]], file: str = "file", offset: str = "offset",
                block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """For each named marker, add the offset of the latest marker line at or before each line.

    ``markers`` maps an output column to (predicate, inclusive): the predicate
    marks marker lines, and ``inclusive=False`` looks only at lines strictly
    before the current one. Offsets increase within a file, so "latest" is the
    maximum marker offset. NULL when no marker line precedes.
    """
    blocked = df.withColumn("_block", F.floor(F.col(offset) / F.lit(block_bytes)))
    for name, (predicate, _) in markers.items():
        blocked = blocked.withColumn(f"_m_{name}", F.when(predicate, F.col(offset)))
    in_block = Window.partitionBy(file, "_block").orderBy(offset)
    for name, (_, inclusive) in markers.items():
        frame = in_block.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        blocked = blocked.withColumn(f"_local_{name}", F.max(f"_m_{name}").over(frame))
    per_block = blocked.groupBy(file, "_block").agg(*[F.max(f"_m_{n}").alias(f"_bmax_{n}") for n in markers])
    earlier = Window.partitionBy(file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(file, "_block", *[F.max(f"_bmax_{n}").over(earlier).alias(f"_carry_{n}") for n in markers])
    joined = blocked.join(carry, [file, "_block"], "left")
    for name in markers:
        joined = joined.withColumn(name, F.coalesce(F.col(f"_local_{name}"), F.col(f"_carry_{name}")))
    helper = ["_block"] + [f"_{kind}_{n}" for n in markers for kind in ("m", "local", "carry")]
    return joined.drop(*helper)
