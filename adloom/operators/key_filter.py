"""A compact filter of keys, to drop rows without a partner before they are shuffled.

Of a large log, often only the few rows whose key a smaller table holds go on.
A join finds them after it has moved all rows. The filter here is a bit array
of two bytes a key (a blocked Bloom filter): every executor gets it whole, and
rows are tested where they are read. It never loses a row with a partner and
lets about one in two hundred others through, so the join after it decides.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
WORDS_PER_ROW = 1024
MOST_KEYS = 1 << 27  # 256 MB on each executor


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _mask(key: Column) -> Column:
    """Four of the 64 bits of the key's word."""
    draw = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(draw, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)]
    return functools.reduce(Column.bitwiseOR, bits)


def with_likely_partner(rows: DataFrame, key: str, keys: DataFrame, most_keys: int = MOST_KEYS) -> DataFrame:
    """``rows`` whose ``key`` is in the one column of ``keys``, and a few others; rows with a null key go.

    The filter is built in parallel and sized by the number of ``keys``, which
    may repeat. With more than ``most_keys``, it would be too large to send
    around, and all rows with a key stay.
    """
    known = keys.select(F.col(keys.columns[0]).alias("key")).where("key is not null")
    n = known.count()
    if n > most_keys:
        return rows.where(F.col(key).isNotNull())
    words = WORDS_PER_ROW * max(1, -(-n * BITS_PER_KEY // (64 * WORDS_PER_ROW)))
    # Words without a key are there too, so that a word's place in its row is known.
    every = rows.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = known.select(_word(F.col("key"), words).alias("word"), _mask(F.col("key")).alias("bits")).union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = filled.groupBy(F.expr(f"word div {WORDS_PER_ROW}").alias("_filter_row")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("_filter_bits"))
    place, mask = _word(F.col(key), words), _mask(F.col(key))
    found = F.get("_filter_bits", F.pmod(place, F.lit(WORDS_PER_ROW)).cast("int"))
    joined = rows.where(F.col(key).isNotNull()).join(F.broadcast(packed), F.floor(place / WORDS_PER_ROW) == F.col("_filter_row"))
    return joined.where(found.bitwiseAND(mask) == mask).select(*[rows[c] for c in rows.columns])
