"""Helpers shared by the corpus operators: cutting lineage, bounded samples, grouped batches, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so later steps read it and any lost task can be run again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``, the same on every run."""
    total = df.count()
    return df if total <= rows else df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(total)) < rows)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task derives from a batch of texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def grouped_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of all consecutive rows with the same first column, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys, at = batch.column(0), 0
        if not batch.num_rows:
            continue
        changes = pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist() if batch.num_rows > 1 else []
        for stop in [*(c + 1 for c in changes), batch.num_rows]:
            if held and held[-1].column(0)[0] != keys[at]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, stop - at))
            at = stop
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, by alternating large-star and small-star steps.

    ``links`` has two columns of comparable ids. Returns (node, root) for every
    node that has a link, roots included. Each step only aggregates and joins
    on node ids; the links between steps are stored, never collected.
    """
    a, b = links.columns
    pairs = cut(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    state = _fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = cut(small.union(least).distinct())
        now = _fingerprint(pairs)
        if now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(pairs.select("v", "v").distinct())
        state = now


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
