"""Near-duplicate documents by MinHash: banded signatures find candidates, full shingle sets confirm them.

Texts with equal shingle sets form one node from the start, so copies cost
nothing. Each node's signature holds the minima of many universal hash
functions; nodes that agree on all minima of a band share a bucket. A bucket's
nodes are compared on their full sets in blocks of bounded size, and each block
sends back only enough links to connect what it found connected, never all
pairs. In a large bucket every block first meets one other; only nodes that are
then still apart from the bucket's largest group meet the rest. Alternating large-star and small-star steps join the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import connected_components, cut, grouped_batches, small_batches
from adloom.llm.word_hash import hash_runs, hash_words, mix64
from adloom.operators.key_filter import with_likely_partner

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BAND_ROWS = 8
MISS_CHANCE = 1e-4  # chance that a pair just similar enough shares no band
BLOCK_NODES = 128
COLUMNS_AT_ONCE = 1 << 14


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    words, starts = hash_words(texts, lower=True)
    runs = hash_runs(words, size)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:  # the length takes part, so a short text never equals a shingle of a longer one by accident
            out.append(hash_runs(words[a:b], b - a) ^ np.uint64(b - a) if b > a else np.empty(0, dtype=np.uint64))
    return out


def band_count(percent: int) -> int:
    """Bands that a pair with a similarity of ``percent`` needs to share one, but for MISS_CHANCE: 29 for 85, 51 for 80."""
    return 1 if percent >= 100 else math.ceil(math.log(MISS_CHANCE) / math.log1p(-(percent / 100) ** BAND_ROWS))


def _hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiply-add-shift functions from 64 to 32 bits."""
    n = np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)
    return mix64(n) | np.uint64(1), mix64(n + np.uint64(1 << 32))


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of the set's signature."""
    a, b = _hash_functions(bands)
    least = np.full(len(a), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 256):
        part = shingles[at:at + 256]
        np.minimum(least, (a[:, None] * part + b[:, None]).min(axis=1), out=least)
    minima = (least >> np.uint64(32)).reshape(bands, BAND_ROWS)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix64(keys ^ minima[:, row])
    return keys


def set_key(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set, as a signed integer."""
    return int((mix64(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).astype(np.int64))


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all nodes which pairs of similar sets connect, at most one per node."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for at in range(0, len(distinct), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [at, at + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, len(distinct) - at)), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        shared += np.rint(part @ part.T).astype(np.int64)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    return star_links(nodes, similar)


def star_links(nodes: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """For a matrix of links, one link from each node to the first node of its connected group."""
    open_, out = np.ones(len(nodes), dtype=bool), []
    for root in range(len(nodes)):
        if not open_[root]:
            continue
        open_[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & open_)
            open_[front] = False
            out.extend((int(nodes[x]), int(nodes[root])) for x in front)
    return out


def _signatures(docs: DataFrame, bands: int) -> DataFrame:
    """(id, digest, n_shingles, node, bands) per row; digest finds the text again."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column(2).to_pylist())
            keys = [band_keys(s, bands).astype(np.int64) if len(s) else np.empty(0, dtype=np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "digest", "n_shingles", "node", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, digest long, n_shingles long, node long, bands array<long>")


def _blocks(members: DataFrame) -> DataFrame:
    """(bucket, node, blocks, own): the nodes of each bucket dealt into blocks of similar size."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content"))
    # Buckets with the same nodes are compared once.
    once = sizes.where("n > 1").groupBy("n", "content").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    return members.join(once, "bucket").select("bucket", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node", "bucket"), blocks).cast("int").alias("own"))


def _first_units(blocks: DataFrame) -> DataFrame:
    """(unit, node): each block of a bucket together with the first one, which compares up to two blocks in full."""
    every = F.sequence(F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1)
    others = F.when(F.col("own") == 0, every).otherwise(F.array("own"))
    return blocks.select(F.explode(others).alias("block"), "bucket", "node").select(F.xxhash64("bucket", "block").alias("unit"), "node")


def _units_apart(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """(unit, node): in buckets of over two blocks, nodes outside the bucket's largest group so far, with every block.

    Nodes of one group need no further comparison, so a bucket full of copies adds nothing.
    """
    known = blocks.where("blocks > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = known.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("all"))
    parts = F.ceil((F.col("all") - F.col("largest.n")) / BLOCK_NODES).cast("int")
    open_ = known.join(largest.where("all > largest.n").select("bucket", F.col("largest.root").alias("main"), parts.alias("parts")), "bucket")
    part = F.pmod(F.xxhash64("node", "bucket", F.lit("apart")), F.col("parts")).cast("int")
    apart = open_.where("root <> main").select("bucket", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node")
    others = open_.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("own").alias("block"), "node")
    return apart.union(others).distinct().select(F.xxhash64("bucket", "part", "block").alias("unit"), "node")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row.

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles
    of both; ``component_id`` is the smallest id reachable by links and ``kept``
    tells whether it is the row's own. A null text, or one without words, has no
    shingles and is linked with nothing. Repeated rows are linked with each
    other; a row without id is kept only if nothing with an id is like it.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    rows = rows.select("id", F.xxhash64("id", "text").alias("digest"), "text")
    signed = cut(_signatures(rows, band_count(percent)))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("least_id"), F.min_by("bands", "digest").alias("bands"), F.min("digest").alias("digest"))
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    blocks = cut(_blocks(members))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1).to_pylist())], pa.binary())],
                                             names=["node", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in grouped_batches(batches):
            found = spanning_links(unit["node"].to_numpy(), [np.frombuffer(s, dtype=np.uint64) for s in unit["shingles"].to_pylist()], percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])

    def links(units: DataFrame) -> DataFrame:
        wanted = cut(nodes.join(units.select("node").distinct(), "node", "left_semi").select("digest", "node"))
        # Most texts are like no other: they are dropped where they are read, not moved to the join.
        texts = with_likely_partner(rows.select("digest", "text"), "digest", wanted.select("digest")).join(wanted, "digest").dropDuplicates(["node"])
        sets = texts.select("node", "text").mapInArrow(shingle, "node long, shingles binary")
        compared = units.join(sets, "node").select("unit", "node", "shingles").repartition("unit").sortWithinPartitions("unit")
        return compared.mapInArrow(verify, "a long, b long")

    roots = connected_components(links(_first_units(blocks)))
    apart = cut(_units_apart(blocks, roots))
    if not apart.isEmpty():
        roots = connected_components(links(apart).union(roots.select("node", "root")))
    named = nodes.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_node = named.join(least, "root").select("node", "component_id")
    out = signed.select("id", "n_shingles", "node").join(by_node, "node", "left")
    component = F.coalesce("component_id", "id")
    kept = F.coalesce(F.col("id") == component, component.isNull())
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), kept.alias("kept"))
