"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the middle of a random
projection, and vectors close to a split go to both sides. Vectors are compared
only within leaves, over as many trees as it takes to bring close pairs
together. A pair that shares several leaves is counted in the first of them, so
links are counted without ever listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import bounded_sample, connected_components, cut, grouped_batches
from adloom.llm.near_dups import star_links
from adloom.llm.vectors import dimensions, matrix, unit_rows, usable

LEAST_COSINE = 0.9
LEAF_VECTORS = 256
# Vectors this near to a split go to both sides, in units of a unit vector's spread. It is a distance, not a share
# of the vectors, so a dense group at the split stays together.
SPILL = 0.15
MISS_CHANCE = 1e-5  # chance that a pair just close enough shares no leaf
SAMPLE_ROWS = 20_000
PROBES, PROBE_GROUPS = 2048, 16
BLOCK_VECTORS = 512


@dataclass
class Forest:
    """``directions`` by tree and level; ``edges`` by tree and level: lower and upper end of the shared strip of each node."""

    directions: np.ndarray
    edges: list[list[np.ndarray]]

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each row falls into; leaves are numbered through all trees."""
        rows, leaves = [], []
        for tree, levels in enumerate(self.edges):
            row, node = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
            projected = units @ self.directions[tree].T
            for level, edges in enumerate(levels):
                value, strip = projected[row, level], edges[np.minimum(node, len(edges) - 1)]
                left, right = value <= strip[:, 1], value >= strip[:, 0]
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node * len(self.edges) + tree)
        return np.concatenate(rows), np.concatenate(leaves)


def close_pairs(sample: np.ndarray, least_cosine: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Up to PROBES vectors of ``sample``, those with the fewest close neighbours first, and a barely close partner of each.

    The partner is the least close of the sampled neighbours, or a made-up one at ``least_cosine`` where there is none.
    """
    first = sample[random.permutation(len(sample))[:PROBES]]
    aside = random.standard_normal(first.shape)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    second = least_cosine * first + math.sqrt(max(0.0, 1 - least_cosine ** 2)) * aside
    near = np.zeros(len(first), dtype=np.int64)
    for at in range(0, len(first), 256):
        cosines = first[at:at + 256] @ sample.T
        cosines[(cosines < least_cosine) | (cosines > 1 - 1e-9)] = 2  # too far, or the vector itself
        near[at:at + 256] = (cosines < 2).sum(axis=1)
        found = np.flatnonzero(near[at:at + 256])
        second[at + found] = sample[cosines[found].argmin(axis=1)]
    order = np.argsort(near, kind="stable")
    return first[order], second[order]


def share_leaf(first: np.ndarray, second: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Whether each pair shares a leaf of a tree, from both vectors' projections by level."""
    low, high = np.minimum(first, second), np.maximum(first, second)
    row, node = np.arange(len(first)), np.zeros(len(first), dtype=np.int64)
    for level, edges in enumerate(levels):
        strip = edges[np.minimum(node, len(edges) - 1)]
        left, right = high[row, level] <= strip[:, 1], low[row, level] >= strip[:, 0]
        row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
    return np.bincount(row, minlength=len(first)) > 0


def grow_forest(sample: np.ndarray, total: int, width: int, least_cosine: float = LEAST_COSINE, seed: int = 11) -> Forest:
    """Trees whose leaves hold about LEAF_VECTORS of ``total`` vectors; the splits are placed by ``sample``.

    The sample only balances the leaves: any split keeps results right. Where a
    node has too few sampled vectors, its split is that of the whole level.

    Splits part close pairs more often in dense groups. So trees are added until
    sampled close pairs, from the sparsest to the densest surroundings, all share
    a leaf and miss each other with a chance of at most MISS_CHANCE.
    """
    depth = max(0, math.ceil(math.log2(max(total, 1) / LEAF_VECTORS)))
    random = np.random.default_rng(seed)
    first, second = close_pairs(sample, least_cosine, random)
    met = np.zeros(len(first), dtype=np.int64)
    directions: list[np.ndarray] = []
    edges: list[list[np.ndarray]] = []
    missed = 1.0
    while not edges or missed > MISS_CHANCE or not met.all():
        directions.append(random.standard_normal((depth, width)))
        node, levels = np.zeros(len(sample), dtype=np.int64), []
        for level in range(depth):
            value = sample @ directions[-1][level]
            whole = (np.median(value) if len(value) else 0.0) + np.array([-SPILL, SPILL])
            fitted = 1 << level if len(sample) >= 32 << level else 1
            strips = np.tile(whole, (fitted, 1))
            if fitted > 1 or level == 0:
                order = np.argsort(node, kind="stable")
                ends = np.searchsorted(node[order], np.arange(fitted + 1))
                for k in range(fitted):
                    own = value[order[ends[k]:ends[k + 1]]]
                    if len(own) >= 8:
                        strips[k] = np.median(own) + np.array([-SPILL, SPILL])
            levels.append(strips)
            node = 2 * node + (value > strips[np.minimum(node, fitted - 1)].mean(axis=1))
        edges.append(levels)
        met += share_leaf(first @ directions[-1].T, second @ directions[-1].T, levels)
        shares = [group.mean() / len(edges) for group in np.array_split(met, PROBE_GROUPS) if len(group)]
        missed = (1 - min(shares, default=1.0)) ** len(edges)
    return Forest(np.stack(directions), edges)


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) per row.

    Rows are linked if their cosine, in double precision, is at least
    ``least_cosine``. Vectors that are null or zero or hold a null, NaN or
    infinite component are linked with nothing. ``component_id`` is the smallest
    id reachable by links; ``kept`` tells whether it is the row's own. Equal
    vectors are one node that counts as often as it occurs.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("node", F.when(usable(F.col("vector")), F.xxhash64("vector")))
    nodes = cut(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least_id"), F.first("vector").alias("vector")))
    width = dimensions(nodes, "vector")
    sample = bounded_sample(nodes, F.col("node"), SAMPLE_ROWS).select("vector").toArrow()
    points = unit_rows(matrix(sample["vector"], width)) if sample.num_rows else np.empty((0, width))
    shared = vectors.sparkSession.sparkContext.broadcast(grow_forest(points, nodes.count(), width, least_cosine))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = shared.value.leaves(unit_rows(matrix(batch.column(1), width)))
            order = np.lexsort((leaf, row))
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))], names=["node", "leaves"])

    placed = cut(nodes.select("node", "vector").mapInArrow(assign, "node long, leaves array<long>"))
    members = placed.select("node", F.explode("leaves").alias("leaf"))
    sizes = members.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = members.join(sizes, "leaf").withColumn("own", F.pmod(F.xxhash64("node", "leaf"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # One unit for every two blocks of a leaf; side tells them apart, 0 for both in a block's unit with itself.
    units = dealt.select(F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "leaf",
                         F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "node")
    whole = units.join(nodes.select("node", "copies", "vector").join(placed, "node"), "node")
    whole = whole.select("unit", "leaf", "side", "node", "copies", "vector", "leaves").repartition("unit").sortWithinPartitions("unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in grouped_batches(batches):
            if unit.num_rows < 2:
                continue
            points = unit_rows(matrix(unit["vector"], width))
            side, leaf = unit["side"].to_numpy(), unit["leaf"][0].as_py()
            linked = points @ points.T >= least_cosine
            np.fill_diagonal(linked, False)
            if side.any():
                linked &= side[:, None] != side
            if not linked.any():
                continue
            # Only rows with a link, and leaves that two of them share, can tell whether a pair met before.
            some = np.flatnonzero(linked.any(axis=1))
            linked = linked[np.ix_(some, some)]
            lists = unit["leaves"].combine_chunks().take(pa.array(some))
            owner = np.repeat(np.arange(len(some)), np.diff(lists.offsets.to_numpy()))
            leaves = lists.flatten().to_numpy()
            owner, leaves = owner[leaves < leaf], leaves[leaves < leaf]
            _, column, times = np.unique(leaves, return_inverse=True, return_counts=True)
            shared_column = np.cumsum(times > 1) - 1
            both = times[column] > 1
            earlier = np.zeros((len(some), int((times > 1).sum())), dtype=np.float32)
            earlier[owner[both], shared_column[column[both]]] = 1
            linked &= earlier @ earlier.T == 0
            nodes, copies = unit["node"].to_numpy()[some], unit["copies"].to_numpy()[some]
            counts = linked @ copies
            root = dict(star_links(nodes, linked))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array(counts[at]), pa.array([root.get(int(n), int(n)) for n in nodes[at]], pa.int64())],
                                             names=["node", "links", "root"])

    found = cut(whole.mapInArrow(compare, "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "root"))
    named = nodes.select("node", "copies", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_node = named.join(least, "root").join(links, "node", "left").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = rows.select("id", "node").join(by_node, "node", "left")
    component = F.coalesce("component_id", "id")
    kept = F.coalesce(F.col("id") == component, component.isNull())
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), kept.alias("kept"))
