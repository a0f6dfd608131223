"""Nearest vectors by inner product, searched through a few stable projections.

All vectors are projected onto a few random normal directions. A projected
squared distance is the true one times a chi-square variable, so a candidate
whose projected distance is too large for the best results so far can be left
out with known confidence. A kd-tree over the projections keeps nearby
candidates together. A query first searches the cell it falls into, then the
other cells while the chi-square test still admits them, and verifies what the
test admits on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.common import bounded_sample, cut
from adloom.llm.vectors import dimensions, matrix, usable

NEIGHBOURS = 20
PROJECTIONS = 12
CONFIDENCE_DEVIATIONS = 2.33  # normal deviations: each true neighbour passes with 99 %
CELL_VECTORS = 8192
SAMPLE_ROWS = 20_000
# Larger cells are searched in parts: so many vectors, and so many of the queries that visit the cell, at a time.
PART_VECTORS, PART_QUERIES = 16_384, 32_768
QUERIES_AT_ONCE = 256


def chi_square_quantile(freedom: int, deviations: float) -> float:
    """Wilson-Hilferty value of the chi-square quantile at a normal deviation."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + deviations * math.sqrt(part)) ** 3


@dataclass
class CellTree:
    """kd-tree over projected vectors: ``axes`` and ``values`` of its splits by level, a box per cell."""

    axes: list[np.ndarray]
    values: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), dtype=np.int64)
        for axes, values in zip(self.axes, self.values, strict=True):
            cell = 2 * cell + (points[np.arange(len(points)), axes[cell]] > values[cell])
        return cell

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each cell's box."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            value = points[:, axis, None]
            out += np.maximum(0, np.maximum(self.low[:, axis] - value, value - self.high[:, axis])) ** 2
        return out


def grow_cells(sample: np.ndarray, total: int) -> CellTree:
    """Split at medians of the widest axis until cells hold about CELL_VECTORS of ``total`` vectors."""
    depth = max(0, math.ceil(math.log2(max(total, 1) / CELL_VECTORS)))
    depth = min(depth, int(math.log2(max(len(sample), 16) / 16)))
    groups, axes, values = [sample], [], []
    low, high = np.full((1, sample.shape[1]), -np.inf), np.full((1, sample.shape[1]), np.inf)
    for _ in range(depth):
        axis = np.array([int(np.argmax(np.ptp(g, axis=0))) if len(g) else 0 for g in groups])
        value = np.array([np.median(g[:, a]) if len(g) else 0.0 for g, a in zip(groups, axis, strict=True)])
        groups = [part for g, a, v in zip(groups, axis, value, strict=True) for part in (g[g[:, a] <= v], g[g[:, a] > v])]
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        cells = np.arange(len(axis))
        high[2 * cells, axis], low[2 * cells + 1, axis] = value, value
        axes.append(axis)
        values.append(value)
    return CellTree(axes, values, low, high)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    neighbours: int = NEIGHBOURS, part_vectors: int = PART_VECTORS, part_queries: int = PART_QUERIES) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries``, the ``neighbours`` rows of ``vectors`` with the largest inner product.

    Both tables have the same two columns; a candidate with the query's own id
    is left out. Ranks start at 1, ties go to the smaller id, and scores are
    inner products of the original vectors in double precision. Vectors that
    are null or zero or hold a null, NaN or infinite component take no part.
    Repeated rows are candidates of their own. Of equal vectors, only the
    ``neighbours`` + 1 smallest ids can be in any result, so only those are indexed.

    The largest inner product becomes the smallest distance by one more
    component, which brings every candidate to the same length; queries have 0 there.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())

    every = prepared(vectors).withColumn("hash", F.xxhash64("vector"))
    first = Window.partitionBy("hash", "vector").orderBy("id")
    candidates = cut(every.withColumn("n", F.row_number().over(first)).where(F.col("n") <= neighbours + 1).select("id", "vector"))
    asked = cut(prepared(queries))
    width = max(dimensions(candidates, "vector"), dimensions(asked, "vector"))
    squares = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda a, x: a + x * x)
    largest = float(candidates.agg(F.max(squares)).first()[0] or 0.0)
    directions = np.random.default_rng(5).standard_normal((width + 1, PROJECTIONS))
    admit = chi_square_quantile(PROJECTIONS, CONFIDENCE_DEVIATIONS)

    def project(rows: np.ndarray, pad: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, largest - (rows * rows).sum(axis=1))) if pad else np.zeros(len(rows))
        return rows @ directions[:-1] + rest[:, None] * directions[-1]

    sample = bounded_sample(candidates, F.col("id"), SAMPLE_ROWS).select("vector").toArrow()
    points = project(matrix(sample["vector"], width), True) if sample.num_rows else np.empty((0, PROJECTIONS))
    tree = vectors.sparkSession.sparkContext.broadcast(grow_cells(points, candidates.count()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.value.cells(project(matrix(batch.column(1), width), True))
            yield pa.RecordBatch.from_arrays([pa.array(cells), *batch.columns], names=["cell", "id", "vector"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = tree.value.distances(project(matrix(batch.column(1), width), False)).argmin(axis=1)
            bound = pa.array(np.full(batch.num_rows, np.inf))
            yield pa.RecordBatch.from_arrays([pa.array(nearest), *batch.columns, bound], names=["cell", "id", "vector", "bound"])

    def proceed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells besides the first that may hold results nearer than ``bound``."""
        for batch in batches:
            projected = project(matrix(batch.column(1), width), False)
            away = tree.value.distances(projected)
            bound = batch.column(2).to_numpy(zero_copy_only=False)
            row, cell = np.nonzero(away <= admit * bound[:, None])
            other = cell != away.argmin(axis=1)[row]
            row, cell = row[other], cell[other]
            yield pa.RecordBatch.from_arrays([pa.array(cell), *[c.take(pa.array(row)) for c in batch.columns]], names=["cell", "id", "vector", "bound"])

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        """The best candidates of one part of a cell for each query that visits it, none farther than the query's bound."""
        out: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]]
        if asked.num_rows and block.num_rows:
            points, ids = matrix(block["vector"], width), block["id"].to_numpy()
            projected = project(points, True)
            for at in range(0, asked.num_rows, QUERIES_AT_ONCE):
                part = asked.slice(at, QUERIES_AT_ONCE)
                rows = matrix(part["vector"], width)
                scores, own = rows @ points.T, part["id"].to_numpy()
                lengths = (rows * rows).sum(axis=1) + largest
                near = project(rows, False)
                away = (near * near).sum(axis=1)[:, None] + (projected * projected).sum(axis=1) - 2 * near @ projected.T
                bound = part["bound"].to_numpy()
                for k in range(part.num_rows):
                    known = scores[k]
                    admitted = (ids != own[k]) & (lengths[k] - 2 * known <= bound[k] * (1 + 1e-9) + 1e-9)
                    if np.isfinite(bound[k]):
                        admitted &= away[k] <= admit * bound[k]
                    found = np.flatnonzero(admitted)
                    if len(found) > neighbours:  # keep what rounding could still bring among the best
                        least = np.partition(known[found], len(found) - neighbours)[len(found) - neighbours]
                        found = found[known[found] >= least - 1e-9 * (1 + abs(least))]
                    exact = (points[found] * rows[k]).sum(axis=1)  # the same for equal vectors, wherever they stand
                    best = np.lexsort((ids[found], -exact))[:neighbours]
                    for column, values in zip(out, (np.full(len(best), own[k]), ids[found][best], exact[best], np.full(len(best), lengths[k])), strict=True):
                        column.append(values)
        return pa.table(dict(zip(("query_id", "id", "score", "length"), map(np.concatenate, out), strict=True)))

    vector_type = candidates.schema["vector"].dataType.simpleString()
    id_type = "long"
    candidates = candidates.withColumn("id", F.col("id").cast(id_type))
    asked = asked.withColumn("id", F.col("id").cast(id_type))
    placed = candidates.mapInArrow(place, f"cell long, id long, vector {vector_type}")
    visit = f"cell long, id long, vector {asked.schema['vector'].dataType.simpleString()}, bound double"
    result = "query_id long, id long, score double, length double"

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / most).alias(name))

    def dealt(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one of its side's parts and meets every part of the other side."""
        return (rows.join(sizes, "cell").withColumn(own, F.pmod(F.xxhash64("id", "vector"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def searched(visits: DataFrame) -> DataFrame:
        # One row per cell, and the sample allows no more than SAMPLE_ROWS / 16 cells.
        sizes = F.broadcast(cut(parts(visits, part_queries, "asking").join(parts(placed, part_vectors, "holding"), "cell")))
        unit = ["cell", "asking", "holding"]
        asking, holding = dealt(visits, sizes, "asking", "holding"), dealt(placed, sizes, "holding", "asking")
        return asking.groupBy(*unit).cogroup(holding.groupBy(*unit)).applyInArrow(search, result)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    home = cut(searched(asked.mapInArrow(start, visit)))
    last = home.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == neighbours)
    bounds = last.select(F.col("query_id").alias("id"), (F.col("length") - 2 * F.col("score")).alias("bound"))
    further = asked.join(bounds, "id", "left").select("id", "vector", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    ranked = home.union(searched(further.mapInArrow(proceed, visit))).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score")
