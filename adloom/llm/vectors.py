"""Helpers for tables of vectors: which rows are usable, and batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, at least one of them not zero."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def dimensions(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector; shorter ones count as padded with zeros."""
    return int(vectors.agg(F.max(F.size(column))).first()[0] or 1)


def matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix of doubles with ``width`` columns."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) == len(lists) * width:
        return flat.reshape(-1, width)
    out = np.zeros((len(lists), width))
    for row, values in enumerate(lists.to_pylist()):
        out[row, : len(values)] = values
    return out


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
