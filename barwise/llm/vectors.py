"""Reading embedding columns into NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not NULL and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def width(vectors: DataFrame, column: str) -> int:
    """The length of the longest vector."""
    return max(vectors.agg(F.max(F.size(column))).first()[0] or 0, 0)


def matrix(column: pa.Array, columns: int) -> np.ndarray:
    """Usable vectors as rows in double precision; shorter ones are padded with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(flat) == len(column) * columns and (sizes == columns).all():
        return flat.reshape(len(column), columns)
    out = np.zeros((len(column), columns))
    out[np.arange(columns) < sizes[:, None]] = flat
    return out
