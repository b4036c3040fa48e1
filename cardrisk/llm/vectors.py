"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & fine, F.lit(False))


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.map(len)
    width = max(int(sizes.max()) if len(sizes) else 0, width or 0)
    if (sizes == width).all() and len(sizes):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    return rows
