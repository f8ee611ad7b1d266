"""Columns of vectors as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True if the array holds components and each is a finite number; false for a null array."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls; shorter vectors end in zeros."""
    values, ends = np.asarray(vectors.flatten(), dtype=np.float64), np.cumsum(np.asarray(vectors.value_lengths(), dtype=np.int64))
    size = np.diff(ends, prepend=0)
    out = np.zeros((len(size), size.max(initial=0)))
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out
