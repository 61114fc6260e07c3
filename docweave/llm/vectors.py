"""Vector columns: which rows can be used, and their entries as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def entries(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles. All must have the same length."""
    if not len(column):
        return np.zeros((0, 0))
    lengths = np.diff(column.offsets.to_numpy())
    if lengths.min() != lengths.max():
        raise ValueError(f"vectors of {lengths.min()} and {lengths.max()} entries in one column")
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
