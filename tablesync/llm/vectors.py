"""Validation and conversion helpers shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def longest(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the maximum vector dimension, or 0 if there are no vectors."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded to the longest and to at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, longest(vectors))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
