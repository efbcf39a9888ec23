"""Validation, matrix conversion and normalization of embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit


def is_valid_embedding() -> Column:
    """Return whether a row has a non-null ``vec_id`` and a nonzero ``embedding`` with only finite values."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return coalesce(is_valid, lit(False))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one vector per row."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when computing the norm."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
