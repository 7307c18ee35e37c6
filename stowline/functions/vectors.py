"""Vector expressions, and conversions between Arrow vector columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm; null if the vector is null or has a null, NaN or infinite element."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        # Spark orders NaN above infinity, so this one comparison rules out both.
        lambda acc: when(acc < float("inf"), sqrt(acc)),
    )


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``, returning null unless the divisor is positive.

    ``divisor`` should be a precomputed column, since it is evaluated once per element.
    """
    return when(divisor > 0, transform(vector, lambda x: x / divisor))


def cosine(left: Column | str, right: Column | str) -> Column:
    return try_divide(dot(left, right), norm(left) * norm(right))


def is_usable(vector: Column | str, dimensions: int) -> Column:
    """Check that the vector is nonzero and has exactly ``dimensions`` elements, all finite."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # array_contains returns null rather than false if the array contains a null.
    all_numeric = ~array_contains(vector, lit("NaN").cast("float"))
    return (
        (size(vector) == dimensions)
        & all_numeric
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length, non-null vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of ``matrix`` to a vector column, using ``missing`` as the null mask."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows with a zero or non-finite norm become all zeros."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    is_valid = np.isfinite(norms) & (norms > 0)
    return np.divide(matrix, norms, out=np.zeros(matrix.shape), where=is_valid)


def to_unit_vector_column(matrix: np.ndarray) -> pa.Array:
    """Convert rows to a column of unit vectors, with null where the norm is zero or non-finite."""
    unit_vectors = normalize_rows(matrix.astype(np.float64, copy=False))
    return from_matrix(unit_vectors, missing=~unit_vectors.any(axis=1))
