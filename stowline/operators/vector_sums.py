"""Distributed summation of a fixed-size matrix, such as a model's parameters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stowline.functions.vectors import from_matrix, to_matrix


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, int],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate each Arrow batch of ``df`` into a zero matrix of ``shape`` using ``add_batch``.

    Each task computes a partial sum of its batches. The non-zero rows of the partial sums are then
    combined in a shuffle, so the driver collects only one matrix regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            add_batch(sums, batch)
        row_indices = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"slot": row_indices, "vector": from_matrix(sums[row_indices])}
        )

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, vector array<double>")
    sums_sql = ", ".join(f"sum(vector[{index}])" for index in range(shape[1]))
    totals = (
        partial_sums.groupBy("slot").agg(expr(f"array({sums_sql}) AS vector")).toArrow()
    )
    matrix = np.zeros(shape)
    if len(totals):
        matrix[totals["slot"].to_numpy()] = to_matrix(totals["vector"])
    return matrix
