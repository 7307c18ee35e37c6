"""Cluster vectors into cells: train the centres and assign each vector to the nearest one.

Inputs have the columns ``id`` and ``vector``, as for the exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from stowline.functions.vectors import to_matrix, normalize_rows
from stowline.operators.tiles import Block, strips
from stowline.operators.vector_sums import sum_over_batches


def train_centres(
    vectors: DataFrame,
    num_cells: int | None = None,
    iterations: int = 3,
    max_bytes: int = 512 << 20,
) -> np.ndarray:
    """Train unit-length centres with spherical k-means, by default sqrt(n) of them for n vectors.

    Centres are initialized from the vectors with the lowest ids. Each iteration scans the vectors
    once, shuffles only partial sums, and never lowers the mean cosine similarity between a vector
    and its centre. The centres are broadcast, so the job fails if they would exceed ``max_bytes``.
    """
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    num_cells = num_cells or math.ceil(math.sqrt(count))
    if 8 * num_cells * (dim or 0) > max_bytes:
        raise ValueError(
            f"{num_cells} centres of {dim} numbers don't fit into {max_bytes} bytes"
        )
    seeds = vectors.orderBy("id").limit(num_cells).toArrow()
    if not len(seeds):
        return np.zeros((0, 0))
    centres = Block.of(seeds).units
    for _ in range(iterations):
        centres = _update_centres(vectors, centres)
    return centres


def assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each vector to its nearest cell, returning (id, vector, cell_id, score)."""
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, scores in iter_centre_scores(batches, centres_bc.value):
            assigned = rows.append_column(
                "cell_id", pa.array(scores.argmax(axis=1), pa.int32())
            )
            yield assigned.append_column("score", pa.array(scores.max(axis=1)))

    schema = f"{vector_schema(vectors)}, cell_id int, score double"
    return vectors.select("id", "vector").mapInArrow(assign_batches, schema)


def _update_centres(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def accumulate_vectors(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, unit_vectors, scores in iter_centre_scores([batch], centres_bc.value):
            np.add.at(sums, scores.argmax(axis=1), unit_vectors)

    cell_sums = sum_over_batches(
        vectors.select("vector"), centres.shape, accumulate_vectors
    )
    # Keep the previous centre if a cell is empty or its vectors sum to zero.
    return np.where(
        cell_sums.any(axis=1, keepdims=True), normalize_rows(cell_sums), centres
    )


def vector_schema(vectors: DataFrame) -> str:
    return f"id bigint, vector {vectors.schema['vector'].dataType.simpleString()}"


def iter_centre_scores(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, unit vectors, cosine similarities to every centre) in small slices."""
    for batch in batches if len(centres) else ():
        for row_slice in strips(len(batch), len(centres)):
            unit_vectors = normalize_rows(to_matrix(batch[row_slice]["vector"]))
            yield batch[row_slice], unit_vectors, unit_vectors @ centres.T
