"""Inverted file (IVF) index for approximate nearest-neighbour search over a subset of cells.

Inputs have the columns ``id`` and ``vector``, as for the exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get

from stowline.functions.literals import bigint_array
from stowline.functions.vectors import from_matrix, to_matrix, normalize_rows
from stowline.operators.cells import (
    assign_cells,
    iter_centre_scores,
    train_centres,
    vector_schema,
)
from stowline.operators.neighbors import TopK
from stowline.operators.tiles import TILE_SIDE, Block, score_tiles
from stowline.operators.vector_sums import sum_over_batches
from stowline.runtime import materialize
from stowline.sources.store import Store

CELLS = "cells"
MEMBERS = "cell_members"
SCATTER = "cell_scatter"

_BISECTION_STEPS = 10


class _CellStats(NamedTuple):
    """Each cell's centre, member count, mean cosine similarity to the centre, and shard.

    ``scatter`` is the covariance of all members' residuals from their centres, scaled to trace 1.
    """

    centres: np.ndarray
    sizes: np.ndarray
    tightness: np.ndarray
    shards: np.ndarray
    scatter: np.ndarray


def build_cell_index(
    index: Store, vectors: DataFrame, shard_size: int = TILE_SIDE[1]
) -> None:
    """Train the cell centres and store each vector with its assigned cell.

    Small cells are packed into shards of about ``shard_size`` vectors, one partition each.
    """
    centres = train_centres(vectors)
    with index.transaction():
        assigned = materialize(assign_cells(vectors, centres))
        cell_stats = assigned.groupBy("cell_id").agg(count("*"), avg("score")).toArrow()
        cell_ids, counts, mean_scores = (
            column.to_numpy() for column in cell_stats.columns
        )
        sizes = np.zeros(len(centres), np.int64)
        tightness = np.ones(len(centres))
        sizes[cell_ids], tightness[cell_ids] = counts, mean_scores
        shards = np.unique(np.cumsum(sizes) // shard_size, return_inverse=True)[1]
        cells = {
            "cell_id": np.arange(len(centres), dtype=np.int32),
            "centre": from_matrix(centres),
        }
        cells.update(size=sizes, tightness=tightness, shard=shards)
        index.replace(CELLS, index.spark.createDataFrame(pa.table(cells)))
        scatter = _compute_scatter_matrix(assigned, centres)
        rows = pa.table(
            {"axis": np.arange(len(scatter)), "covariances": from_matrix(scatter)}
        )
        index.replace(SCATTER, index.spark.createDataFrame(rows))

        assigned = assigned.withColumn(
            "shard", get(bigint_array(shards), "cell_id").cast("int")
        )
        index.create(MEMBERS, assigned.schema, partition_by=["shard"])
        index.replace(MEMBERS, assigned.hint("rebalance", "shard"))


def assign_to_stored_cells(index: Store, vectors: DataFrame) -> DataFrame:
    """Assign new vectors to the nearest stored centre, returning (id, vector, cell_id, score)."""
    return assign_cells(vectors, _read_cells(index).centres)


def find_approximate_neighbours(
    queries: DataFrame,
    index: Store,
    top_k: TopK,
    coverage: float = 0.98,
    tile_side: tuple[int, int] = TILE_SIDE,
) -> DataFrame:
    """Find approximate nearest neighbours by probing a subset of the cells for each query.

    Scores are exact, but some neighbours may be missed. See ``plan_probes`` for ``coverage``.
    """
    probes = materialize(plan_probes(queries, index, top_k, coverage))
    query_counts = dict(probes.groupBy("shard").count().collect())
    member_counts = dict(index.read(CELLS).groupBy("shard").sum("size").collect())
    shard_sizes = [
        (query_counts.get(shard, 0), member_counts[shard])
        for shard in range(len(member_counts))
    ]
    candidates = (
        index.read(MEMBERS).filter(F.col("shard").isin(*query_counts)).drop("score")
    )

    def probe_cells(
        query_block: Block, candidate_block: Block
    ) -> Iterator[pa.RecordBatch]:
        plans = query_block.details["visits"].combine_chunks()
        candidate_cells = candidate_block.details["cell_id"].to_numpy()
        probed_cells = plans.flatten().to_numpy()
        query_idx = plans.value_parent_indices().to_numpy()
        cells = np.intersect1d(probed_cells, candidate_cells)
        cell_groups = (
            (query_idx[probed_cells == cell], candidate_cells == cell) for cell in cells
        )
        yield top_k.among(query_block, candidate_block, cell_groups)

    return top_k.ranked(
        score_tiles(probes, candidates, shard_sizes, probe_cells, tile_side)
    )


def plan_probes(
    queries: DataFrame, index: Store, top_k: TopK, coverage: float
) -> DataFrame:
    """Return one row per query and required ``shard``, with the cells to probe in ``visits``.

    The probe count adapts to each query: cells are selected in descending order of expected hits
    until they account for a ``coverage`` fraction of the total. A query near one compact cell probes
    only that cell, while a query inside a large cluster probes all of that cluster's cells.
    """
    cells_bc = index.spark.sparkContext.broadcast(tuple(_read_cells(index)))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _CellStats(*cells_bc.value)
        for rows, unit_vectors, scores in iter_centre_scores(batches, cells.centres):
            expected = _estimate_hits(unit_vectors, scores, cells, top_k)
            sorted_hits = np.sort(expected, axis=1)
            missed_hits = np.cumsum(sorted_hits, axis=1)
            cutoff = (missed_hits > (1 - coverage) * missed_hits[:, -1:]).argmax(
                axis=1, keepdims=True
            )
            query, cell = np.nonzero(
                expected >= np.take_along_axis(sorted_hits, cutoff, axis=1)
            )
            shard = cells.shards[cell].astype(np.int32)
            starts = np.flatnonzero(
                np.diff(query, prepend=-1) | np.diff(shard, prepend=-1)
            )
            probes = pa.ListArray.from_arrays(
                np.append(starts, len(cell)), cell.astype(np.int32)
            )
            routed = rows.take(query[starts]).append_column(
                "shard", pa.array(shard[starts])
            )
            yield routed.append_column("visits", probes)

    schema = f"{vector_schema(queries)}, shard int, visits array<int>"
    return queries.select("id", "vector").mapInArrow(route_queries, schema)


def _estimate_hits(
    unit_vectors: np.ndarray, scores: np.ndarray, cells: _CellStats, top_k: TopK
) -> np.ndarray:
    """Estimate, per query and cell, how many members exceed the query's k-th best score.

    Each member is modelled as its centre plus noise shaped by the scatter matrix, so its score is
    approximately normal. The k-th best score is found by bisection, as the threshold that k members
    are expected to exceed.
    """
    mean = scores * cells.tightness
    projected_variance = ((unit_vectors @ cells.scatter) * unit_vectors).sum(
        axis=1, keepdims=True
    )
    residual_variance = 1 - np.square(np.minimum(cells.tightness, 0.99))
    std = np.sqrt(np.maximum(projected_variance * residual_variance, 1e-8))

    def estimate_count_above(threshold: np.ndarray) -> np.ndarray:
        z = np.clip((threshold - mean) / std, -15, 15)
        # Page's approximation of the normal tail.
        return cells.sizes / (1 + np.exp(z * (1.5976 + 0.070566 * z * z)))

    low = np.full((len(scores), 1), max(top_k.threshold, -1.0))
    high = np.ones((len(scores), 1))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        exceeds_k = estimate_count_above(middle).sum(axis=1, keepdims=True) > top_k.k
        low = np.where(exceeds_k, middle, low)
        high = np.where(exceeds_k, high, middle)
    return estimate_count_above(low)


def _compute_scatter_matrix(assigned: DataFrame, centres: np.ndarray) -> np.ndarray:
    centres_bc = assigned.sparkSession.sparkContext.broadcast(centres)

    def accumulate_scatter(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        projections = (
            centres_bc.value[batch["cell_id"].to_numpy()]
            * batch["score"].to_numpy()[:, None]
        )
        residuals = normalize_rows(to_matrix(batch["vector"])) - projections
        sums += residuals.T @ residuals

    total = (
        sum_over_batches(assigned, (centres.shape[1],) * 2, accumulate_scatter)
        if len(centres)
        else centres
    )
    return total / max(np.trace(total), 1e-9)


def _read_cells(index: Store) -> _CellStats:
    """Collect the cell statistics to the driver. The centres were size-checked during training."""
    rows = index.read(CELLS).toArrow().sort_by("cell_id")
    matrix_cols = (
        rows["centre"],
        index.read(SCATTER).toArrow().sort_by("axis")["covariances"],
    )
    centres, scatter = (
        to_matrix(col) if len(rows) else np.zeros((0, 0)) for col in matrix_cols
    )
    per_cell = (rows[name].to_numpy() for name in ("size", "tightness", "shard"))
    return _CellStats(centres, *per_cell, scatter)
