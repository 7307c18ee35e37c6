"""Near-duplicate embedding detection using multi-probe LSH on the E8 lattice.

Each hash table randomly projects the unit vectors onto a few eight-dimensional blocks and decodes
each block to its nearest lattice point. Each vector also probes its closest neighbouring cells.
Vectors that collide in a cell are compared by exact cosine similarity.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stowline.functions.vectors import dot
from stowline.llm.candidates import (
    compare_tiles,
    group_by_leader,
    build_sliced_tiles,
    find_component_roots,
    build_single_tiles,
)
from stowline.llm.lattice import find_probe_cells, shortest_vectors
from stowline.llm.ragged import to_list_array, find_run_starts
from stowline.operators.components import connected_components
from stowline.operators.joins import lookup_join
from stowline.runtime import materialize, materialize_steps, get_parallelism

# RMS difference per projected coordinate between two vectors at the threshold, in lattice units.
_SPREAD = 0.1
_DECODE_BATCH_SIZE = 512
_OUTPUT_COLUMNS = ("n_links", "component_id", "kept")


class LatticeConfig(NamedTuple):
    """Configuration for the lattice LSH search.

    With the defaults, each table has 75% recall for pairs at the threshold, so ten tables miss
    about one pair in a million. Increasing ``blocks`` reduces random collisions but requires more
    ``tables``. ``tile_vectors`` bounds the number of vectors compared in one task.
    """

    threshold: float = 0.98
    tables: int = 10
    blocks: int = 3
    neighbours: int = 3
    tile_vectors: int = 1024
    seed: int = 0


def group_similar_vectors(
    vectors: DataFrame, lattices: LatticeConfig = LatticeConfig()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` columns to (vec_id, embedding, label) rows.

    Two rows are linked if they have the same label and their double-precision cosine similarity is
    at least the threshold. ``n_links`` is the row's number of links, ``component_id`` is the
    minimum ``vec_id`` in its connected component, and ``kept`` is true if that is the row's own ID.

    A row has no links if its label is null, or if its vector is null, zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other and get the same result. Null IDs are ignored when taking the minimum. All rows
    are preserved with their other columns, and existing output columns are overwritten.
    """
    vectors = vectors.drop(*_OUTPUT_COLUMNS)
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = struct(*(xxhash64(lit(salt), "label", vector) for salt in (1, 2)))

    valid_rows = vectors.filter(is_valid).select(
        digest.alias("digest"), "vec_id", "label", "embedding"
    )
    summary = materialize_steps(
        vectors.sparkSession, lambda: _summarize_by_digest(valid_rows, lattices)
    )
    # Project the digest as a column so it is computed once per row, not in every sort comparison.
    keyed_rows = vectors.select(
        struct("*").alias("own"), when(is_valid, digest).alias("digest")
    )
    component_id = coalesce("smallest", "own.vec_id")
    return keyed_rows.join(summary, "digest", "left").select(
        "own.*",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("own.vec_id")).alias("kept"),
    )


def _summarize_by_digest(vectors: DataFrame, lattices: LatticeConfig) -> DataFrame:
    """Return one summary row for each ``digest`` of a (label, vector) pair.

    ``links`` is the link count per input row and ``smallest`` is the minimum ID in its component.
    """
    nodes = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        first("label").alias("label"),
        first("embedding").alias("embedding"),
    )
    nodes = nodes.repartition(get_parallelism(vectors.sparkSession), xxhash64("digest"))
    cells = arrow_udf(
        lambda batch: _hash_probed_cells(batch, lattices), "array<bigint>"
    )("embedding")
    nodes = nodes.withColumns({"node": monotonically_increasing_id(), "cells": cells})
    nodes = materialize(nodes)

    links = materialize(_find_links(nodes, lattices))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("others"))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    linked_nodes = nodes.join(components, "node")
    min_ids = linked_nodes.groupBy("component").agg(F.min("first_id").alias("least"))
    return (
        nodes.join(link_counts, "node", "left")
        .join(lookup_join(components, min_ids, "component"), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(others, 0) AS links",
            "coalesce(least, first_id) AS smallest",
        )
    )


def _find_links(nodes: DataFrame, lattices: LatticeConfig) -> DataFrame:
    """Return (node, links, root) rows: a partial link count and a node in the same component."""
    tile_size = lattices.tile_vectors
    keyed_nodes = nodes.select("node", "label", explode("cells").alias("cell"))
    keyed_nodes = keyed_nodes.selectExpr(
        "xxhash64(label, cell) AS key", "node", "1 AS weight", "node AS rank"
    )
    members = group_by_leader(keyed_nodes)
    memberships = members.select("node", "group")
    tiles = build_single_tiles(members.filter(col("load") <= tile_size))
    oversized = members.filter(col("load") > tile_size)
    if oversized.isEmpty():
        return _compare_candidates(tiles, memberships, nodes, lattices.threshold)

    cores = materialize(_find_core_members(oversized, nodes, lattices.threshold))
    oversized = lookup_join(oversized, cores, "node", "left")
    dominant_cores = oversized.groupBy("group").agg(
        mode("core", deterministic=True).alias("usual")
    )
    in_dominant_core = expr("coalesce(core = usual, false)")
    oversized = materialize(
        lookup_join(oversized, dominant_cores, "group").withColumn(
            "settled", in_dominant_core
        )
    )
    tiles = tiles.union(build_sliced_tiles(oversized, tile_size))
    memberships = memberships.union(cores.selectExpr("node", "-1 - core"))
    core_totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    core_links = lookup_join(cores, core_totals, "core").selectExpr(
        "node", "total - copies", "root"
    )
    return _compare_candidates(tiles, memberships, nodes, lattices.threshold).union(
        core_links
    )


def _find_core_members(
    oversized: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, copies, core) for vectors within half the threshold angle of a group centroid.

    By the triangle inequality, all vectors in a core are linked, so their links can be counted
    without pairwise comparison. A vector in several cores is assigned to that of the largest group.
    """
    members = lookup_join(
        oversized, nodes.select("node", "copies", "embedding"), "node"
    )
    members = members.withColumn("vector", col("embedding").cast("array<double>"))
    coords = members.select("group", posexplode("vector")).groupBy("group", "pos")
    coords = coords.agg(avg("col").alias("mean")).groupBy("group")
    centroids = coords.agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("mean")
    )
    norm_product = sqrt(dot("vector", "vector") * dot("mean", "mean"))
    cosine = try_divide(dot("vector", "mean"), norm_product)
    is_near_centroid = cosine.between(math.sqrt((1 + threshold) / 2) + 1e-9, 1 + 1e-9)
    core_members = lookup_join(members, materialize(centroids), "group").filter(
        is_near_centroid
    )
    largest_group = F.max(struct("load", "group"))["group"]
    return core_members.groupBy("node", "copies").agg(largest_group.alias("core"))


def _compare_candidates(
    tiles: DataFrame, memberships: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Compare the vectors in each tile by cosine similarity, returning (node, links, root) rows.

    A pair that shares several groups is counted only in the one with the lowest ID. Cores sort
    before all other groups.
    """

    def find_tile_links(members: pa.Table) -> pa.Table:
        group, low, high = (
            members[name][0].as_py() for name in ("group", "low", "high")
        )
        unit_vectors = _normalize_vectors(members["embedding"].combine_chunks())
        slices = members["slice"].to_numpy()
        adjacency = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
        cosines = unit_vectors[slices == low] @ unit_vectors[slices == high].T
        adjacency[np.ix_(slices == low, slices == high)] = cosines >= threshold
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        ids = members["node"].to_numpy()
        roots = ids[
            find_component_roots(len(ids), lambda item, others: adjacency[item, others])
        ]
        for counted_rows in _rows_by_earlier_group(
            members["groups"].combine_chunks(), group
        ):
            adjacency[np.ix_(counted_rows, counted_rows)] = False
        link_counts = adjacency @ members["copies"].to_numpy()
        result = pa.table({"node": ids, "links": link_counts, "root": roots})
        return result.filter((link_counts > 0) | (roots != ids))

    node_groups = memberships.groupBy("node").agg(collect_list("group").alias("groups"))
    items = nodes.select("node", "copies", "embedding").join(node_groups, "node")
    return compare_tiles(
        tiles, items, find_tile_links, "node bigint, links bigint, root bigint"
    )


def _rows_by_earlier_group(groups: pa.Array, current_group: int) -> list[np.ndarray]:
    """Return the row indices of each multi-row group with an ID below ``current_group``."""
    group_ids = groups.flatten().to_numpy()
    rows = groups.value_parent_indices().to_numpy()
    order = np.argsort(group_ids)[: np.count_nonzero(group_ids < current_group)]
    return [
        members
        for members in np.split(rows[order], find_run_starts(group_ids[order]))
        if len(members) > 1
    ]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_probed_cells(vectors: pa.Array, lattices: LatticeConfig) -> pa.Array:
    """Hash the cells probed by each vector, using separate projections per vector dimension."""
    projected_dim = 8 * lattices.blocks
    num_probes = lattices.neighbours + 1
    scale = _SPREAD / math.sqrt(max(2 - 2 * lattices.threshold, 1e-12))
    keys = np.empty((len(vectors), lattices.tables, num_probes), np.int64)
    dims = vectors.value_lengths().to_numpy()
    offsets = shortest_vectors()
    for dim in np.unique(dims).tolist():
        rng = np.random.default_rng([lattices.seed, dim])
        projection = rng.normal(0, scale, (dim, lattices.tables * projected_dim))
        shift = rng.uniform(0, 2, lattices.tables * projected_dim)
        multipliers = rng.integers(2**63, size=projected_dim)
        salts = rng.integers(2**63, size=(lattices.tables, 1))
        matching_rows = np.flatnonzero(dims == dim)
        for rows in np.array_split(
            matching_rows, -(-len(matching_rows) // _DECODE_BATCH_SIZE)
        ):
            points = (
                _normalize_vectors(vectors.take(rows)) @ projection + shift
            ).reshape(-1, projected_dim)
            int_coords = (
                2 * find_probe_cells(points, offsets, lattices.neighbours)
            ).astype(np.int64)
            keys[rows] = (int_coords @ multipliers).reshape(
                len(rows), -1, num_probes
            ) + salts
    return to_list_array(
        keys.ravel(), np.arange(len(vectors) + 1) * lattices.tables * num_probes
    )
