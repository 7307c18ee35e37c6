"""Exact set-similarity verification for candidate groups of any size.

Groups that fit in one task are compared directly. Members of larger groups are regrouped by prefix
filtering (Xiao et al., 2008), which has no false negatives and splits up groups that share only
boilerplate. Any group that is still oversized is a true near-duplicate cluster: its members are
compared with its most representative member, and only those that do not match are compared with
all the others, tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from stowline.llm.candidates import (
    compare_tiles,
    group_by_leader,
    build_sliced_tiles,
    find_component_roots,
    build_single_tiles,
)
from stowline.llm.hashing import mix64
from stowline.llm.ragged import counts_to_bounds, sequence_indices, concat_ranges
from stowline.operators.joins import lookup_join
from stowline.runtime import materialize

# Fixed weight added to each set's token count, so tiles of very small sets are also bounded.
SET_OVERHEAD = 64
_TOKEN_USAGE_SCHEMA = "bundle bigint, token bigint, holders bigint, smallest int"
_KEY_SCHEMA = "key bigint, node bigint, weight bigint, rank bigint"


def find_verified_links(
    members: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    threshold: float,
    limit: int,
) -> DataFrame:
    """Return edges (a, b) between candidates with Jaccard similarity of at least ``threshold``.

    The edges yield the same connected components as the full set of matching pairs.

    ``members`` comes from ``group_by_leader``, and ``limit`` is the weight of one slice.
    ``with_tokens`` adds each ``node``'s distinct ``tokens`` to a DataFrame. Token sets are large,
    so each step loads only the ones it compares to avoid shuffling them all.
    """
    tiles = build_single_tiles(members.filter(col("load") <= limit))
    large_group_nodes = (
        members.filter(col("load") > limit).select("node", "weight").distinct()
    )
    num_bundles = large_group_nodes.agg(ceil(F.sum("weight") / limit)).first()[0]
    if not num_bundles:
        return _find_links_in_tiles(with_tokens(tiles), threshold)

    sets = materialize(with_tokens(large_group_nodes.select("node")))
    members = group_by_leader(
        materialize(_build_prefix_keys(sets, num_bundles, threshold))
    )
    clusters = materialize(
        _against_leaders(members.filter(col("load") > limit), sets, threshold)
    )
    tiles = tiles.union(build_single_tiles(members.filter(col("load") <= limit)))
    tiles = tiles.union(build_sliced_tiles(clusters, limit).filter("partners > 0"))
    links = _find_links_in_tiles(with_tokens(tiles), threshold)
    return links.union(clusters.filter("settled").select("group", "node"))


def _build_prefix_keys(
    sets: DataFrame, num_bundles: int, threshold: float
) -> DataFrame:
    """Build prefix-filter keys: tokens that could be the rarest one shared with a similar set.

    Token counts are pre-aggregated per bundle, so a token present in every set produces only one
    row per bundle.
    """
    bundled = sets.withColumn(
        "bundle", pmod(xxhash64("node"), lit(num_bundles))
    ).groupBy("bundle")
    partial_counts = materialize(
        bundled.applyInArrow(_count_token_usage, _TOKEN_USAGE_SCHEMA)
    )
    aggregations = (
        F.sum("holders").alias("holders"),
        F.min("smallest").alias("smallest"),
    )
    shared_tokens = (
        partial_counts.groupBy("token").agg(*aggregations).filter("holders > 1")
    )
    usage = lookup_join(
        partial_counts.select("bundle", "token"), shared_tokens, "token"
    ).groupBy("bundle")
    return bundled.cogroup(usage).applyInArrow(
        partial(_select_prefix_tokens, threshold=threshold), _KEY_SCHEMA
    )


def _count_token_usage(bundle: pa.Table) -> pa.Table:
    """Return the count and minimum size of the sets in the bundle that contain each token."""
    sets = bundle["tokens"].combine_chunks()
    set_indices = sets.value_parent_indices()
    columns = {
        "bundle": bundle["bundle"].take(set_indices),
        "size": sets.value_lengths().take(set_indices),
    }
    by_token = pa.table({**columns, "token": sets.flatten()}).group_by(
        ["bundle", "token"], False
    )
    token_stats = by_token.aggregate([("size", "count"), ("size", "min")])
    return token_stats.rename_columns({"size_count": "holders", "size_min": "smallest"})


def _select_prefix_tokens(
    bundle: pa.Table, usage: pa.Table, threshold: float
) -> pa.Table:
    """Select the prefix tokens of each set in the bundle.

    ``max_overlap`` counts a token plus the set's more frequent tokens. It bounds the overlap with
    any set for which that token is the rarest one shared. The set with the most frequent tokens
    gets the lowest ``rank``.
    """
    usage = usage.sort_by([("holders", "descending"), ("token", "ascending")])
    tokens, frequencies, min_sizes = (
        usage[name].to_numpy() for name in ("token", "holders", "smallest")
    )
    nodes = bundle["node"].to_numpy()
    sets = bundle["tokens"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    token_indices = (
        pc.index_in(sets.flatten(), pa.array(tokens)).fill_null(-1).to_numpy()
    )
    set_indices, token_indices = np.divmod(
        np.sort((sequence_indices(sizes) << 32 | token_indices)[token_indices >= 0]),
        1 << 32,
    )

    log_mean_freq = np.log1p(
        np.bincount(set_indices, frequencies[token_indices], len(sizes)) / sizes
    )
    ranks = (mix64(nodes) >> np.uint64(16)).astype(np.int64) - (
        (1024 * log_mean_freq).astype(int) << 48
    )
    max_overlap = concat_ranges(1, np.bincount(set_indices))
    in_prefix = (
        max_overlap
        / (sizes[set_indices] + np.maximum(min_sizes[token_indices] - max_overlap, 0))
        >= threshold
    )
    set_indices = set_indices[in_prefix]
    keys = tokens[token_indices[in_prefix]]
    weights = sizes[set_indices] + SET_OVERHEAD
    return pa.table(
        {
            "key": keys,
            "node": nodes[set_indices],
            "weight": weights,
            "rank": ranks[set_indices],
        }
    )


def _against_leaders(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Mark members as ``settled`` if their similarity to the group leader meets ``threshold``."""
    pairs = lookup_join(
        lookup_join(members, sets, "node"), sets.toDF("group", "leading"), "group"
    )
    pairs = pairs.withColumn("shared", size(array_intersect("tokens", "leading")))
    similarity = expr("shared / (size(tokens) + size(leading) - shared)")
    return pairs.select(
        "group", "node", "weight", (similarity >= threshold).alias("settled")
    )


def _find_links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def find_links(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        is_candidate, roots = _connect_similar_sets(
            members["tokens"].combine_chunks(), threshold
        )
        a = nodes[is_candidate][roots]
        b = nodes[is_candidate]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return compare_tiles(tiles, None, find_links, "a bigint, b bigint")


def _connect_similar_sets(
    sets: pa.Array, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the sets with enough shared tokens to match, and their component roots."""
    sizes = sets.value_lengths().to_numpy()
    tokens = sets.flatten().dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(tokens)
    set_indices = sequence_indices(sizes)
    is_shared = frequencies[tokens] > 1
    shared_counts = np.bincount(set_indices[is_shared], minlength=len(sizes))
    is_candidate = shared_counts / sizes >= threshold
    tokens, sizes = (
        tokens[is_shared & is_candidate[set_indices]].astype(np.intp),
        sizes[is_candidate],
    )
    bounds = counts_to_bounds(shared_counts[is_candidate])

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        has_token = np.zeros(len(frequencies), np.int32)
        has_token[tokens[bounds[index] : bounds[index + 1]]] = 1
        start = other_indices[0]
        stop = other_indices[-1] + 1
        matches = has_token[tokens[bounds[start] : bounds[stop]]]
        overlap = np.add.reduceat(
            matches, bounds[start:stop] - bounds[start], dtype=np.int32
        )
        overlap = overlap[other_indices - start]
        return overlap / (sizes[index] + sizes[other_indices] - overlap) >= threshold

    return is_candidate, find_component_roots(len(sizes), is_similar)
