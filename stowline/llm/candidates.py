"""Turn LSH buckets into bounded comparison tasks without enumerating candidate pairs.

Similar items share many buckets, so each bucket is assigned a leader and buckets with the same
leader are merged into a *group*. An item is then shuffled once per leader instead of once per
bucket. A group that is too large for one task is split into slices, and each pair of slices forms
a *tile*.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    min_by,
    pmod,
    when,
    xxhash64,
)

from stowline.operators.joins import lookup_join
from stowline.runtime import materialize, get_parallelism


def group_by_leader(keyed_nodes: DataFrame) -> DataFrame:
    """Group (key, node, weight, rank) rows by leader, returning (group, node, weight, load).

    The leader of a key is its lowest-``rank`` node, which serves as the group ID. ``load`` is the
    total weight of the group. Keys with only one node are dropped.
    """
    leader = min_by("node", "rank").alias("group")
    leaders = (
        keyed_nodes.groupBy("key").agg(leader, count("*").alias("n")).filter("n > 1")
    )
    members = lookup_join(keyed_nodes, leaders, "key").select("group", "node", "weight")
    members = materialize(members.distinct())
    group_loads = materialize(
        members.groupBy("group").agg(F.sum("weight").alias("load"))
    )
    return lookup_join(members, group_loads, "group")


def build_single_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per group that fits in a task, as (group, node, slice, partners) rows."""
    return members.selectExpr("group", "node", "0L AS slice", "1L AS partners")


def build_sliced_tiles(members: DataFrame, target_weight: int) -> DataFrame:
    """Split groups of (group, node, weight, settled) rows into slices of about ``target_weight``.

    ``settled`` members are already known to be connected, so their slices are only compared with
    unsettled slices. This keeps the cost linear for a tightly clustered group of any size.
    """

    def count_slices(condition: Column) -> Column:
        total_weight = F.sum(when(condition, col("weight")).otherwise(0))
        return least(ceil(total_weight / target_weight), count_if(condition))

    settled = col("settled")
    slice_counts = members.groupBy("group").agg(
        count_slices(~settled).alias("open"), count_slices(settled).alias("closed")
    )
    salt = pmod(xxhash64("node"), when(settled, col("closed")).otherwise(col("open")))
    return lookup_join(members, slice_counts, "group").select(
        "group",
        "node",
        when(settled, salt + col("open")).otherwise(salt).alias("slice"),
        expr("IF(settled, open, open + closed) AS partners"),
    )


def compare_tiles(
    tiles: DataFrame,
    items: DataFrame | None,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the ``items`` of each tile, sorted by ``node``.

    The rows passed to ``compare`` also include ``group``, ``slice``, and the tile's two slice IDs
    as ``low`` and ``high``. Pass None for ``items`` if ``tiles`` already has the data to compare.
    """
    rows = tiles.filter("partners > 0")
    if items is not None:
        rows = lookup_join(rows, items, "node")
    rows = rows.withColumn("partner", explode(expr("sequence(0L, partners - 1)")))
    rows = rows.withColumns(
        {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    )
    tile_keys = ["group", "low", "high"]
    rows = rows.drop("partner", "partners").repartition(
        get_parallelism(rows.sparkSession), *tile_keys
    )
    return rows.groupBy(*tile_keys).applyInArrow(
        lambda members: compare(members.sort_by("node")), schema
    )


def find_component_roots(
    num_items: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each item's connected component, which may be the item itself.

    ``is_linked(item, others)`` is only called with unvisited items as ``others``.
    """
    roots = np.arange(num_items)
    unvisited = np.arange(num_items)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_adjacent = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_adjacent]] = root
            frontier += unvisited[is_adjacent].tolist()
            unvisited = unvisited[~is_adjacent]
    return roots
