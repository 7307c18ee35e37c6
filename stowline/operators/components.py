"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stowline.operators.joins import lookup_join
from stowline.runtime import materialize, materialize_steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node of the bigint ``edges`` (a, b), ignoring self-loops.

    A component is labelled with an arbitrary one of its nodes. Each pass merges every node into its
    minimum neighbour, until no edges remain. Even passes compare node ids, which collapses a star
    centred on its minimum node in one step. Odd passes compare hashes, which shrinks any graph by a
    constant fraction, so long chains converge in a logarithmic number of passes.
    """
    return materialize_steps(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, pass_no=len(mappings)))
        mappings.append(mapping)
        edges = lookup_join(edges, mapping.toDF("a", "new_a"), "a")
        edges = lookup_join(edges, mapping.toDF("b", "new_b"), "b")
        edges = _deduplicate_edges(edges.selectExpr("new_a AS a", "new_b AS b"))

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("target", "component"), "target", "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to a ``target``: the lowest-ranked among itself and its neighbours."""

    def rank_endpoint(endpoint: str) -> Column:
        rank = xxhash64(lit(pass_no), endpoint) if pass_no % 2 else col(endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("id"))

    min_endpoint = least(rank_endpoint("a"), rank_endpoint("b")).alias("offer")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.rank").alias("target")
    )
