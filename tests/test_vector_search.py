"""Test exact and approximate vector search against a brute-force NumPy reference."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from stowline.operators.cell_index import (
    MEMBERS,
    build_cell_index,
    assign_to_stored_cells,
)
from stowline.operators.cells import assign_cells, train_centres
from stowline.runtime import materialize
from stowline.sources.store import create_scratch_store
from tests.tables import to_multiset


def table(spark, matrix):
    rows = [(7 * index - 20, row.tolist()) for index, row in enumerate(matrix)]
    return materialize(spark.createDataFrame(rows, "id bigint, vector array<double>"))


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_search(queries, corpus, top_k):
    hits = []
    for query_idx, scores in enumerate(
        (normalize_rows(queries) @ normalize_rows(corpus).T).round(9)
    ):
        ranked_indices = np.argsort(-scores, kind="stable")
        candidates = (
            ranked_indices[ranked_indices != query_idx]
            if top_k.exclude_self
            else ranked_indices
        )
        for rank, corpus_idx in enumerate(
            candidates[scores[candidates] > top_k.threshold][: top_k.k], 1
        ):
            hits.append(
                (7 * query_idx - 20, rank, 7 * corpus_idx - 20, scores[corpus_idx])
            )
    return hits


@pytest.fixture(scope="module")
def with_copies():
    """Return vectors where a third share a direction and some cosine similarities are exactly 0.5."""
    rng = np.random.default_rng(0)
    half_similarity_vectors = [[1, 0, 0, 0], [1, 1, 1, 1], [0, 2, 0, 0]]
    parallel_vectors = np.outer(rng.uniform(0.1, 9, 50), [3, -1, 2, 5])
    return rng.permutation(
        np.vstack(
            [rng.standard_normal((100, 4)), half_similarity_vectors, parallel_vectors]
        )
    )


@pytest.fixture(scope="module")
def topical():
    """Return query and corpus vectors drawn from topic clusters with highly skewed sizes."""
    rng = np.random.default_rng(1)
    topic_centroids = rng.standard_normal((30, 32))
    vectors = topic_centroids[rng.zipf(1.4, 2500) % 30] + 0.6 * rng.standard_normal(
        (2500, 32)
    )
    return vectors[:900], vectors[900:]


@pytest.fixture(scope="module")
def cell_index(spark, topical):
    index = create_scratch_store(spark, "cells")
    build_cell_index(index, table(spark, topical[1]), shard_size=60)
    return index


def test_assigns_nearest_centroid_and_scores_no_worse_than_initial_clusters(
    spark, topical
):
    corpus = normalize_rows(topical[1])
    vectors_df = table(spark, topical[1])
    centroids = train_centres(vectors_df)
    scores = [
        row.score for row in assign_cells(vectors_df, centroids).orderBy("id").collect()
    ]

    assert centroids.shape == (40, 32)
    np.testing.assert_allclose(np.linalg.norm(centroids, axis=1), 1)
    np.testing.assert_allclose(scores, (corpus @ centroids.T).max(axis=1))
    initial_labels = (corpus @ corpus[:40].T).argmax(axis=1)
    assert sum(scores) >= sum(
        np.linalg.norm(corpus[initial_labels == label].sum(axis=0))
        for label in range(40)
    )


def test_assignment_to_stored_cells_matches_index(spark, topical, cell_index):
    assigned_df = assign_to_stored_cells(cell_index, table(spark, topical[1])).select(
        "id", "cell_id"
    )
    assert to_multiset(assigned_df) == to_multiset(
        cell_index.read(MEMBERS).select("id", "cell_id")
    )


def test_rejects_centroids_too_large_to_broadcast(spark, topical):
    with pytest.raises(ValueError, match="40 centres of 32 numbers"):
        train_centres(table(spark, topical[1]), max_bytes=10_000)
