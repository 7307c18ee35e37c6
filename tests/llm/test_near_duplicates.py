"""Tests for near-duplicate detection in texts and embeddings."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.llm import embedding_duplicates, similar_sets
from stowline.llm.candidates import compare_tiles
from stowline.llm.darts import compute_dart_signatures
from stowline.llm.embedding_duplicates import LatticeConfig, group_similar_vectors
from stowline.llm.lattice import nearest_points, find_probe_cells, shortest_vectors
from stowline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    prose,
    generate_repetitive_corpus,
)
from tests.tables import to_multiset

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows sent for comparison in each ``compare_tiles`` call."""
    row_counts = []

    def compare_tiles_spy(tiles, *args):
        row_counts.append(tiles.agg(F.sum("partners")).first()[0] or 0)
        return compare_tiles(tiles, *args)

    for module in (similar_sets, embedding_duplicates):
        monkeypatch.setattr(module, "compare_tiles", compare_tiles_spy)
    return row_counts


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 3.0), (40, 0.7), (40, 9.0), (30_000, 2.0)]
)
def test_dart_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    rng = np.random.default_rng(elements)
    hashes = np.tile(rng.integers(2**64, size=elements, dtype=np.uint64), 2)
    weights = rng.uniform(0.1, scale, (2, elements)) * [[1], [1.5]]
    signature_a, signature_b = compute_dart_signatures(
        hashes, weights.ravel(), np.repeat([0, 1], elements), 2, 2000
    )
    weighted_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(
        weighted_jaccard, abs=0.04
    )


@pytest.mark.parametrize("tile_shingles", [1 << 19, 1000])
def test_near_duplicate_classes_match_brute_force(
    spark, many_partitions, tile_shingles
):
    rng = random.Random(tile_shingles)
    rows = generate_repetitive_corpus(seed=tile_shingles)
    edited_text = prose(rng, 200)
    boilerplate = prose(rng, 60)
    for doc_id in range(1000, 1015):
        rows.append((doc_id, edited_text := apply_random_edits(rng, edited_text, 3)))
    rows += [
        (n, f"{boilerplate} {prose(rng, rng.randint(0, 25))}")
        for n in range(2000, 2060)
    ]
    rows += [
        (3000, boilerplate.upper().replace(" ", " — ")),
        (3001, "so " * 100),
        (3002, "so " * 10),
    ]
    grouped = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    expected = brute_force.near_duplicate_classes(rows)
    assert to_multiset(
        grouped.select("doc_id", "class_id", "class_size")
    ) == to_multiset(expected)
    deduplicated = grouped.filter("kept").select("doc_id", "class_size")
    assert to_multiset(deduplicated) == to_multiset(list({row[1:] for row in expected}))


def test_similarity_threshold_is_inclusive(spark):
    words = prose(random.Random(0), 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    grouped = group_near_duplicates(create_documents_df(spark, rows))
    assert to_multiset(grouped.select("doc_id", "class_id")) == to_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )


def test_large_cluster_and_shared_boilerplate_scale_linearly(spark, tile_rows):
    rng = random.Random(1)
    base = prose(rng, 120)
    boilerplate = prose(rng, 40)
    rows = [(n, apply_random_edits(rng, base, 1)) for n in range(1000)]
    rows += [(n, f"{boilerplate} {prose(rng, 15)}") for n in range(1000, 2000)]
    rows += [(n, prose(rng, 50)) for n in range(2000, 3000)]
    grouped = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_shingles=2000)
    )
    assert to_multiset(grouped.filter("kept").select("doc_id")) == to_multiset(
        [(n,) for n in (0, *range(1000, 3000))]
    )
    assert sum(tile_rows) < 2 * len(rows)


def test_decoding_finds_nearest_lattice_point_and_neighbours():
    neighbour_offsets = shortest_vectors()
    assert (
        neighbour_offsets.shape == (240, 8)
        and (np.square(neighbour_offsets).sum(axis=1) == 2).all()
    )
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_points(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    neighbour_distances = np.sort(
        np.linalg.norm(nearest[:, None] + neighbour_offsets - points[:, None], axis=2),
        axis=1,
    )
    assert (np.linalg.norm(nearest - points, axis=1) <= neighbour_distances[:, 0]).all()
    probe_distances = np.linalg.norm(
        find_probe_cells(points, neighbour_offsets, 3)[:, 1:] - points[:, None], axis=2
    )
    np.testing.assert_allclose(
        np.sort(probe_distances, axis=1), neighbour_distances[:, :3]
    )


def generate_cluster(rng, count, noise, dim=64):
    centre = rng.normal(size=dim)
    return (
        (centre + rng.normal(0, noise, (count, dim))) * rng.uniform(0.5, 9, (count, 1))
    ).tolist()


def vector_components(rows):
    def normalize(vector):
        is_valid = (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = [normalize(vector) for _, vector, _ in rows]

    def has_edge(a, b):
        is_comparable = rows[a][2] == rows[b][2] is not None and len(
            unit_vectors[a]
        ) == len(unit_vectors[b])
        return a != b and is_comparable and unit_vectors[a] @ unit_vectors[b] >= 0.98

    results = []
    for members in brute_force.connected_components(len(rows), has_edge):
        component_id = min(
            (rows[m][0] for m in members if rows[m][0] is not None), default=None
        )
        for member in members:
            degree = sum(bool(has_edge(member, other)) for other in members)
            results.append(
                (rows[member][0], degree, component_id, rows[member][0] == component_id)
            )
    return results


@pytest.mark.parametrize("tile_vectors", [1024, 16])
def test_vector_links_and_components_match_brute_force(
    spark, many_partitions, tile_vectors
):
    rng = np.random.default_rng(tile_vectors)
    cluster_specs = [(90, 0.1), (60, 0.14), (40, 0.02), (30, 0.3, 3), *[(2, 0.14)] * 80]
    vectors = [
        vector for spec in cluster_specs for vector in generate_cluster(rng, *spec)
    ]
    vectors += [
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        [1.0, None],
        [1.0, None],
        [1e200, 1e200],
        [3.0, 3.0],
    ]
    vectors += [
        [math.nan, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
        *vectors[:9],
    ]
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors, [1] * len(vectors))
    )
    rows += [
        (-1, vectors[0], 2),
        (-2, vectors[0], None),
        (-3, vectors[0], None),
        (None, vectors[0], 1),
    ]
    rows += rows[100:103]
    grouped = group_similar_vectors(
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        LatticeConfig(tile_vectors=tile_vectors),
    )
    assert to_multiset(grouped.drop("embedding", "label")) == to_multiset(
        vector_components(rows)
    )


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    vectors = generate_cluster(rng, 1000, 0.05) + rng.normal(size=(2000, 64)).tolist()
    embeddings = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    grouped = group_similar_vectors(embeddings, LatticeConfig(tile_vectors=16))
    assert to_multiset(grouped.groupBy("n_links", "kept").count()) == to_multiset(
        [(999, True, 1), (999, False, 999), (0, True, 2000)]
    )
    assert sum(tile_rows) < 2 * len(vectors)


def test_leader_comparison_only_receives_sets_from_skewed_group(spark, monkeypatch):
    set_counts = []
    original_against_leaders = similar_sets._against_leaders

    def against_leaders_spy(members, sets, threshold):
        set_counts.append(sets.count())
        return original_against_leaders(members, sets, threshold)

    monkeypatch.setattr(similar_sets, "_against_leaders", against_leaders_spy)
    rng = random.Random(2)
    base = prose(rng, 200)
    other_texts = [prose(rng, 200) for _ in range(30)]
    rows = [
        (n, f"{text} end{n}") for n, text in enumerate([base] * 20 + other_texts * 2)
    ]
    grouped = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_shingles=2000)
    )
    assert to_multiset(grouped.filter("kept").select("doc_id")) == to_multiset(
        [(n,) for n in (0, *range(20, 50))]
    )
    assert set_counts == [20]
