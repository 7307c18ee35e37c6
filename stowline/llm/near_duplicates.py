"""Near-duplicate document clustering using DartMinHash signatures and LSH banding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    isnull,
    sha2,
    struct,
    unhex,
)

from stowline.llm.blocks import BLOCK_BYTES, Blocks
from stowline.llm.candidates import group_by_leader
from stowline.llm.darts import compute_dart_signatures
from stowline.llm.hashing import GOLDEN_GAMMA, mix64, hash_windows
from stowline.llm.ragged import (
    counts_to_bounds,
    to_list_array,
    sequence_indices,
    concat_ranges,
    to_struct_array,
)
from stowline.llm.similar_sets import SET_OVERHEAD, find_verified_links
from stowline.llm.texts import (
    apply_text_udf,
    split_normalized_words,
    text_bytes,
    count_windows,
)
from stowline.operators.components import connected_components
from stowline.operators.joins import lookup_join
from stowline.runtime import materialize, materialize_steps


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability ``(1 - s ** rows) ** bands``, which is three
    in a million at the threshold with the defaults. ``tile_shingles`` limits the data compared
    per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    tile_shingles: int = 1 << 19


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``class_id``, ``class_size`` and a ``kept`` flag.

    Two texts are linked if the Jaccard similarity of their word shingles, weighted by occurrence
    count, meets the threshold. Case and punctuation are ignored. Every link is verified against
    the full texts. Each class is a connected component identified by its smallest ``doc_id``, and
    exactly one row with that id is marked as kept.

    A text shorter than a shingle is treated as a single shingle. A text with no words matches only
    its exact duplicates, and null text is treated as empty. Duplicate rows are handled like any
    other duplicates. Null ids sort last. All rows and other columns are preserved; existing
    columns with the output names are overwritten.
    """
    blocks = Blocks(docs, block_bytes)
    clusters = materialize_steps(
        blocks.spark, lambda: _cluster_documents(blocks, similarity)
    )
    return blocks.restore(blocks.attach(clusters), "class_id", "class_size", "kept")


def _cluster_documents(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    """Assign each row to a near-duplicate class.

    Identical texts are collapsed into one node before the search, so exact duplicates add no cost
    beyond computing their sketches.
    """
    sketch = apply_text_udf(
        lambda texts: _compute_sketches(texts, similarity),
        "weight bigint, keys array<bigint>",
    )
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    sketches = materialize(
        blocks.rows.select("row", "doc_id", digest, sketch.alias("sketch"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.min(sort_key).alias("senior"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    distinct_texts = materialize(distinct_texts)

    components = connected_components(_find_links(blocks, distinct_texts, similarity))
    linked_texts = distinct_texts.join(components, "node")
    component_stats = linked_texts.groupBy("component").agg(
        F.min("senior").alias("eldest"), F.sum("copies").alias("total")
    )
    component_stats = lookup_join(components, component_stats, "component")
    assignments = distinct_texts.join(component_stats, "node", "left").select(
        "digest",
        coalesce("eldest", "senior").alias("senior"),
        coalesce("total", "copies").alias("class_size"),
    )
    return lookup_join(
        sketches.select("row", "digest"), assignments, "digest"
    ).selectExpr(
        "row", "senior.doc_id AS class_id", "class_size", "row = senior.row AS kept"
    )


def _find_links(
    blocks: Blocks, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_keys = texts.selectExpr(
        "explode(sketch.keys) AS key", "node", "sketch.weight", "node AS rank"
    )
    tokens = apply_text_udf(
        lambda batch: _number_shingle_occurrences(batch, similarity.shingle_words),
        "array<bigint>",
    )

    def with_tokens(df: DataFrame) -> DataFrame:
        node_rows = collect_list(struct(*df.columns)).alias("asking")
        node_texts = blocks.attach(df.groupBy(col("node").alias("row")).agg(node_rows))
        return (
            node_texts.select(inline("asking"), "text")
            .withColumn("tokens", tokens)
            .drop("text")
        )

    members = group_by_leader(band_keys)
    return find_verified_links(
        members, with_tokens, similarity.threshold, similarity.tile_shingles
    )


def compute_weighted_shingles(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, frequencies and text indices of each text's distinct shingles, in text order."""
    words = split_normalized_words(texts)
    word_hashes = words.hashes()
    counts = count_windows(words.bounds, length)
    hashes = hash_windows(word_hashes, length)[concat_ranges(words.bounds[:-1], counts)]

    def hash_short_text(index: int) -> int:
        text_word_hashes = word_hashes[words.bounds[index] : words.bounds[index + 1]]
        return xxhash.xxh3_64_intdigest(
            text_word_hashes.tobytes() or texts[index].as_py().encode()
        )

    short_indices = np.flatnonzero(counts == 0)
    short_hashes = np.array(
        [hash_short_text(index) for index in short_indices.tolist()], np.uint64
    )
    hashes = np.insert(hashes, counts_to_bounds(counts)[short_indices], short_hashes)
    counts = np.maximum(counts, 1)
    bounds = counts_to_bounds(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        sequence_indices(counts)[run_starts],
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    hashes, counts, text_indices = compute_weighted_shingles(
        texts, similarity.shingle_words
    )
    signature_size = similarity.bands * similarity.rows
    signatures = compute_dart_signatures(
        hashes, counts, text_indices, len(texts), signature_size
    )
    band_keys = (
        mix64(signatures + mix64(np.arange(signature_size)))
        .reshape(-1, similarity.rows)
        .sum(axis=1)
    )
    return to_struct_array(
        weight=np.bincount(text_indices, counts).astype(np.int64) + SET_OVERHEAD,
        keys=to_list_array(
            band_keys.view(np.int64), np.arange(len(texts) + 1) * similarity.bands
        ),
    )


def _number_shingle_occurrences(texts: pa.Array, length: int) -> pa.Array:
    """Emit a distinct token per shingle occurrence, reducing weighted Jaccard to set Jaccard."""
    hashes, counts, text_indices = compute_weighted_shingles(texts, length)
    tokens = (
        np.repeat(hashes, counts)
        + concat_ranges(0, counts).view(np.uint64) * GOLDEN_GAMMA
    )
    return to_list_array(
        tokens.view(np.int64),
        counts_to_bounds(np.bincount(text_indices, counts).astype(np.int64)),
    )
