"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Following LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size in
powers of two, and each document is split into segments of each partition's size. An item and a
segment that share a MinHash value form a candidate pair. Each partition uses enough hash functions
for the threshold at its size, regardless of where the shared shingles occur in the document.
Candidates are then verified exactly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from stowline.llm.hashing import mix64
from stowline.llm.ragged import (
    counts_to_bounds,
    to_list_array,
    sequence_indices,
    concat_ranges,
    find_run_starts,
    to_struct_array,
)
from stowline.llm.texts import apply_text_udf, hash_shingles, valid_text
from stowline.runtime import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"
_SIGNATURE_BYTES = 1024
_PREFILTER_SIZE = 1 << 22


class _MinHashIndex(NamedTuple):
    """Signatures and shingles for a block of items. ``partitions`` lists (size, hash count)."""

    partitions: list[tuple[int, int]]
    sieve: np.ndarray
    minima: np.ndarray
    minimum_items: np.ndarray
    item_ids: pa.Array
    item_shingles: np.ndarray
    item_bounds: np.ndarray


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    index_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a ``benchmark_items`` column listing (item_id, containment) for each item in ``text``.

    ``items`` must have an integer ``item_id`` and a ``text``. Containment is the fraction of an
    item's distinct word shingles that occur anywhere in the document, ignoring case and
    punctuation. Items below ``threshold`` are never reported, and an item at or above it is missed
    with probability less than ``miss_rate``. Items are broadcast in blocks of about
    ``index_bytes``, with one pass over the documents per block. The documents are never shuffled.

    On either side, a text that is null or shorter than one shingle matches nothing. Items are
    deduplicated, and a null ``item_id`` is reported as null. All documents, including duplicates,
    are preserved with their other columns. An existing ``benchmark_items`` column is overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    items = items.select(
        col("item_id").cast("bigint"), valid_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _SIGNATURE_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / index_bytes)

    def find_block_matches(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        index = _build_index(block_items.toArrow(), threshold, shingle_words, miss_rate)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
        return apply_text_udf(
            lambda texts: _search_index(
                _MinHashIndex(*broadcast_index.value), texts, threshold, shingle_words
            ),
            _MATCHES_TYPE,
        )

    result = docs.withColumn("benchmark_items", find_block_matches(0))
    for block in range(1, num_blocks):
        combined_matches = concat("benchmark_items", find_block_matches(block))
        result = materialize(result).withColumn("benchmark_items", combined_matches)
    return result.withColumn("benchmark_items", sort_array("benchmark_items"))


def _required_hash_count(
    partition_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the number of hash functions needed to keep false negatives below ``miss_rate``.

    An item's MinHash value matches if the document contains it and its segment has no lower hash.
    """
    min_item_size = partition_size // 2 + 1
    hit_probability = threshold * min_item_size / (min_item_size + partition_size)
    return math.ceil(math.log(miss_rate) / math.log1p(-hit_probability))


def _permutation_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of 64-bit shingle hashes."""
    return mix64(np.arange(count)) | np.uint64(1)


def _build_index(
    items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
) -> _MinHashIndex:
    hashes, counts = hash_shingles(items["text"], shingle_words)
    pairs = np.unique(
        np.column_stack((sequence_indices(counts).astype(np.uint64), hashes)), axis=0
    )
    hashes, counts = pairs[:, 1].copy(), np.bincount(
        pairs[:, 0].astype(int), minlength=len(items)
    )
    bounds = counts_to_bounds(counts)
    nonempty_items = np.flatnonzero(counts)
    sizes = 1 << np.ceil(np.log2(counts[nonempty_items])).astype(int)
    partitions = [
        (n, _required_hash_count(n, threshold, miss_rate))
        for n in np.unique(sizes).tolist()
    ]

    multipliers = _permutation_multipliers(
        max((num_hashes for _, num_hashes in partitions), default=1)
    )
    signatures = np.stack(
        [np.minimum.reduceat(hashes * m, bounds[nonempty_items]) for m in multipliers]
    )
    minhashes = (signatures + sizes.astype(np.uint64)).ravel()
    order = np.argsort(minhashes)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[minhashes % _PREFILTER_SIZE] = True
    item_indices = np.tile(nonempty_items, len(multipliers))[order]
    item_ids = items["item_id"].combine_chunks()
    return _MinHashIndex(
        partitions, prefilter, minhashes[order], item_indices, item_ids, hashes, bounds
    )


def _search_index(
    index: _MinHashIndex, texts: pa.Array, threshold: float, shingle_words: int
) -> pa.Array:
    hashes, counts = hash_shingles(texts, shingle_words)
    doc_indices, item_indices = _find_candidate_pairs(index, hashes, counts)
    bounds = counts_to_bounds(counts)
    containment = np.empty(len(doc_indices))
    run_starts = find_run_starts(doc_indices)
    for start, end in zip(run_starts, np.append(run_starts[1:], len(doc_indices))):
        doc_shingles = hashes[
            bounds[doc_indices[start]] : bounds[doc_indices[start] + 1]
        ]
        containment[start:end] = _compute_containment(
            index, item_indices[start:end], doc_shingles
        )
    is_match = containment >= threshold
    matches = to_struct_array(
        item_id=index.item_ids.take(item_indices[is_match]),
        containment=containment[is_match],
    )
    return to_list_array(
        matches,
        counts_to_bounds(np.bincount(doc_indices[is_match], minlength=len(texts))),
    )


def _find_candidate_pairs(
    index: _MinHashIndex, hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the distinct (document, item) pairs that share a MinHash value.

    The result has shape (2, n) and is sorted by document.
    """
    levels, prev_size = [], 1
    for size, num_hashes in index.partitions:
        segment_counts = -(-counts // (size // prev_size))
        starts = np.repeat(
            counts_to_bounds(counts)[:-1], segment_counts
        ) + concat_ranges(0, segment_counts) * (size // prev_size)
        levels.append((size, num_hashes, starts, sequence_indices(segment_counts)))
        counts, prev_size = segment_counts, size

    doc_chunks = [np.empty(0, np.int64)]
    key_chunks = [np.empty(0, np.uint64)]
    max_hashes = max((num_hashes for _, num_hashes in index.partitions), default=0)
    for hash_index, multiplier in enumerate(_permutation_multipliers(max_hashes)):
        minhashes = hashes * multiplier
        for size, num_hashes, starts, segment_docs in levels:
            minhashes = np.minimum.reduceat(minhashes, starts)
            if hash_index < num_hashes:
                keys = minhashes + np.uint64(size)
                hits = np.flatnonzero(
                    index.sieve[keys.view(np.int64) & (_PREFILTER_SIZE - 1)]
                )
                doc_chunks.append(segment_docs[hits])
                key_chunks.append(keys[hits])

    lookup_keys = np.concatenate(key_chunks)
    match_starts = np.searchsorted(index.minima, lookup_keys)
    match_counts = np.searchsorted(index.minima, lookup_keys, "right") - match_starts
    pairs = (
        np.repeat(np.concatenate(doc_chunks), match_counts),
        index.minimum_items[concat_ranges(match_starts, match_counts)],
    )
    return np.unique(np.stack(pairs), axis=1)


def _compute_containment(
    index: _MinHashIndex, item_indices: np.ndarray, doc_shingles: np.ndarray
) -> np.ndarray:
    starts = index.item_bounds[item_indices]
    sizes = index.item_bounds[item_indices + 1] - starts
    in_document = np.isin(
        index.item_shingles[concat_ranges(starts, sizes)], doc_shingles
    )
    return np.bincount(sequence_indices(sizes), in_document) / sizes
