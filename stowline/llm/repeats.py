"""Byte-level substring deduplication across documents using suffix arrays.

Candidate text is partitioned into bundles (see ``fragments``), and each bundle's enhanced
suffix array yields its maximal repeats with all their occurrences. Occurrences in a repeat's
first document are kept and all others are removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stowline.llm.blocks import BLOCK_BYTES, Blocks
from stowline.llm.fragments import bundle_fragments
from stowline.llm.hashing import hash_windows
from stowline.llm.ragged import (
    to_binary_array,
    counts_to_bounds,
    spans_to_mask,
    flatten_bytes,
    to_list_array,
    find_marked_runs,
    merge_spans,
    sequence_indices,
    concat_ranges,
    to_struct_array,
)
from stowline.llm.suffix_array import find_maximal_repeats, find_longest_earlier_repeats
from stowline.llm.tally import REPORT_SCHEMA, Exchange, Tally, compare_reports
from stowline.llm.texts import count_windows
from stowline.runtime import materialize, materialize_steps

BUNDLE_BYTES = 1 << 18
_PIECE_SCHEMA = "block bigint, row bigint, doc_id bigint, offset bigint, size bigint, content binary"
_CLEANED_SCHEMA = (
    "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, "
    "kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` found in a document with a smaller ``doc_id``.

    Matches are evaluated against the original input and never span documents. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (the merged removed spans, as byte offsets) and ``kept_bytes``
    (the remaining UTF-8 bytes of ``text``). A span may start or end inside a multibyte character;
    set ``whole_characters`` to widen spans to character boundaries so the output is valid UTF-8.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    so duplicate rows get the same result. Rows with a null id are excluded from matching. All rows
    and other columns are preserved; existing columns with the output names are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has one byte at least")
    blocks = Blocks(docs, block_bytes)

    def find_spans() -> DataFrame:
        bundles = bundle_fragments(blocks, min_bytes, bundle_bytes).groupBy("bundle")
        pieces = materialize(
            bundles.applyInArrow(
                lambda rows: _classify_pieces(rows, min_bytes), _PIECE_SCHEMA
            )
        )
        cross_bundle_duplicates = _find_cross_bundle_duplicates(
            pieces.filter("content IS NOT NULL"), min_bytes
        )
        duplicates = pieces.filter("content IS NULL").union(cross_bundle_duplicates)
        return duplicates.select(
            blocks.block_of("row").alias("block"), "row", "offset", "size"
        )

    spans = materialize_steps(blocks.spark, find_spans)
    return blocks.extend(
        partial(_remove_spans, whole_characters=whole_characters),
        _CLEANED_SCHEMA,
        spans,
    )


def find_repeat_occurrences(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return one (repeat_id, length, doc_id, offset) row per occurrence of a repeated substring.

    ``repeat_id`` is a hash of the repeated bytes. Only repeats found in multiple documents are
    listed. Repeats are maximal within fragments, so a repeat is reported in overlapping parts if it
    crosses a 64 KiB page boundary or passes through text first seen on another page. A passage with
    too many copies for one bundle is processed per bundle, and identical repeats get the same id.
    Repeats can nest, so periodic text or a large cluster of near duplicates produces far more
    occurrences than bytes.
    """

    def find_occurrences(fragments: pa.Table) -> pa.Table:
        data, bounds = flatten_bytes(fragments["content"])
        repeats = find_maximal_repeats(fragments["content"].combine_chunks(), min_bytes)
        doc_ids = fragments["doc_id"].to_numpy()[repeats.strings]
        doc_changes = counts_to_bounds(doc_ids[1:] != doc_ids[:-1])
        is_multi_doc = doc_changes[repeats.ends - 1] > doc_changes[repeats.firsts]
        lengths, firsts, ends = (field[is_multi_doc] for field in repeats[2:])
        starts = bounds[repeats.strings[firsts]] + repeats.offsets[firsts]
        repeat_ids = [
            xxhash.xxh3_64_intdigest(data[s : s + n]) for s, n in zip(starts, lengths)
        ]
        indices = concat_ranges(firsts, ends - firsts)
        return pa.table(
            {
                "repeat_id": np.repeat(
                    np.array(repeat_ids, np.uint64).view(np.int64), ends - firsts
                ),
                "length": np.repeat(lengths, ends - firsts),
                "doc_id": doc_ids[indices],
                "offset": (
                    fragments["offset"].to_numpy()[repeats.strings] + repeats.offsets
                )[indices],
            }
        )

    blocks = Blocks(docs.select("doc_id", "text"), block_bytes)
    bundles = bundle_fragments(blocks, min_bytes, bundle_bytes).groupBy("bundle")
    return bundles.applyInArrow(
        find_occurrences,
        "repeat_id bigint, length bigint, doc_id bigint, offset bigint",
    )


def _classify_pieces(fragments: pa.Table, min_bytes: int) -> pa.Table:
    """Return a bundle's duplicate pieces (null content) and unresolved pieces (with content).

    A piece is unresolved if no earlier document in this bundle contains it, but its partition is
    split across multiple bundles.
    """
    fragments = fragments.rename_columns({"bundle": "block"})
    _, bounds = flatten_bytes(fragments["content"])
    repeats = find_maximal_repeats(fragments["content"].combine_chunks(), min_bytes)
    match_lengths = find_longest_earlier_repeats(
        repeats, fragments["doc_id"].to_numpy()[repeats.strings]
    )
    starts = (bounds[repeats.strings] + repeats.offsets)[match_lengths > 0]
    is_duplicate = spans_to_mask(
        starts, starts + match_lengths[match_lengths > 0] - min_bytes + 1, bounds[-1]
    )
    counts = count_windows(bounds, min_bytes) * fragments["divided"].to_numpy()
    in_split_partition = spans_to_mask(bounds[:-1], bounds[:-1] + counts, bounds[-1])
    duplicates = _extract_pieces(fragments, is_duplicate, min_bytes, with_content=False)
    return pa.concat_tables(
        [
            duplicates,
            _extract_pieces(
                fragments, in_split_partition & ~is_duplicate, min_bytes, True
            ),
        ]
    )


def _extract_pieces(
    fragments: pa.Table, mask: np.ndarray, window: int, with_content: bool
) -> pa.Table:
    """Return one ``_PIECE_SCHEMA`` row per run of windows whose start offsets are set in ``mask``."""
    data, bounds = flatten_bytes(fragments["content"])
    starts, stops = find_marked_runs(mask, bounds)
    sizes = stops - starts + window - 1
    fragment_indices = np.searchsorted(bounds, starts, "right") - 1
    content = pa.nulls(len(starts), pa.binary())
    if with_content:
        content = to_binary_array(
            data[concat_ranges(starts, sizes)], counts_to_bounds(sizes)
        )
    offsets = (
        fragments["offset"].to_numpy()[fragment_indices]
        + starts
        - bounds[fragment_indices]
    )
    id_columns = {
        name: fragments[name].take(fragment_indices)
        for name in ("block", "row", "doc_id")
    }
    return pa.table(
        {**id_columns, "offset": offsets, "size": sizes, "content": content}
    )


def _find_cross_bundle_duplicates(
    unresolved_pieces: DataFrame, window: int
) -> DataFrame:
    """Find duplicates among unresolved windows by comparing fingerprints across bundles."""
    if not (num_bundles := unresolved_pieces.select("block").distinct().count()):
        return unresolved_pieces
    exchange = Exchange(num_bundles, with_holders=True, checked=True)

    def tally_windows(
        pieces: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Tally]:
        data, bounds = flatten_bytes(pieces["content"])
        counts = count_windows(bounds, window)
        starts = concat_ranges(bounds[:-1], counts)
        doc_ids = np.repeat(pieces["doc_id"].to_numpy(), counts)
        return data, starts, doc_ids, Tally(hash_windows(data, window)[starts], doc_ids)

    def build_report(pieces: pa.Table) -> pa.Table:
        data, starts, _, tally = tally_windows(pieces)
        fingerprints = hash_windows(data, window, seed=1)[starts]
        return exchange.report(pieces["block"][0].as_py(), tally, fingerprints)

    def resolve_duplicates(pieces: pa.Table, replies: pa.Table) -> pa.Table:
        data, starts, doc_ids, tally = tally_windows(pieces)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[starts] = tally.resolve(replies).lowest < doc_ids
        return _extract_pieces(pieces, is_duplicate, window, with_content=False)

    bundles = unresolved_pieces.groupBy("block")
    replies = compare_reports(
        exchange, bundles.applyInArrow(build_report, REPORT_SCHEMA)
    )
    return bundles.cogroup(replies.groupBy("block")).applyInArrow(
        resolve_duplicates, _PIECE_SCHEMA
    )


def _remove_spans(rows: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    """Remove the given byte spans from each text.

    Offsets are padded by one position per text so that spans never merge across texts.
    """
    data, bounds = flatten_bytes(rows["text"])
    padded_bounds = bounds + np.arange(len(bounds))
    text_indices = np.searchsorted(rows["row"].to_numpy(), spans["row"].to_numpy())
    starts = bounds[text_indices] + spans["offset"].to_numpy()
    ends = starts + spans["size"].to_numpy()
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    starts, ends = merge_spans(starts + text_indices, ends + text_indices)
    span_bounds = np.searchsorted(starts, padded_bounds)
    text_indices = sequence_indices(np.diff(span_bounds))
    cumulative_removed = counts_to_bounds(ends - starts)[span_bounds]
    kept_bytes = data[
        ~spans_to_mask(starts - text_indices, ends - text_indices, len(data))
    ]
    relative_spans = to_struct_array(
        start=starts - padded_bounds[text_indices],
        end=ends - padded_bounds[text_indices],
    )
    return pa.table(
        {
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(cumulative_removed),
            "removed_spans": to_list_array(relative_spans, span_bounds),
            "kept_bytes": to_binary_array(kept_bytes, bounds - cumulative_removed),
        }
    )
