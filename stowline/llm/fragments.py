"""Partition a corpus into size-bounded bundles of fragments that co-locate identical byte windows.

Each window is keyed by its minimizer, the lowest hash among its fixed-length substrings. A key's
*home* is the first page of text that contains it. Identical windows have the same key and therefore
the same home, and a window whose key appears on no other page cannot occur in another document. So
only runs of windows with the same shared home are shuffled, each as a single fragment, which sends
a copied passage intact to the same bundle as its source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, pmod, xxhash64

from stowline.llm.blocks import UNIT_BYTES, Blocks
from stowline.llm.hashing import hash_windows
from stowline.llm.ragged import (
    to_binary_array,
    counts_to_bounds,
    spans_to_mask,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
)
from stowline.llm.tally import REPORT_SCHEMA, Exchange, Tally, compare_reports
from stowline.llm.texts import count_windows
from stowline.operators.joins import lookup_join
from stowline.runtime import materialize

PAGE_BYTES = 1 << 16
_HASH_BATCH_SIZE = 1 << 15
_FRAGMENT_SCHEMA = (
    "home bigint, row bigint, doc_id bigint, offset bigint, content binary"
)


def bundle_fragments(blocks: Blocks, window_size: int, bundle_bytes: int) -> DataFrame:
    """Assign fragments to bundles of about ``bundle_bytes`` each.

    Returns (bundle, divided, row, doc_id, offset, content) rows. A home that is too large for one
    bundle is salted across several, and its fragments are flagged as ``divided``. Texts with a null
    ``doc_id`` are excluded.
    """
    fragments = materialize(_split_into_fragments(blocks, window_size))
    required_bundles = ceil(F.sum("size") / bundle_bytes)
    num_bundles = fragments.agg(required_bundles).first()[0] or 1
    # Materialize the few skewed homes so their size is known and the join avoids a shuffle.
    skewed_homes = materialize(
        fragments.groupBy("home")
        .agg(required_bundles.alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("row", "offset"), "parts")
    return lookup_join(fragments, skewed_homes, "home", "left").select(
        pmod(F.hash("home") + coalesce(salt, lit(0)), lit(num_bundles)).alias("bundle"),
        col("parts").isNotNull().alias("divided"),
        "row",
        "doc_id",
        "offset",
        "content",
    )


def _split_into_fragments(blocks: Blocks, window_size: int) -> DataFrame:
    exchange = Exchange(blocks.count, with_holders=True, checked=False)

    def build_report(rows: pa.Table) -> pa.Table:
        return exchange.report(
            rows["block"][0].as_py(), _KeyRuns(rows, window_size).tally
        )

    def extract_fragments(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _KeyRuns(rows, window_size).fragments(replies)

    replies = compare_reports(exchange, blocks.apply(build_report, REPORT_SCHEMA))
    return blocks.apply(extract_fragments, _FRAGMENT_SCHEMA, replies).withColumn(
        "size", octet_length("content")
    )


class _KeyRuns:
    """Runs of consecutive windows within a block that share the same key and page."""

    def __init__(self, rows: pa.Table, window_size: int):
        self._rows, self._window = rows, window_size
        self._data, self._bounds = flatten_bytes(rows["text"])
        window_counts = (
            count_windows(self._bounds, window_size)
            * rows["doc_id"].is_valid().to_numpy()
        )
        page_counts = -(-window_counts // PAGE_BYTES)
        span_starts = self._bounds[:-1]
        span_ends = self._bounds[:-1] + window_counts
        is_boundary = np.zeros(len(self._data) + 1, bool)
        is_boundary[
            np.repeat(span_starts, page_counts)
            + concat_ranges(0, page_counts) * PAGE_BYTES
        ] = is_boundary[span_ends] = True
        run_starts, keys = _find_minimizer_runs(self._data, window_size, is_boundary)

        in_span = spans_to_mask(span_starts, span_ends, len(self._data))[run_starts]
        self._starts = run_starts[in_span]
        self._texts = np.searchsorted(self._bounds, self._starts, "right") - 1
        self._ends = np.minimum(
            np.append(self._starts[1:], len(self._data)), span_ends[self._texts]
        )
        page_indices = (self._starts - span_starts[self._texts]) // PAGE_BYTES
        self._pages = rows["row"].to_numpy()[self._texts] + page_indices * (
            PAGE_BYTES // UNIT_BYTES
        )
        self.tally = Tally(keys[in_span], self._pages)

    def fragments(self, replies: pa.Table) -> pa.Table:
        resolved = self.tally.resolve(replies)
        homes = np.where(resolved.shared, resolved.lowest, -1)
        first_runs = np.union1d(find_run_starts(homes), find_run_starts(self._pages))
        last_runs = np.append(first_runs, len(homes))[1:] - 1
        first_runs, last_runs = (
            first_runs[homes[first_runs] >= 0],
            last_runs[homes[first_runs] >= 0],
        )
        starts = self._starts[first_runs]
        text_indices = self._texts[first_runs]
        sizes = self._ends[last_runs] + self._window - 1 - starts
        return pa.table(
            {
                "home": homes[first_runs],
                "row": self._rows["row"].take(text_indices),
                "doc_id": self._rows["doc_id"].take(text_indices),
                "offset": starts - self._bounds[text_indices],
                "content": to_binary_array(
                    self._data[concat_ranges(starts, sizes)], counts_to_bounds(sizes)
                ),
            }
        )


def _find_minimizer_runs(
    data: np.ndarray, window_size: int, is_boundary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start offset and minimizer of each run of windows.

    A new run starts wherever the minimizer changes or ``is_boundary`` is set.
    """
    kmer_size = max(1, window_size * 2 // 3 - 1)
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        minimizers = hash_windows(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window_size - 1],
            kmer_size,
        )
        width = 1
        while step := min(width, window_size - kmer_size + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_run_start = is_boundary[batch_start : batch_start + len(minimizers)].copy()
        is_run_start[0] = True
        is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
        offsets = np.flatnonzero(is_run_start)
        starts.append(offsets + batch_start)
        keys.append(minimizers[offsets])
    return np.concatenate(starts), np.concatenate(keys)
