"""Detect duplicate hashed keys across all blocks of a corpus, shuffling a few bytes per key.

Each block deduplicates its keys and emits one packed report row per hash bucket. Each bucket
compares its reports and replies with a duplicate flag per key. The block then recomputes its keys
in the same order and matches them to the replies by position.

Fan-in and fan-out are limited to about a thousand per task. With more blocks, each group of blocks
reports to relays, which aggregate their input and forward it in the same format, as in a tree
aggregation. Rows therefore stay packed at any scale, and even a hot key that appears in every
document adds at most about a thousand entries to a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from stowline.llm.hashing import mix64
from stowline.llm.ragged import (
    to_binary_array,
    counts_to_bounds,
    flatten_bytes,
    find_run_starts,
)
from stowline.runtime import materialize, get_parallelism

TEAM_SIZE = 1024

# ``note`` is an opaque payload echoed back to its block, to carry state to the block's next pass.
REPORT_SCHEMA = "block bigint, bucket bigint, tags binary, holders binary, note binary"
REPLY_SCHEMA = "block bigint, bucket bigint, shared binary, holders binary, note binary"


class Occurrences(NamedTuple):
    """Per-occurrence results: whether the key has multiple holders, and its minimum holder id."""

    shared: np.ndarray
    lowest: np.ndarray


class Tally:
    """The deduplicated ``keys`` of one block. Each occurrence has a holder, such as a document id.

    Distinct keys are sorted by their mixed ``hashes``. For each one, ``example`` is the index of a
    representative occurrence and ``lowest`` is the minimum holder id.
    """

    def __init__(self, keys: np.ndarray, holders: np.ndarray):
        keys = mix64(keys)
        self._order = np.argsort(keys)
        keys = keys[self._order]
        holders = holders[self._order]
        self._firsts = find_run_starts(keys)
        self.hashes, self.example = keys[self._firsts], self._order[self._firsts]
        self.lowest = np.minimum.reduceat(holders, self._firsts)
        self._shared = self.lowest != np.maximum.reduceat(holders, self._firsts)

    def resolve(self, replies: pa.Table | None = None) -> Occurrences:
        """Merge the block's local results with its ``replies``.

        ``lowest`` accounts for other blocks only if the reports included holders.
        """
        is_shared = self._shared
        min_holders = self.lowest.copy()
        if replies is not None:
            replies = replies.sort_by("bucket")
            in_other_blocks = flatten_bytes(replies["shared"])[0].view(bool)
            is_shared = is_shared | in_other_blocks
            if len(holders := flatten_bytes(replies["holders"])[0]):
                min_holders[in_other_blocks] = holders.view(np.int64)
        key_indices = np.empty(len(self._order), np.int32)
        counts = np.diff(self._firsts, append=len(key_indices))
        key_indices[self._order] = np.repeat(
            np.arange(len(counts), dtype=np.int32), counts
        )
        return Occurrences(is_shared[key_indices], min_holders[key_indices])


def get_report_note(replies: pa.Table) -> bytes:
    """Return the ``note`` payload of the block's report, or empty bytes if it reported nothing."""
    return b"".join(replies["note"].drop_null().to_pylist())


@dataclass(frozen=True)
class Exchange:
    """One round of reports and replies among ``senders`` blocks.

    A key is identified by its bucket and a tag of at least 32 bits. This is enough for a filter, but
    collisions can cause false positives. A ``checked`` exchange compares a second 64-bit hash
    instead.
    """

    senders: int
    with_holders: bool
    checked: bool
    team_size: int = field(default_factory=lambda: TEAM_SIZE)

    @property
    def buckets(self) -> int:
        return min(self.senders, self.team_size)

    @property
    def _tag_type(self) -> np.dtype:
        return np.dtype(
            np.uint64 if self.checked or self.senders > self.team_size else np.uint32
        )

    def report(
        self,
        block: int,
        tally: Tally,
        checks: np.ndarray | None = None,
        note: bytes | None = None,
    ) -> pa.Table:
        """Build a block's ``REPORT_SCHEMA`` rows. ``checks`` has each occurrence's second hash."""
        bucket = (tally.hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(
            32
        )
        starts = find_run_starts(bucket)
        bounds = np.append(starts, len(bucket))
        tags = (
            checks[tally.example]
            if self.checked
            else tally.hashes.astype(self._tag_type)
        )
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "bucket": bucket[starts].astype(np.int64),
                "tags": to_binary_array(tags, bounds),
                "holders": to_binary_array(tally.lowest, bounds * self.with_holders),
                "note": pa.array([note, *[None] * len(starts)], pa.binary())[
                    : len(starts)
                ],
            }
        )

    def received(self, reports: pa.Table) -> tuple[np.ndarray, np.ndarray, Tally]:
        """Unpack ``reports`` into their tags, per-report bounds and a tally of the tags."""
        tags, bounds = flatten_bytes(reports["tags"])
        tags = tags.view(self._tag_type)
        holders = flatten_bytes(reports["holders"])[0].view(np.int64)
        tally = Tally(tags, holders if self.with_holders else np.arange(len(tags)))
        return tags, bounds // tags.itemsize, tally

    def reply(
        self, reports: pa.Table, parent_replies: pa.Table | None = None
    ) -> pa.Table:
        """Build the ``REPLY_SCHEMA`` rows of a bucket, or of a relay given ``parent_replies``."""
        _, bounds, tally = self.received(reports)
        is_shared, min_holders = tally.resolve(parent_replies)
        return pa.table(
            {
                "block": reports["block"],
                "bucket": reports["bucket"],
                "shared": to_binary_array(is_shared, bounds),
                "holders": to_binary_array(
                    min_holders[is_shared],
                    counts_to_bounds(is_shared)[bounds] * self.with_holders,
                ),
                "note": reports["note"],
            }
        )


def compare_reports(exchange: Exchange, reports: DataFrame) -> DataFrame:
    """Compare reports by bucket and materialize one ``REPLY_SCHEMA`` row per report row."""
    if exchange.senders > exchange.team_size:
        return materialize(_compare_via_relay(exchange, reports))
    # Buckets are equally sized, so assign them round-robin; hash partitioning would cause skew.
    num_partitions = get_parallelism(reports.sparkSession)
    assigned = reports.withColumn("task", expr(f"int(bucket % {num_partitions})"))
    buckets = assigned.repartitionById(num_partitions, "task").groupBy("task", "bucket")
    return materialize(
        buckets.applyInArrow(lambda rows: exchange.reply(rows), REPLY_SCHEMA)
    )


def _compare_via_relay(exchange: Exchange, reports: DataFrame) -> DataFrame:
    num_groups = -(-exchange.senders // exchange.team_size)
    parent = replace(exchange, senders=num_groups, checked=True)

    def merge_reports(rows: pa.Table) -> pa.Table:
        tags, _, tally = exchange.received(rows)
        merged = parent.report(rows["relay"][0].as_py(), tally, checks=tags)
        sub_buckets = pc.add(
            merged["bucket"], rows["bucket"][0].as_py() * parent.buckets
        )
        return merged.drop_columns("bucket").append_column("bucket", sub_buckets)

    relay_id = col("bucket") * num_groups + pmod(xxhash64("block"), lit(num_groups))
    relays = materialize(reports.withColumn("relay", relay_id)).groupBy("relay")
    parent_replies = compare_reports(
        parent, relays.applyInArrow(merge_reports, REPORT_SCHEMA)
    )
    cogrouped = relays.cogroup(parent_replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, replies: exchange.reply(rows, replies), REPLY_SCHEMA
    )
