"""Sessionization of chats into dialog runs, without processing a whole chat in one task.

A run starts at an opening message or after an inactivity timeout, and lasts until the next run
starts. Chats can be heavily skewed, as a front desk may send a large share of all messages, so:

1. Each chat is split into slices by message id. The part of a run within a slice is a fragment.
2. Regardless of which form field is pending when a fragment begins, at most nine of its messages
   can be accepted. Only those candidates are kept, with their positions.
3. Fragments of the same run are merged across slice boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lag,
    lead,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

_FRAGMENT_KEYS = ("chat_id", "slice", "run")


def build_dialog_runs(messages: DataFrame, timeout: timedelta | None) -> DataFrame:
    """Return one row per run, identified by the id of its first message.

    ``messages`` must be deduplicated, with a ``slice`` that increases with message id and the flags
    is_opening, is_answer, is_phone and is_region. Each run has its ordered candidate answers in
    ``kept``; the ``answers_given`` count; ``opened_at``, if it began with an opening message; and
    the timestamps of its last message and of the chat's next message.
    """
    return _merge_fragments(
        _aggregate_fragments(_flag_candidate_answers(_with_runs(messages, timeout))),
        timeout,
    )


def exceeds_timeout(start_col: str, end_col: str, timeout: timedelta | None) -> Column:
    """Check whether the gap between two timestamps exceeds ``timeout``. False if it is None."""
    return lit(False) if timeout is None else col(end_col) > col(start_col) + timeout


def _with_runs(messages: DataFrame, timeout: timedelta | None) -> DataFrame:
    """Add each message's ``run`` id, which is null if the run began in an earlier slice."""
    slice_window = Window.partitionBy("chat_id", "slice").orderBy("message_id")
    adjacent_timestamps = {
        "previous_sent_at": lag("sent_at").over(slice_window),
        "next_sent_at": lead("sent_at").over(slice_window),
    }
    is_run_start = col("is_opening") | exceeds_timeout(
        "previous_sent_at", "sent_at", timeout
    )
    run_id = F.max(when(is_run_start, col("message_id"))).over(slice_window)
    return messages.withColumns(adjacent_timestamps).withColumn("run", run_id)


def _flag_candidate_answers(messages: DataFrame) -> DataFrame:
    """Add each answer's ``position`` in its fragment, and flag the answers that could be accepted.

    A pending name or service accepts the first answer. A pending phone accepts the first valid
    phone, or the second if the first was used as the name. A pending region accepts the first valid
    region after zero, one or two of those phones, and the next answer is then the service.
    """
    fragment_window = Window.partitionBy(*_FRAGMENT_KEYS).orderBy("message_id")
    preceding_window = fragment_window.rowsBetween(Window.unboundedPreceding, -1)
    running_counts = {
        "position": count_if("is_answer").over(fragment_window),
        "phones": least(count_if("is_phone").over(preceding_window), lit(2)),
    }
    phones_at_last_region = expr("max(if(is_region, phones, NULL))").over(
        preceding_window
    )
    may_be_region = col("is_region") & ~col("phones").eqNullSafe(phones_at_last_region)
    last_region_position = expr("max(if(may_be_region, position, NULL))").over(
        preceding_window
    )
    may_be_phone = expr("is_phone AND phones < 2")
    may_be_free_text = expr("position = 1 OR position = last_region + 1")
    is_candidate = col("is_answer") & (
        may_be_free_text | may_be_phone | col("may_be_region")
    )
    return (
        messages.withColumns(running_counts)
        .withColumn("may_be_region", may_be_region)
        .withColumn("last_region", last_region_position)
        .withColumn("acceptable", is_candidate)
    )


def _aggregate_fragments(messages: DataFrame) -> DataFrame:
    answer = struct(
        "position", "message_id", "sent_at", "text", "is_phone", "is_region"
    )
    return messages.groupBy(*_FRAGMENT_KEYS).agg(
        collect_list(when(col("acceptable"), answer)).alias("kept"),
        expr("count_if(is_answer) AS answers_given"),
        expr("max(if(is_opening, sent_at, NULL)) AS opened_at"),
        expr("min(message_id) AS first_id"),
        expr("min_by(sent_at, message_id) AS first_sent_at"),
        expr("max_by(sent_at, message_id) AS last_sent_at"),
        expr("max_by(next_sent_at, message_id) AS next_sent_at"),
        expr("any(previous_sent_at IS NULL OR next_sent_at IS NULL) AS at_edge"),
    )


def _merge_fragments(fragments: DataFrame, timeout: timedelta | None) -> DataFrame:
    """Merge fragments into one row per run.

    Only the first and last fragments of each slice share their chat's window partition. The others
    are already complete runs, so the ``alone`` key puts each in a separate window partition.
    """
    chat_window = Window.partitionBy("chat_id", "alone").orderBy("first_id")
    is_run_start = exceeds_timeout("previous_sent_at", "first_sent_at", timeout)
    cross_slice_cols = {
        "run": F.max(coalesce("run", when(is_run_start, col("first_id")))).over(
            chat_window
        ),
        "next_sent_at": coalesce(
            "next_sent_at", lead("first_sent_at").over(chat_window)
        ),
    }
    run_window = Window.partitionBy("chat_id", "alone", "run").orderBy("first_id")
    position_offset = F.sum("answers_given").over(run_window) - col("answers_given")
    renumbered = transform(
        "kept", lambda m: m.withField("position", m.position + col("shift"))
    )
    return (
        fragments.withColumn("alone", expr("if(at_edge, NULL, run)"))
        .withColumn("previous_sent_at", lag("last_sent_at").over(chat_window))
        .withColumns(cross_slice_cols)
        .withColumn("shift", position_offset)
        .groupBy("chat_id", "alone", "run")
        .agg(
            sort_array(flatten(collect_list(renumbered))).alias("kept"),
            F.sum("answers_given").alias("answers_given"),
            F.max("opened_at").alias("opened_at"),
            max_by("last_sent_at", "first_id").alias("last_sent_at"),
            max_by("next_sent_at", "first_id").alias("next_sent_at"),
        )
    )
