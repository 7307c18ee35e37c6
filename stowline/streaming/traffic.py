"""Hourly traffic aggregates per chat bot, handling late and duplicate messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stowline.functions.dates import hour_start
from stowline.operators.changes import filter_new_rows
from stowline.plans.chat import COMMAND_PREFIX
from stowline.sources.store import Store
from stowline.sources.tables import read_stream
from stowline.streaming.runner import StreamOptions, run_stream
from stowline.streaming.totals import add_to_totals

HOURLY_TRAFFIC = "hourly_traffic"
_COUNTED_MESSAGES = "counted_messages"
_HOUR_KEYS = ["bot", "hour_start"]
_CHAT_HOUR_KEYS = ["sent_on", *_HOUR_KEYS, "chat_id"]


def track_chat_traffic(
    spark: SparkSession,
    message_source: str,
    output_location: str,
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Maintain counts of deduplicated messages and distinct chats per bot and event-time hour."""
    output = Store(spark, output_location)
    messages = read_stream(
        spark, message_source, "chat_messages", pace.files_per_batch
    ).select(
        "message_id",
        "chat_id",
        "bot",
        col("sent_at").cast("date").alias("sent_on"),
        hour_start("sent_at").alias("hour_start"),
        expr(f"if(startswith(text, '{COMMAND_PREFIX}'), 1, 0) AS commands"),
        expr("int(text IS NULL) AS without_text"),
    )
    return run_stream(
        messages, output, "traffic", partial(_count_new_messages, output), pace
    )


def _count_new_messages(output: Store, batch: DataFrame) -> None:
    # A redelivered message has the same chat and hour as the original, so only look up those keys.
    seen_messages = output.matching(_COUNTED_MESSAGES, batch, _CHAT_HOUR_KEYS)
    new_messages = filter_new_rows(batch.distinct(), seen_messages, ["message_id"])
    appended = output.append(
        _COUNTED_MESSAGES, new_messages.sortWithinPartitions("sent_on")
    )
    seen_chats = (
        None
        if seen_messages is None
        else seen_messages.select(*_CHAT_HOUR_KEYS).distinct()
    )
    new_chats = filter_new_rows(
        appended.select(*_CHAT_HOUR_KEYS).distinct(), seen_chats, _CHAT_HOUR_KEYS
    )

    message_deltas = appended.selectExpr(
        *_HOUR_KEYS, "1 AS messages", "commands", "without_text"
    )
    chat_deltas = new_chats.selectExpr(*_HOUR_KEYS, "1 AS chats")
    deltas = message_deltas.unionByName(chat_deltas, allowMissingColumns=True).fillna(0)
    add_to_totals(output, HOURLY_TRAFFIC, deltas, _HOUR_KEYS)
