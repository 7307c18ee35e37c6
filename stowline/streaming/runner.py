"""Run a batch job on every micro-batch of a stream.

The streams keep their state in stored tables rather than in Spark's state store. As a result,
state and output are committed atomically, a hot key is never confined to one task, and no
watermark has to drop late rows. Every job detects input that it has already processed, so
replaying a micro-batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.operators.changes import get_max_value
from stowline.runtime import materialize
from stowline.sources.store import Store


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and compaction settings for a stream.

    Without an ``interval``, such as '1 minute', the job processes the available data and returns.
    With one, it keeps running. Each batch adds a small folder to the tables it changes; those are
    merged whenever a table has accumulated more than ``folders_before_merge``.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    folders_before_merge: int = 100


def run_stream(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame], None],
    options: StreamOptions,
) -> Store:
    """Call ``process_batch`` on every micro-batch, each in its own ``store`` transaction."""

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.transaction():
            process_batch(batch_df)
            store.merge_recent_loads(options.folders_before_merge)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.location}/checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store


def filter_new_messages(store: Store, job_name: str, batch_df: DataFrame) -> DataFrame:
    """Return the messages that the job hasn't processed yet. Duplicates within the batch are kept.

    New message IDs increase from batch to batch, so tracking a high-water mark is sufficient.
    """
    high_water_marks = store.progress.setdefault("last_message_ids", {})
    if job_name in high_water_marks:
        batch_df = batch_df.filter(col("message_id") > high_water_marks[job_name])
    messages_df = materialize(batch_df)
    if (max_message_id := get_max_value(messages_df, "message_id")) is not None:
        high_water_marks[job_name] = max_message_id
    return messages_df
