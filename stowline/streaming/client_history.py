"""Maintain client history from a stream of API calls, including changes that extracts miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowline.operators.changes import get_latest_snapshot
from stowline.operators.history import (
    derive_new_versions_from_events,
    with_event_end_dates,
)
from stowline.plans.care.entities import CLIENTS
from stowline.plans.care.stage import CALL_LOG, apply_calls, seed_stage
from stowline.plans.care.warehouse import OPEN_END, history_table, load_history
from stowline.sources.store import Store
from stowline.sources.tables import read_stream, read_table
from stowline.streaming.runner import StreamOptions, run_stream


def track_client_history(
    spark: SparkSession,
    call_source: str,
    history_location: str,
    extracts_location: str,
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Add an SCD Type 2 version for each API call that creates a client or changes its values.

    A new history is seeded from the latest extract at ``extracts_location``. ``history_location``
    also holds the client staging table, which determines each call's outcome, and invalid calls.
    """
    table_name = history_table(CLIENTS)
    with Store(spark, history_location).transaction() as store:
        if table_name not in store:
            seed_stage(store, extracts_location, [CLIENTS])
            people_df = read_table(spark, extracts_location, CLIENTS.extract_table)
            load_history(
                store,
                CLIENTS,
                CLIENTS.own_rows(get_latest_snapshot(people_df, "extract_date")),
            )

    def process_batch(batch_df: DataFrame) -> None:
        apply_calls(store, batch_df)
        # Read from the log to include calls already applied by another job at this location.
        call_log_df = store.read(CALL_LOG).filter(col("entity") == CLIENTS.name)
        if (
            last_versioned_id := store.progress.get("last_versioned_call_id")
        ) is not None:
            call_log_df = call_log_df.filter(col("call_id") > last_versioned_id)
        store.progress["last_versioned_call_id"] = store.progress.get("last_call_id")
        events_df = call_log_df.filter("outcome IN ('created', 'updated')").selectExpr(
            "row_id AS client_id",
            *CLIENTS.fields,
            "date(called_at) AS start_date",
            "call_id",
        )
        new_versions_df = derive_new_versions_from_events(
            store.read(table_name), events_df, CLIENTS.key, CLIENTS.fields, "call_id"
        )
        store.append(table_name, new_versions_df)

    calls_df = read_stream(spark, call_source, "api_calls", pace.files_per_batch)
    return run_stream(calls_df, store, "client_history", process_batch, pace)


def read_client_versions(store: Store) -> DataFrame:
    """Return client versions, numbered in call order, with an exclusive string ``end_date``."""
    history_df = store.read(history_table(CLIENTS))
    return with_event_end_dates(history_df, CLIENTS.key, lit(OPEN_END)).selectExpr(
        CLIENTS.key,
        "version_no",
        *CLIENTS.fields,
        "start_date",
        "string(end_date) AS end_date",
    )
