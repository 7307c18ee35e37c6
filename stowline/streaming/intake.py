"""Streaming jobs for the intake chat: register completed forms and track attempt outcomes."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from stowline.operators.changes import filter_new_rows
from stowline.operators.numbering import number_rows
from stowline.plans.care.entities import CLIENTS, ENTITIES, REQUESTS
from stowline.plans.care.intake import (
    FIELDS,
    OPENING_TEXT,
    build_form_attempts,
    filter_care_messages,
    get_completed_forms,
)
from stowline.plans.care.stage import seed_stage
from stowline.runtime import materialize, run_concurrently
from stowline.sources.store import Store
from stowline.sources.tables import read_stream
from stowline.streaming.runner import StreamOptions, run_stream, filter_new_messages

OPEN_FORMS = "open_forms"
OPEN_ATTEMPTS = "open_attempts"
REGISTRATIONS = "registrations"
ENDED_ATTEMPTS = "ended_attempts"

# Placeholder values until a dispatcher assigns the request: no nurse and no price.
NEW_REQUEST_DEFAULTS = {"nurse_id": 0, "status": "Pending", "service_cost": 0}
FORM_TIMEOUT = timedelta(minutes=30)


def register_forms(
    spark: SparkSession,
    message_source: str,
    stage_location: str,
    extracts_location: str,
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Add a new client and a pending request to the staging tables for every completed form.

    New staging tables are seeded from the latest extracts at ``extracts_location``. IDs are
    assigned in completion message order, and the client and request are committed atomically.
    """
    with Store(spark, stage_location).transaction() as store:
        seed_stage(store, extracts_location, ENTITIES)

    def process_batch(batch_df: DataFrame) -> None:
        messages_df = filter_new_messages(store, "intake", batch_df)
        forms_df = get_completed_forms(_advance_dialogs(store, OPEN_FORMS, messages_df))
        max_ids = store.progress["highest_ids"]
        registrations_df = number_rows(forms_df, ["message_id"], "form_no").withColumns(
            {
                **{
                    e.key: col("form_no") + max_ids[e.name] for e in (CLIENTS, REQUESTS)
                },
                **{name: lit(value) for name, value in NEW_REQUEST_DEFAULTS.items()},
                "service_date": col("completed_at").cast("date"),
                "last_call_id": lit(None),
            }
        )
        tables = {
            REGISTRATIONS: registrations_df.select(
                "message_id", "chat_id", CLIENTS.key, REQUESTS.key
            ),
            **{
                e.name: registrations_df.select(e.key, *e.fields, "last_call_id")
                for e in (CLIENTS, REQUESTS)
            },
        }
        run_concurrently(
            spark, (partial(store.append, *table) for table in tables.items())
        )
        registration_count = registrations_df.count()
        for entity in (CLIENTS, REQUESTS):
            max_ids[entity.name] += registration_count

    return run_stream(
        _read_message_stream(spark, message_source, pace),
        store,
        "intake",
        process_batch,
        pace,
    )


def read_registrations(store: Store) -> DataFrame:
    """Join each registration to its current client and request records in the staging tables."""
    clients_df = store.read(CLIENTS.name).drop("last_call_id")
    requests_df = store.read(REQUESTS.name).drop("last_call_id", CLIENTS.key)
    registrations_df = store.read(REGISTRATIONS)
    joined_df = registrations_df.join(clients_df, CLIENTS.key).join(
        requests_df, REQUESTS.key
    )
    return joined_df.select(
        *registrations_df.columns, *CLIENTS.fields, *REQUESTS.fields[1:]
    )


def track_attempts(
    spark: SparkSession,
    message_source: str,
    output_location: str,
    timeout: timedelta = FORM_TIMEOUT,
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Record each attempt's outcome. Forms expire when inactive for longer than ``timeout``."""
    store = Store(spark, output_location)

    def process_batch(batch_df: DataFrame) -> None:
        messages_df = filter_new_messages(store, "attempts", batch_df)
        attempts_df = _advance_dialogs(store, OPEN_ATTEMPTS, messages_df, timeout)
        store.append(
            ENDED_ATTEMPTS, _select_outcomes(attempts_df.filter("outcome <> 'open'"))
        )
        cutoff = messages_df.agg((F.max("sent_at") - timeout).cast("string")).first()[0]
        cutoffs = filter(None, [cutoff, store.progress.get("overdue_before")])
        store.progress["overdue_before"] = max(cutoffs, default=None)

    return run_stream(
        _read_message_stream(spark, message_source, pace),
        store,
        "attempts",
        process_batch,
        pace,
    )


def read_attempt_outcomes(store: Store) -> DataFrame:
    """Return the ended attempts, treating open forms that have timed out as expired.

    Timed-out forms aren't persisted as ended, because a late-arriving message may resume them.
    """
    cutoff = lit(store.progress["overdue_before"]).cast("timestamp_ntz")
    timed_out_df = store.read(OPEN_ATTEMPTS).filter(col("last_sent_at") < cutoff)
    expired_df = _select_outcomes(timed_out_df.withColumn("outcome", lit("expired")))
    return store.read(ENDED_ATTEMPTS).unionByName(expired_df)


def _read_message_stream(
    spark: SparkSession, source_path: str, pace: StreamOptions
) -> DataFrame:
    return filter_care_messages(
        read_stream(spark, source_path, "chat_messages", pace.files_per_batch)
    )


def _advance_dialogs(
    store: Store,
    state_table: str,
    messages_df: DataFrame,
    timeout: timedelta | None = None,
) -> DataFrame:
    """Apply the messages to the open forms in ``state_table`` and return all affected attempts."""
    resumed_df = store.matching(state_table, messages_df, ["chat_id"])
    if resumed_df is not None:
        resumed_df = materialize(resumed_df)
        messages_df = messages_df.unionByName(_forms_to_messages(resumed_df))
    attempts_df = materialize(build_form_attempts(messages_df, timeout))
    state_cols = ("chat_id", "opened_by", *FIELDS, "last_sent_at")
    open_df = attempts_df.filter("outcome = 'open'").select(*state_cols)
    ended_df = (
        None
        if resumed_df is None
        else filter_new_rows(resumed_df, open_df, ["chat_id"])
    )
    store.upsert(state_table, open_df, ["chat_id"], deleted=ended_df)
    return attempts_df


def _forms_to_messages(open_forms_df: DataFrame) -> DataFrame:
    """Rebuild the messages needed to replay each open form: its opening and accepted answers.

    All use the timestamp of the chat's last message, from which inactivity is measured.
    """
    opening = struct(
        col("opened_by").alias("message_id"), lit(OPENING_TEXT).alias("text")
    )
    answers = (struct(f"{field}.message_id", f"{field}.text") for field in FIELDS)
    sent_at = col("last_sent_at").alias("sent_at")
    messages_df = open_forms_df.select(
        "chat_id", sent_at, inline(array(opening, *answers))
    )
    return messages_df.filter("message_id IS NOT NULL")


def _select_outcomes(attempts_df: DataFrame) -> DataFrame:
    count_expr = " + ".join(f"int({field} IS NOT NULL)" for field in FIELDS)
    return attempts_df.selectExpr(
        "opened_by", "chat_id", "outcome", f"{count_expr} AS answers"
    )
