"""Entry points that run the home-care jobs on a directory of input tables.

Each runs its job in a new scratch location and returns the output table. Jobs that merge into an
existing table load the backlog first and then the latest extract.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stowline.operators.changes import split_backlog_and_latest
from stowline.plans.care import intake, stage
from stowline.plans.care.daily import run_day
from stowline.plans.care.entities import (
    CLIENTS,
    NURSES,
    PEOPLE,
    REQUESTS,
    Entity,
    list_extract_dates,
)
from stowline.plans.care.payloads import FIELD_TYPES, split_payloads
from stowline.runtime import new_scratch_folder
from stowline.sources.store import create_scratch_store
from stowline.sources.tables import read_table


def validated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each create or update payload's typed fields, or its ``bad_fields`` if rejected."""
    store = create_scratch_store(spark, "payloads")
    split_payloads(store, read_table(spark, data_dir, "api_calls"))
    accepted = store.read("accepted_payloads")
    rejected = store.read("rejected_payloads")
    return accepted.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "call_id",
        "entity",
        "bad_fields IS NULL AS accepted",
        "bad_fields",
        *FIELD_TYPES,
    )


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the call log to staging and return the outcome of each call."""
    store = stage.load_calls(spark, data_dir, new_scratch_folder(spark, "stage"))
    return store.read(stage.CALL_LOG).select("call_id", "entity", "outcome", "row_id")


def invalid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the call log to staging and return the rejected calls with their reasons."""
    store = stage.load_calls(spark, data_dir, new_scratch_folder(spark, "stage"))
    source_columns = read_table(spark, data_dir, "api_calls").columns
    return store.read(stage.INVALID_CALLS).select(
        *source_columns, "reason", "bad_fields"
    )


def people_after_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of all clients and nurses after applying the call log."""
    store = stage.load_calls(
        spark, data_dir, new_scratch_folder(spark, "stage"), PEOPLE
    )
    return stage.list_people(store)


def requests_after_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of all requests after applying the call log."""
    store = stage.load_calls(
        spark, data_dir, new_scratch_folder(spark, "stage"), [REQUESTS]
    )
    return store.read(REQUESTS.name)


def parsed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone number and region id parsed from each intake message."""
    messages = (
        _read_care_messages(spark, data_dir)
        .filter("text IS NOT NULL")
        .select("message_id", "text")
    )
    return intake.parse_answers(messages.distinct()).drop("text")


def intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all completed forms in the intake chat history."""
    return intake.get_completed_forms(
        intake.build_form_attempts(_read_care_messages(spark, data_dir))
    )


def intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly conversion funnel for the intake form."""
    return intake.build_funnel(
        intake.build_form_attempts(_read_care_messages(spark, data_dir))
    )


def _read_care_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.filter_care_messages(read_table(spark, data_dir, "chat_messages"))


def _previous_and_latest_day(days: list[date]) -> tuple[date, date]:
    latest_day = max(days, default=date.max)
    return latest_day - timedelta(days=1), latest_day
