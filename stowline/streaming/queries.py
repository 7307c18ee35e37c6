"""Convenience wrappers that run the streaming jobs once over a folder of input tables.

Each streams its input table into a new scratch location and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.notes.corpus import read_notes
from stowline.plans.notes.prompts import PROMPTS
from stowline.runtime import new_scratch_folder
from stowline.sources.store import create_scratch_store
from stowline.sources.tables import table_path
from stowline.streaming import (
    client_history,
    intake,
    orders,
    questions,
    titles,
    traffic,
)


def intake_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client and pending request registered for each completed intake form."""
    source_path = table_path(data_dir, "chat_messages")
    store = intake.register_forms(
        spark, source_path, new_scratch_folder(spark, "stage"), data_dir
    )
    return intake.read_registrations(store)


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intake attempt's outcome. Forms expire after 30 minutes of inactivity."""
    source_path = table_path(data_dir, "chat_messages")
    store = intake.track_attempts(
        spark, source_path, new_scratch_folder(spark, "attempts")
    )
    return intake.read_attempt_outcomes(store)


def client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home-care client's versions, from the latest extract and later API calls."""
    source_path = table_path(data_dir, "api_calls")
    location = new_scratch_folder(spark, "history")
    store = client_history.track_client_history(spark, source_path, location, data_dir)
    return client_history.read_client_versions(store)


def title_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each book title lookup."""
    source_path = table_path(data_dir, "chat_messages")
    store = titles.answer_titles(
        spark, source_path, new_scratch_folder(spark, "catalog"), data_dir
    )
    return store.read(titles.REPLIES)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order count, quantity and distinct client count, after all corrections."""
    source_path = table_path(data_dir, "stage_orders")
    store = orders.track_daily_orders(
        spark, source_path, new_scratch_folder(spark, "orders")
    )
    return store.read(orders.DAILY_ORDERS)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly message, command and chat counts for each bot."""
    source_path = table_path(data_dir, "chat_messages")
    store = traffic.track_chat_traffic(
        spark, source_path, new_scratch_folder(spark, "traffic")
    )
    return store.read(traffic.HOURLY_TRAFFIC)
