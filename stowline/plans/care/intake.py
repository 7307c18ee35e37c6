"""Parsing of intake chat messages into forms with a name, phone, region and service.

The opening text starts a new form, discarding any open one. Each later message answers the pending
field, which stays pending if the answer is invalid. Commands and messages without text are ignored.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    when,
)

from stowline.functions.dates import month_start
from stowline.functions.text import strip_white_space
from stowline.operators.numbering import quantile_slice
from stowline.plans.care.dialog_runs import build_dialog_runs, exceeds_timeout
from stowline.runtime import get_parallelism

BOT = "care"
# The button text that opens a form, and the commands that never count as an answer.
OPENING_TEXT = "Отправить заявку"
IGNORED_COMMANDS = ("/start", "/new_request")

FIELDS = ("name", "phone", "region", "service")


def filter_care_messages(messages: DataFrame) -> DataFrame:
    """Return the messages sent to the intake bot, without deduplicating redeliveries."""
    return messages.filter(col("bot") == BOT).select(
        "chat_id", "message_id", "sent_at", "text"
    )


def parse_phone(answer: Column) -> Column:
    """Parse a trimmed answer as a phone number (a plus and ASCII digits), or null if invalid."""
    return when(answer.rlike(r"\A\+[0-9]+\z"), answer)


def parse_region_id(answer: Column) -> Column:
    """Parse a trimmed answer as a region id (a positive integer), or null if invalid."""
    return when(answer.rlike(r"\A\+?0*+[0-9]+\z"), answer.try_cast("bigint"))


def parse_answers(messages: DataFrame) -> DataFrame:
    """Add ``phone`` and ``region_id`` columns parsed from each message's text."""
    answer = col("_answer")
    return (
        messages.withColumn("_answer", strip_white_space("text"))
        .withColumns(
            {"phone": parse_phone(answer), "region_id": parse_region_id(answer)}
        )
        .drop("_answer")
    )


def build_form_attempts(
    messages: DataFrame, timeout: timedelta | None = None, num_slices: int | None = None
) -> DataFrame:
    """Return one row per form opened in ``messages``.

    Each column in ``FIELDS`` holds the accepted message, as a struct with its message_id, sent_at,
    text and ``position`` among the form's answers, or null. ``outcome`` is 'completed', 'restarted'
    by a new opening message, 'expired' after inactivity longer than ``timeout``, or still 'open'.
    """
    num_slices = num_slices or 4 * get_parallelism(messages.sparkSession)
    slice_id = quantile_slice(messages, "message_id", num_slices)
    sliced = _classify_messages(messages.distinct()).withColumn("slice", slice_id)
    attempts = build_dialog_runs(sliced, timeout).filter("opened_at IS NOT NULL")

    attempts = attempts.withColumn("name", expr("get(kept, 0)"))
    for prev_field, field, predicate in zip(
        FIELDS, FIELDS[1:], ("m.is_phone", "m.is_region", "true")
    ):
        first_valid = f"get(filter(kept, m -> m.position > {prev_field}.position AND {predicate}), 0)"
        attempts = attempts.withColumn(field, expr(first_valid))
    outcome = (
        when(isnotnull("service"), "completed")
        .when(isnull("next_sent_at"), "open")
        .when(exceeds_timeout("last_sent_at", "next_sent_at", timeout), "expired")
        .otherwise("restarted")
    )
    return attempts.select(
        "chat_id",
        col("run").alias("opened_by"),
        "opened_at",
        *FIELDS,
        coalesce("service.position", "answers_given").alias("answers_given"),
        "last_sent_at",
        outcome.alias("outcome"),
    )


def get_completed_forms(attempts: DataFrame) -> DataFrame:
    """Return the field values of completed ``attempts``, keyed by the completing message's id."""
    return attempts.filter("outcome = 'completed'").select(
        "service.message_id",
        "chat_id",
        "opened_by",
        col("service.sent_at").alias("completed_at"),
        strip_white_space("name.text").alias("name"),
        strip_white_space("phone.text").alias("phone"),
        parse_region_id(strip_white_space("region.text")).alias("region_id"),
        strip_white_space("service.text").alias("service_description"),
    )


def build_funnel(attempts: DataFrame) -> DataFrame:
    """Count the ``attempts`` reaching each form step and the rejected answers, by month opened."""

    def count_rejected(prev_field: str, field: str) -> Column:
        end_position = f"coalesce({field}.position - 1, answers_given)"
        return expr(
            f"coalesce(sum({end_position} - {prev_field}.position), 0) AS refused_{field}s"
        )

    return attempts.groupBy(month_start("opened_at").alias("month")).agg(
        count("*").alias("attempts"),
        count_distinct("chat_id").alias("chats"),
        *(count(field).alias(f"gave_{field}") for field in FIELDS[:-1]),
        count("service").alias("completed"),
        count_rejected("name", "phone"),
        count_rejected("phone", "region"),
    )


def _classify_messages(messages: DataFrame) -> DataFrame:
    command_pattern = rf"(?U)\A\s*(?:{'|'.join(IGNORED_COMMANDS)})(?:\s|\z)"
    text = col("text")
    return parse_answers(messages).select(
        *messages.columns,
        (text == OPENING_TEXT).alias("is_opening"),
        ((text != OPENING_TEXT) & ~text.rlike(command_pattern)).alias("is_answer"),
        isnotnull("phone").alias("is_phone"),
        isnotnull("region_id").alias("is_region"),
    )
