"""Tests comparing the home-care jobs with sequential replays, and covering reruns and failures.

All chat messages and API calls are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import astuple
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, array_compact

from stowline.plans.care import intake, stage
from stowline.plans.care.entities import ENTITIES
from stowline.plans.care.intake import OPENING_TEXT
from stowline.plans.care.payloads import validate_calls
from stowline.plans.care.reports import cost_quantiles
from stowline.sources.store import Store
from stowline.sources.tables import read_table
from tests import by_hand
from tests.awkward_data import DIALOG
from tests.tables import to_multiset, read_rows, write_tables

MESSAGE_SCHEMA = "chat_id bigint, message_id bigint, sent_at timestamp_ntz, text string"


def snapshot_store(store: Store) -> dict:
    return {
        name: to_multiset(store.read(name).drop("run_no")) for name in store.table_names
    }


def test_form_ignores_invalid_answers_and_commands(spark):
    texts = [
        "hi",
        OPENING_TEXT,
        " Ann ",
        "123",
        "+123",
        "0",
        "/start",
        None,
        "5",
        "visit",
        "bye",
    ]
    rows = [(1, i, datetime(2024, 1, 1, 9, i), text) for i, text in enumerate(texts)]
    forms_df = intake.get_completed_forms(
        intake.build_form_attempts(spark.createDataFrame(rows * 2, MESSAGE_SCHEMA))
    )
    assert to_multiset(forms_df) == to_multiset(
        [(9, 1, 1, datetime(2024, 1, 1, 9, 9), "Ann", "+123", 5, "visit")]
    )


@pytest.mark.parametrize("slices", [1, 40, 1500])
@pytest.mark.parametrize("timeout", [None, timedelta(minutes=30)], ids=str)
def test_form_attempts_match_replay_regardless_of_slice_boundaries(
    spark, slices, timeout
):
    rng = random.Random(slices)
    sent_at = datetime(2024, 1, 1)
    rows = []
    for message_id in range(6000):
        sent_at += timedelta(minutes=rng.choice([0] * 40 + [30, 31, -31]))
        chat_id = rng.choice([1, 1, 1, 2, 3])
        # Chat 2 rarely sends a valid answer, so its forms stay open across many slices.
        text = rng.choice(DIALOG + ["what?"] * 80 * (chat_id == 2))
        rows.append((chat_id, message_id, sent_at, text))

    attempts_df = intake.build_form_attempts(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), timeout, slices
    )
    accepted_ids = array_compact(
        array(*(f"{field}.message_id" for field in intake.FIELDS))
    )
    actual_df = attempts_df.select(
        "chat_id", "opened_by", accepted_ids, "answers_given", "outcome"
    )
    assert to_multiset(actual_df) == to_multiset(
        map(astuple, by_hand.replay_dialogs(rows, timeout))
    )


def replay_calls(spark, data_dir: str) -> tuple[dict, list[tuple]]:
    """Apply the API calls sequentially and return the expected staging tables and call outcomes."""
    tables, max_ids, outcomes = {}, {}, []
    for entity in ENTITIES:
        latest_extract_date = max(
            row[-1] for row in read_rows(data_dir, entity.extract_table)
        )
        rows = list(to_multiset(entity.extracts(spark, data_dir)))
        tables[entity.name] = {
            row[0]: (*row[:-1], None) for row in rows if row[-1] == latest_extract_date
        }
        max_ids[entity.name] = max(row[0] for row in rows)
    fields_by_entity = {entity.name: entity.fields for entity in ENTITIES}
    for call in (
        validate_calls(read_table(spark, data_dir, "api_calls"))
        .orderBy("call_id")
        .collect()
    ):
        outcome, row_id = "updated", call.target_id
        if call.reason:
            outcome, row_id = "invalid", None
        elif call.http_method == "POST":
            max_ids[call.entity] += 1
            outcome, row_id = "created", max_ids[call.entity]
        elif row_id not in tables[call.entity]:
            outcome = "not_found"
        elif call.http_method == "DELETE":
            outcome = "deleted"
            del tables[call.entity][row_id]
        if outcome in ("created", "updated"):
            values = (call[name] for name in fields_by_entity[call.entity])
            tables[call.entity][row_id] = (row_id, *values, call.call_id)
        outcomes.append((call.call_id, call.entity, outcome, row_id))
    return {name: to_multiset(rows.values()) for name, rows in tables.items()}, outcomes


def test_incremental_call_loads_are_idempotent_and_match_replay(
    spark, awkward_dir, tmp_path
):
    extracts = {
        name: read_rows(awkward_dir, name) for name in ("care_people", "care_requests")
    }
    for run, max_call_id in enumerate([100, 500, 10**6, 10**6]):
        calls = [
            call
            for call in read_rows(awkward_dir, "api_calls")
            if call[0] <= max_call_id
        ]
        source_dir = write_tables(tmp_path / str(run), **extracts, api_calls=calls)
        store = stage.load_calls(spark, source_dir, f"{tmp_path}/stage")

    expected_tables, expected_outcomes = replay_calls(spark, awkward_dir)
    assert len({outcome for _, _, outcome, _ in expected_outcomes}) == 5
    assert {
        name: to_multiset(store.read(name)) for name in expected_tables
    } == expected_tables
    call_log_df = store.read(stage.CALL_LOG).select(
        "call_id", "entity", "outcome", "row_id"
    )
    assert to_multiset(call_log_df) == to_multiset(expected_outcomes)
    invalid_calls_df = (
        store.read(stage.INVALID_CALLS).filter("reason IS NOT NULL").select("call_id")
    )
    assert to_multiset(invalid_calls_df) == to_multiset(
        row[:1] for row in expected_outcomes if row[2] == "invalid"
    )


def test_load_fails_on_out_of_order_call(spark, tmp_path):
    first_call, second_call = (
        (call_id, datetime(2025, 1, 1), "DELETE", "clients", 1, None)
        for call_id in (1, 2)
    )
    stage.load_calls(
        spark,
        write_tables(tmp_path / "a", api_calls=[second_call]),
        f"{tmp_path}/stage",
    )
    source_dir = write_tables(tmp_path / "b", api_calls=[first_call, second_call])
    with pytest.raises(ValueError, match="Call 1 arrived after"):
        stage.load_calls(spark, source_dir, f"{tmp_path}/stage")


def test_cost_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, tmp_path
):
    rng = random.Random(0)
    day = date(2024, 1, 1)
    costs_by_nurse = defaultdict(list)
    rows = [(-1, 1, None, day, "", Decimal(1), day), (-2, 1, 999, day, "", None, day)]
    for request_id in range(60_000):
        nurse_id = int(rng.paretovariate(1)) % 500
        cost = Decimal(rng.randrange(-99, 10**10)) / 100
        rows.append((request_id, 1, nurse_id, None, None, cost, day))
        costs_by_nurse[nurse_id].append(cost)
    rows.append((0, 1, 998, day, "edited later", Decimal(5), date(2024, 2, 1)))

    quantile_rows = cost_quantiles(
        spark, write_tables(tmp_path, care_requests=rows + rows[:500])
    ).collect()
    assert sorted(row.nurse_id for row in quantile_rows) == sorted(costs_by_nurse)
    for nurse_id, count, median, p90 in quantile_rows:
        sorted_costs = sorted(costs_by_nurse[nurse_id])
        assert count == len(sorted_costs) and median <= p90
        for quantile, value in ((0.5, median), (0.9, p90)):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert value in sorted_costs[max(min_rank - 1, 0) : max_rank]
