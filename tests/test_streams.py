"""Test that streaming results match their specifications across batches, restarts and replays."""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pytest

from stowline.plans.care.entities import CLIENTS, REQUESTS
from stowline.plans.care.intake import OPENING_TEXT
from stowline.plans.care.stage import INVALID_CALLS, load_calls
from stowline.sources.store import Store
from stowline.sources.tables import table_path
from stowline.specifications import get_specification
from stowline.streaming import intake, orders, queries, traffic
from stowline.streaming.runner import StreamOptions
from tests import by_hand
from tests.comparison import assert_table_matches
from tests.plans import scanned_rows
from tests.tables import to_multiset, add_stream_file, read_rows

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def split_ordered_batches(
    rows: list[tuple], first_split: int, second_split: int
) -> list[list[tuple]]:
    """Split rows into three ID-ordered batches, each with duplicates from it or earlier batches."""
    rng = random.Random(0)
    sorted_rows = sorted(rows, key=lambda row: row[0])
    bounds = [0, first_split, second_split, len(rows)]
    return [
        sorted_rows[start:end] + rng.choices(sorted_rows[:end], k=20)
        for start, end in zip(bounds, bounds[1:])
    ]


def split_shuffled_batches(rows: list[tuple]) -> list[list[tuple]]:
    return [rows[0::3], rows[1::3] + rows[:30], rows[2::3]]


def run_interrupted(
    spark,
    base_dir: Path,
    table: str,
    batches: list[list[tuple]],
    job: Callable[..., Store],
) -> Store:
    """Simulate a crash between the second batch's write and its checkpoint commit, then restart."""
    for batch in batches[:2]:
        source = add_stream_file(base_dir / "source", table, batch)
    job(spark, source, f"{base_dir}/out", pace=ONE_FILE_PER_BATCH)
    for commit_file in base_dir.glob("out/checkpoints/*/commits/*1*"):
        commit_file.unlink()
    add_stream_file(base_dir / "source", table, batches[2])
    return job(spark, source, f"{base_dir}/out", pace=ONE_FILE_PER_BATCH)


@pytest.fixture
def assert_as_specified(awkward_dir):
    def assert_matches_spec(df, query) -> None:
        result = df.toArrow()
        assert len(result) > 3
        assert_table_matches(result, get_specification(query), awkward_dir)

    return assert_matches_spec


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_title_replies_in_one_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    inputs = (read_rows(data_dir, name) for name in ("chat_messages", "search_pages"))
    assert to_multiset(queries.title_replies(spark, data_dir)) == to_multiset(
        by_hand.title_replies(*inputs)
    )


def test_form_registration_is_atomic_and_shares_staging_store_with_other_jobs(
    spark, awkward_dir, tmp_path, monkeypatch, assert_as_specified
):
    original_append = Store.append

    def failing_append(store, name, df):
        if name == REQUESTS.name:
            raise RuntimeError("stopped")
        return original_append(store, name, df)

    source = table_path(awkward_dir, "chat_messages")
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(Store, "append", failing_append)
        intake.register_forms(spark, source, str(tmp_path), awkward_dir)
    assert (
        Store(spark, str(tmp_path))
        .read(CLIENTS.name)
        .filter("phone LIKE '+%'")
        .isEmpty()
    )

    staging_store = intake.register_forms(spark, source, str(tmp_path), awkward_dir)
    assert_as_specified(
        intake.read_registrations(staging_store), queries.intake_registrations
    )

    attempts_store = intake.track_attempts(spark, source, staging_store.location)
    assert_as_specified(
        intake.read_attempt_outcomes(attempts_store), queries.attempt_outcomes
    )

    staging_store = load_calls(spark, awkward_dir, staging_store.location)
    for entity in (CLIENTS, REQUESTS):
        assert set(
            to_multiset(staging_store.read(entity.name).select(entity.key)).values()
        ) == {1}


@pytest.mark.parametrize("table", ["stage_orders", "chat_messages"])
def test_scan_for_batch_with_late_row_stays_bounded_as_history_grows(
    spark, configure, tmp_path, monkeypatch, table
):
    def make_row(row_id: int) -> tuple:
        event_time = datetime(2000, 1, 1) + timedelta(hours=row_id)
        if table == "stage_orders":
            return row_id, row_id, 1, event_time.date().isoformat(), 1, date(2024, 1, 1)
        return row_id, "care", 1, event_time, None, None

    def count_scanned_rows(history_size: int) -> int:
        job = (
            orders.track_daily_orders
            if table == "stage_orders"
            else traffic.track_chat_traffic
        )
        for row_ids in (
            range(history_size),
            [history_size // 2, *range(history_size, history_size + 50)],
        ):
            lookup_dfs.clear()
            source = add_stream_file(
                tmp_path / str(history_size),
                table,
                [make_row(n) for n in row_ids][::-1],
            )
            job(spark, source, f"{tmp_path}/out{history_size}")
        return sum(map(scanned_rows, lookup_dfs))

    def record_lookup(store, name, df, keys):
        matched_df = original_matching(store, name, df.select(*keys).checkpoint(), keys)
        # Exclude the fully scanned hourly totals: they grow with time span, not message count.
        if name != traffic.HOURLY_TRAFFIC:
            lookup_dfs.append(matched_df)
        return matched_df

    lookup_dfs, original_matching = [], Store.matching
    monkeypatch.setattr(Store, "matching", record_lookup)
    configure({"parquet.page.row.count.limit": "100"})
    assert 0 < count_scanned_rows(20_000) <= 2 * count_scanned_rows(2_000) < 2_000


def test_daily_total_is_deleted_when_its_only_order_changes_date(spark, tmp_path):
    for order_date, batch in (
        ("2024-01-02", 2),
        ("2024-01-03", 3),
        ("2024-01-01", 1),
        ("soon", 4),
    ):
        row = (1, 7, 1, order_date, batch, date(2024, batch, 1))
        source = add_stream_file(tmp_path / "source", "stage_orders", [row])
    options = StreamOptions(files_per_batch=1, folders_before_merge=1)
    output = orders.track_daily_orders(spark, source, f"{tmp_path}/out", options)
    assert to_multiset(output.read(orders.DAILY_ORDERS)) == to_multiset(
        [(date(2024, 1, 3), 1, 3, 1)]
    )
    assert output.unused_folders()


def test_open_forms_resume_at_pending_field(spark, tmp_path):
    # Synthetic dialog. Chat n is interrupted after min(n, 4) messages; chat 5 replies a minute late.
    texts = [OPENING_TEXT, f" {OPENING_TEXT} ", "+7", "+7", "visit"]
    start = datetime(2024, 1, 1)
    first_batch, second_batch = [], []
    for chat_id, step in product(range(1, 6), range(5)):
        after_restart = step >= min(chat_id, 4)
        sent_at = start + timedelta(
            minutes=30 * step + (chat_id == 5 and after_restart)
        )
        message = (
            1000 * after_restart + 10 * chat_id + step,
            "care",
            chat_id,
            sent_at,
            texts[step],
            None,
        )
        (second_batch if after_restart else first_batch).append(message)
    for batch in (first_batch, second_batch):
        source = add_stream_file(tmp_path / "source", "chat_messages", batch)
        output = intake.track_attempts(spark, source, f"{tmp_path}/out")
    expected = [(10 * chat_id, chat_id, "completed", 4) for chat_id in range(1, 5)] + [
        (50, 5, "expired", 3)
    ]
    assert to_multiset(intake.read_attempt_outcomes(output)) == to_multiset(expected)
    assert output.read(intake.OPEN_ATTEMPTS).isEmpty()


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    def write_message(message_id: int) -> str:
        message = (message_id, "care", 1, datetime(2024, 1, 1), None, None)
        return add_stream_file(tmp_path / "source", "chat_messages", [message])

    job_args = (
        spark,
        write_message(1),
        f"{tmp_path}/out",
        StreamOptions(interval="1 second"),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(traffic.track_chat_traffic, *job_args)
        while not spark.streams.active:
            assert not wait([future], timeout=0.1).done
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_message(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().read(traffic.HOURLY_TRAFFIC).first().messages == 2
