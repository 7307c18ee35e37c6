"""Tests for the generic operators, checked against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from stowline.operators.allocation import allocate
from stowline.operators.components import connected_components
from stowline.operators.defaults import DeclaredColumn, with_defaults
from stowline.operators.history import (
    derive_new_versions,
    derive_new_versions_from_events,
    with_end_dates,
)
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import (
    number_rows,
    number_rows_per_key,
    quantile_slice,
)
from stowline.sources.store import Store
from tests import by_hand
from tests.tables import to_multiset


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, many_partitions, partitions
):
    values = random.Random(0).sample(range(-(10**15), 10**15), 500)
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    numbered_df = number_rows(
        df.repartition(partitions), [desc("value")], "n", after=2**40
    )
    assert to_multiset(numbered_df) == to_multiset(
        zip(sorted(values, reverse=True), range(2**40 + 1, 2**41))
    )


def test_hot_key_rows_are_numbered_across_partitions(spark, many_partitions):
    df = spark.range(900).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 30)) AS key", "id"
    )
    expected = [
        (key, row.id, n)
        for key, group in groupby(sorted(df.collect()), lambda row: row.key)
        for n, row in enumerate(group, 1)
    ]
    assert to_multiset(number_rows_per_key(df, ["key"], ["id"], "n")) == to_multiset(
        expected
    )


def test_quantile_slices_are_balanced_and_ordered_despite_outliers(spark):
    df = spark.range(2000).selectExpr(f"if(id = 0, {2**63 - 1}, id * id * id) AS id")
    slice_col = quantile_slice(df, "id", 10)
    slice_stats_df = df.groupBy(slice_col).agg(F.min("id"), F.max("id"), count("*"))
    _, min_ids, max_ids, sizes = zip(*sorted(slice_stats_df.collect()))
    assert len(sizes) == 10 and max(sizes) < 300
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "hash(id) AS x"
    )
    lookup_df = spark.range(50_000).groupBy((col("id") % 40_000).alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert len(joined_df.collect()) == (50_000 if how == "left" else 47_500)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_incremental_history_matches_full_load_and_ignores_replays(spark, tmp_path):
    days = [date(2024, 1, day) for day in range(1, 5)]
    timelines = {1: "ABBA", 2: ["A", None, None, "A"], 3: "A", 4: [None]}
    rows = [
        (key, value, day)
        for key, timeline in timelines.items()
        for value, day in zip(timeline, days)
    ]
    source_df = spark.createDataFrame(rows, "key int, value string, start_date date")
    store = Store(spark, str(tmp_path))
    for day in [*days, days[1], days[3]]:
        batch_df = source_df.filter(col("start_date") == day)
        store.append(
            "history",
            derive_new_versions(store.get("history"), batch_df, "key", ["value"]),
        )

    assert to_multiset(store.read("history")) == to_multiset(
        derive_new_versions(None, source_df, "key", ["value"])
    )
    versions_df = with_end_dates(store.read("history"), "key", lit(date.max))
    assert to_multiset(
        versions_df.select("key", "value", "start_date", "end_date")
    ) == to_multiset(
        [
            *[
                (1, "A", days[0], days[1]),
                (1, "B", days[1], days[3]),
                (1, "A", days[3], date.max),
            ],
            *[
                (2, "A", days[0], days[1]),
                (2, None, days[1], days[3]),
                (2, "A", days[3], date.max),
            ],
            *[(3, "A", days[0], date.max), (4, None, days[0], date.max)],
        ]
    )


def test_versions_from_skewed_change_log_match_sequential_replay(
    spark, many_partitions
):
    rng, day = random.Random(0), date(2024, 1, 1)
    events = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice(["A", None]), day, n)
        for n in range(400)
    ]
    history_rows = [
        (1, "B", day, 1),
        (1, "A", day, 2),
        (2, None, day, 1),
        (9, "A", day, 1),
    ]
    latest_by_key = {
        key: (value, version_no) for key, value, _, version_no in history_rows
    }
    expected = []
    for key, value, _, _ in events:
        previous_value, version_no = latest_by_key.get(key, ("unseen", 0))
        if value != previous_value:
            latest_by_key[key] = value, version_no + 1
            expected.append((key, value, day, version_no + 1))

    base_schema = "key int, value string, start_date date"
    history_df = spark.createDataFrame(history_rows, f"{base_schema}, version_no int")
    events_df = spark.createDataFrame(events, f"{base_schema}, n int")
    assert to_multiset(
        derive_new_versions_from_events(history_df, events_df, "key", ["value"], "n")
    ) == to_multiset(expected)


def test_allocate_assigns_first_items_across_block_boundaries(spark):
    capacities = [None, -1, 0, 0.5, 1, 2.5, 1023, 1024, 1025, 2048, 1e9]
    holders_df = spark.createDataFrame(
        [(str(capacity),) for capacity in capacities], "holder string"
    )
    holders_df = holders_df.withColumn(
        "capacity", col("holder").try_cast("decimal(12,2)")
    )
    allocated_df = allocate(spark.range(0, 6300, 3), ["id"], holders_df)
    expected = [
        (str(capacity), 3 * rank - 3, rank)
        for capacity in capacities
        for rank in range(1, min(int(capacity or 0), 2100) + 1)
    ]
    assert to_multiset(
        allocated_df.select("holder", "id", "assignment_rank")
    ) == to_multiset(expected)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(2000, 4000)] + [
        (1000, n) for n in range(1001, 1100)
    ]
    edges += [(rng.randrange(-150, -1), rng.randrange(-150, -1)) for _ in range(70)] + [
        (500, 500)
    ]
    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame(edges * 2, "a bigint, b bigint")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    expected = by_hand.merge_overlapping_sets([{a, b} for a, b in edges if a != b])
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_defaults_fill_only_omitted_columns_and_invalid_appends_roll_back(
    spark, tmp_path
):
    declared_columns = [
        DeclaredColumn("id", "bigint", required=True),
        DeclaredColumn("source", "string", default=lit("stage")),
        DeclaredColumn("note", "string"),
    ]
    store = Store(spark, str(tmp_path))

    def append_rows(select_list: str) -> None:
        with store.transaction():
            store.append(
                "rows",
                with_defaults(spark.sql(f"SELECT {select_list}"), declared_columns),
            )

    append_rows("1 AS id")
    append_rows("NULL AS source, 2 AS id")
    with pytest.raises(ValueError, match="no column colour"):
        append_rows("3 AS id, 'red' AS colour")
    with pytest.raises(Exception, match="id must not be null"):
        append_rows("explode(array(4, NULL)) AS id")
    assert to_multiset(store.read("rows")) == to_multiset(
        [(1, "stage", None), (2, None, None)]
    )
