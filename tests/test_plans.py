"""Tests that filters, projections and limits are applied before data is read or shuffled."""

from __future__ import annotations

import re

import pytest

from stowline.operators import joins
from stowline.operators.allocation import allocate
from stowline.operators.joins import fan_out_join
from stowline.operators.quality import find_duplicate_keys
from stowline.plans.catalog.queries import pending_searches
from stowline.plans.retail.queries import clean_orders, sales_fact
from stowline.plans.retail.reports import monthly_sales
from stowline.sources.store import create_scratch_store
from tests.plans import (
    get_executed_plan,
    rows_per_task,
    measure_shuffle_bytes,
    find_unscalable_patterns,
)
from tests.tables import to_multiset


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_detects_unscalable_plan_patterns(spark):
    pairs_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    numbered_df = pairs_df.selectExpr("row_number() OVER (ORDER BY id)")
    patterns = find_unscalable_patterns([get_executed_plan(numbered_df)])
    assert patterns == ["a cross join", "a window in a single partition"]


def test_clean_orders_pushes_down_filter_without_shuffle(spark, awkward_dir):
    plan = get_executed_plan(clean_orders(spark, awkward_dir))
    assert "GreaterThan(quantity,0)" in plan and "Exchange" not in plan


def test_pending_searches_prunes_html_and_embedding_columns(spark, awkward_dir):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", get_executed_plan(pending_searches(spark, awkward_dir))
        )
    )
    assert (
        "book_title" in read_schemas
        and "html" not in read_schemas
        and "embedding" not in read_schemas
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def assert_even(configure, request):
    """Return a helper asserting that output spans at least 8 tasks, each below twice the mean row count."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": request.param,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        }
    )

    def assert_balanced(df, total_rows: int) -> None:
        row_counts = rows_per_task(df)
        assert (
            sum(row_counts) == total_rows
            and len(row_counts) >= 8
            and max(row_counts) < 2 * total_rows / len(row_counts)
        )

    return assert_balanced


def test_allocate_balances_tasks_when_many_holders_share_items(spark, assert_even):
    holders_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS holder", "1000 AS capacity"
    )
    assert_even(allocate(spark.range(5000), ["id"], holders_df), 1_000_000)


def test_fan_out_join_spreads_hot_key_across_tasks(spark, assert_even):
    orders_df = spark.range(0, 6000, 1, 1).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS product"
    )
    holdings_df = spark.range(0, 10_000, 1, 1).selectExpr(
        "id % 50 AS product", "id AS holding"
    )
    assert_even(fan_out_join(orders_df, holdings_df, "product", "id"), 1_200_000)


def test_large_fan_out_join_keeps_task_size_bounded(spark):
    orders_df = spark.range(240_000).selectExpr("id", "id % 4000 AS product")
    holdings_df = spark.range(400_000).selectExpr(
        "id % 4000 AS product", "id AS holding"
    )
    row_counts = rows_per_task(fan_out_join(orders_df, holdings_df, "product", "id"))
    assert sum(row_counts) == 24_000_000 and max(row_counts) < 1_500_000


def test_sales_fact_uses_shuffled_hash_joins_without_sorting(
    spark, awkward_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", 0)
    plan = get_executed_plan(sales_fact(spark, awkward_dir))
    assert plan.count("ShuffledHashJoin") == 4 and "Sort" not in plan


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark):
    df = spark.range(2000).selectExpr(
        "nullif(id % 1997, 0) AS key", "lpad(if(id = 1998, 1, id), 1000, '.') AS text"
    )
    duplicates_df = find_duplicate_keys(df, ["key"])
    assert measure_shuffle_bytes(duplicates_df) < 2000 * 100
    assert to_multiset(duplicates_df) == to_multiset(
        [(None, 2, 2), (1, 2, 1), (2, 2, 2)]
    )


def test_monthly_sales_shuffles_narrow_rows_to_count_distinct_clients(spark):
    star_store = create_scratch_store(spark, "star")
    tables = {
        "dim_date": "1L datekey, 2024 year, 3 month",
        "dim_warehouse": "1L warehousekey, 7L warehouseid, 'North' region",
        "dim_product": "1L productkey, 'food' category",
        "fact_sales": """1L datekey, 1L warehousekey, 1L productkey, id DIV 2 clientkey,
            3 quantity, CAST(5 AS decimal(20,2)) salesamount FROM range(8000)""",
    }
    for name, columns in tables.items():
        star_store.replace(name, spark.sql(f"SELECT {columns}"))
    report_df = monthly_sales(star_store)
    assert measure_shuffle_bytes(report_df) < 4000 * 60
    assert to_multiset(report_df) == to_multiset(
        [(2024, 3, 7, "food", "North", 8000, 4000, 24_000, 40_000)]
    )
