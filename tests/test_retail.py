"""Tests for retail loads (reruns, failures, later deliveries) and queries with no SQL specification."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from stowline.functions.contacts import EMAIL_PATTERN
from stowline.plans.retail import queries, star, vault, warehouse
from stowline.plans.retail.audit import key_growth
from stowline.plans.retail.cleansing import ENTITIES, filter_by_batch_dates
from stowline.plans.retail.current import CurrentState
from stowline.plans.retail.dimensions import CLIENT, DIMENSIONS, load_dimension
from stowline.plans.retail.facts import FACTS
from stowline.plans.retail.identity import identity_groups
from stowline.plans.retail.lineage import order_trace
from stowline.plans.retail.reports import monthly_sales
from stowline.plans.retail.stage import (
    LOADED_FILES,
    DeliveryError,
    delivery_folder,
    load_stage,
)
from stowline.sources.csv_files import write_csv
from stowline.sources.store import Store
from stowline.specifications import get_specification
from tests import by_hand
from tests.awkward_data import BATCH_DATES, TEXTS
from tests.comparison import assert_table_matches
from tests.plans import get_executed_plan
from tests.tables import to_multiset, read_rows, write_tables

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)
# Synthetic shop data. The second delivery contains name changes, a price change and corrections.
SHOP = {
    "stage_clients": [
        (5, "ann", None, None, None, JANUARY),
        (5, "anna", None, None, None, APRIL),
        (2, "bo", None, None, None, APRIL),
    ],
    "stage_products": [
        (1, "tea", "Food", Decimal("2.50"), JANUARY),
        (1, "chai", "Food", Decimal("3.00"), APRIL),
    ],
    "stage_warehouses": [
        (1, "north", 10, JANUARY),
        (2, "west", 1, JANUARY),
        (2, "south", 1, APRIL),
    ],
    "stage_orders": [
        (9, 5, 1, "2023-12-30", 3, JANUARY),
        (9, 5, 1, "2023-12-31", 3, APRIL),
        (4, 77, 1, "2023-12-31", 1, APRIL),
    ],
}
STOCK = [(1, "count", 1, None, date(2023, 12, 30), 8, 0, None)]


def write_shop_as_of(folder: Path, as_of_date: date) -> str:
    tables = {
        name: [row for row in rows if row[-1] <= as_of_date]
        for name, rows in SHOP.items()
    }
    return write_tables(folder, **tables, stage_stock=STOCK)


def snapshot_store(store: Store) -> dict:
    return {name: to_multiset(store.read(name)) for name in store.table_names}


def test_staging_tables_match_delivered_data(spark, awkward_dir, tmp_path):
    for entity in ENTITIES:
        write_csv(
            entity.read(spark, awkward_dir),
            f"{tmp_path}/in/{entity.table}",
            "batch_date",
        )
    stage_store = load_stage(spark, f"{tmp_path}/in", f"{tmp_path}/stage")
    for entity in ENTITIES:
        assert to_multiset(stage_store.read(entity.table)) == to_multiset(
            read_rows(awkward_dir, entity.table)
        )
    batch_df = filter_by_batch_dates(stage_store.read("stage_orders"), BATCH_DATES[:1])
    assert re.search(
        r"PartitionFilters: \[[^\]]*batch_date", get_executed_plan(batch_df)
    )


def test_invalid_delivery_rolls_back_and_restart_skips_loaded_deliveries(
    spark, tmp_path
):
    def write_delivery(batch_date: date, records: str) -> None:
        folder = Path(delivery_folder(str(tmp_path), "stage_warehouses", batch_date))
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "part.csv").write_text(f"a,b,c\n{records}")

    write_delivery(JANUARY, "1,north,10\n")
    write_delivery(APRIL, "2,south,20\n3,west,many\n")
    with pytest.raises(DeliveryError, match=str(APRIL)):
        load_stage(spark, str(tmp_path), f"{tmp_path}/stage")
    january_rows = [(1, "north", 10, JANUARY)]
    assert to_multiset(
        Store(spark, f"{tmp_path}/stage").read("stage_warehouses")
    ) == to_multiset(january_rows)

    write_delivery(JANUARY, "never read again\n")
    write_delivery(APRIL, "2,south,20\n")
    stage_store = load_stage(spark, str(tmp_path), f"{tmp_path}/stage")
    assert to_multiset(stage_store.read("stage_warehouses")) == to_multiset(
        [*january_rows, (2, "south", 20, APRIL)]
    )


def test_new_file_for_loaded_batch_date_is_appended_once(spark, tmp_path):
    folder = Path(delivery_folder(str(tmp_path), "stage_warehouses", JANUARY))
    folder.mkdir(parents=True)
    for name in ("first.csv", "second [1] {a} *%20.csv", "first.csv"):
        (folder / name).write_text("a,b,c\n1,north,10\n")
        stage_store = load_stage(spark, str(tmp_path), f"{tmp_path}/stage")
    assert to_multiset(stage_store.read("stage_warehouses")) == {
        (1, "north", 10, JANUARY): 2
    }
    assert stage_store.read(LOADED_FILES).count() == 2


def test_large_multiline_csv_is_split_across_tasks(
    spark, many_partitions, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    texts = [*(text for text in TEXTS if text), '"\n1,"x",2\n"', "long\r\n" * 2000]
    rows = [(n, texts[n % 97 % len(texts)], n) for n in range(120)]
    folder = Path(delivery_folder(str(tmp_path), "stage_warehouses", JANUARY))
    folder.mkdir(parents=True)
    with open(folder / "large.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("a", "two\nlines", "c"), *rows])
    staged_df = load_stage(spark, str(tmp_path), f"{tmp_path}/stage").read(
        "stage_warehouses"
    )
    assert (
        to_multiset(staged_df.drop("batch_date")) == to_multiset(rows)
        and len(staged_df.inputFiles()) > 4
    )


def test_missing_input_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_stage(spark, f"{tmp_path}/mistyped", f"{tmp_path}/stage")


def test_incremental_vault_load_matches_full_load(spark, awkward_dir, tmp_path):
    full_vault = vault.load_vault(spark, awkward_dir, f"{tmp_path}/once")
    for batch_date in [*BATCH_DATES, BATCH_DATES[-1]]:
        incremental_vault = vault.load_vault(
            spark, awkward_dir, f"{tmp_path}/steps", through=batch_date
        )
    assert len(full_vault.table_names) == 12
    assert snapshot_store(incremental_vault) == snapshot_store(full_vault)


def test_vault_rejects_backdated_delivery(spark, tmp_path):
    april_dir = write_tables(tmp_path / "late", stage_clients=SHOP["stage_clients"][1:])
    vault.load_vault(spark, april_dir, f"{tmp_path}/vault")
    with pytest.raises(ValueError, match="clients delivery of 2024-01-01 is older"):
        vault.load_vault(
            spark, write_shop_as_of(tmp_path / "all", APRIL), f"{tmp_path}/vault"
        )


def test_late_rows_in_latest_delivery_are_excluded_from_star_until_vault_load(
    spark, tmp_path
):
    def write_stage(name: str, *extra_orders: tuple) -> str:
        return write_tables(
            tmp_path / name,
            **{**SHOP, "stage_orders": [*SHOP["stage_orders"], *extra_orders]},
        )

    vault_dir = f"{tmp_path}/vault"
    vault.load_vault(spark, write_stage("first"), vault_dir)
    updated_stage_dir = write_stage(
        "grown", (8, 5, 1, "2024-02-02", 1, APRIL), (4, 78, 1, "2024-03-03", 1, APRIL)
    )
    stale_star = star.load_star(spark, updated_stage_dir, vault_dir, f"{tmp_path}/star")
    last_day = date(2023, 12, 31)
    assert to_multiset(stale_star.read("dim_order").drop("orderkey")) == to_multiset(
        [(9, last_day), (4, last_day)]
    )
    assert to_multiset(stale_star.read("dim_date").select("datevalue")) == to_multiset(
        [(last_day,)]
    )
    assert to_multiset(
        stale_star.read("fact_sales").select("orderid", "yearmonth")
    ) == {(9, 202312): 2}
    december_df = stale_star.read("fact_sales").filter("yearmonth = 202312")
    assert re.search(
        r"PartitionFilters: \[[^\]]*yearmonth", get_executed_plan(december_df)
    )

    updated_vault = vault.load_vault(spark, updated_stage_dir, vault_dir)
    assert snapshot_store(updated_vault) == snapshot_store(
        vault.load_vault(spark, updated_stage_dir, f"{tmp_path}/fresh")
    )
    with pytest.raises(ValueError, match="orders delivery of 2024-01-01"):
        vault.load_vault(
            spark, write_stage("older", (7, 5, 1, "2024-01-01", 1, JANUARY)), vault_dir
        )


def test_order_trace_of_lagging_vault_matches_load_without_latest_delivery(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_rows(awkward_dir, name)
        for name in ("stage_stock", "stage_activities")
    }
    for entity in ENTITIES:
        tables[entity.table] = [
            row
            for row in read_rows(awkward_dir, entity.table)
            if row[-1] < BATCH_DATES[-1]
        ]
    actual = queries.traced_orders(spark, awkward_dir).toArrow()
    assert_table_matches(
        actual, get_specification(order_trace), write_tables(tmp_path, **tables)
    )


def test_integrity_report_counts_invalid_foreign_keys_and_duplicate_keys(
    spark, tmp_path
):
    corrupt_store = Store(spark, str(tmp_path))
    for dimension in DIMENSIONS:
        corrupt_store.replace(
            dimension.name,
            spark.sql(f"SELECT 1L {dimension.key}, 1 {dimension.natural}"),
        )
    for fact in FACTS:
        foreign_keys = (
            f"if(id = {n}, NULL, 1 + id DIV 9) AS {role.key}"
            for n, role in enumerate(fact.roles)
        )
        measures = (f"1 AS {name}" for name in (fact.quantity, fact.amount) if name)
        corrupt_store.replace(
            fact.name,
            spark.range(10).selectExpr(
                f"id % 8 AS {fact.key}", *foreign_keys, *measures
            ),
        )
    report_df = (
        star.integrity_report(corrupt_store)
        .filter("row_count > 1")
        .drop("total_quantity", "total_amount")
    )
    assert to_multiset(report_df) == to_multiset(
        [(fact.name, 10, 8, len(fact.roles) + 1) for fact in FACTS]
    )


def test_star_reload_preserves_surrogate_keys_and_restates_facts(spark, tmp_path):
    def load_as_of(batch_date: date) -> Store:
        stage_dir = write_shop_as_of(tmp_path / str(batch_date), batch_date)
        vault.load_vault(spark, stage_dir, f"{tmp_path}/vault")
        return star.load_star(spark, stage_dir, f"{tmp_path}/vault", f"{tmp_path}/star")

    january_star = load_as_of(JANUARY)
    assert to_multiset(january_star.read("fact_sales").select("salesamount")) == {
        (Decimal("7.50"),): 2
    }
    assert january_star.read("fact_inventory").count() == 1

    april_star = load_as_of(APRIL)
    assert to_multiset(april_star.read("dim_client")) == to_multiset(
        [(1, 5, "Anna", None), (2, 2, "Bo", None)]
    )
    assert to_multiset(april_star.read("dim_product")) == to_multiset(
        [(1, 1, "Chai", "food")]
    )
    assert to_multiset(april_star.read("dim_warehouse")) == to_multiset(
        [(1, 1, "North"), (2, 2, "South")]
    )
    last_day = date(2023, 12, 31)
    assert to_multiset(april_star.read("dim_order")) == to_multiset(
        [(1, 9, last_day), (2, 4, last_day)]
    )
    assert to_multiset(
        april_star.read("dim_date").select("datekey", "day")
    ) == to_multiset([(1, 30), (2, 31)])
    assert april_star.read("fact_inventory").isEmpty()
    assert to_multiset(monthly_sales(april_star)) == to_multiset(
        (2023, 12, warehouse_id, "food", region, 1, 1, 3, Decimal("9.00"))
        for warehouse_id, region in ((1, "North"), (2, "South"))
    )
    unknown_targets_df = Store(spark, f"{tmp_path}/vault").read(
        vault.UNKNOWN_LINK_TARGETS
    )
    assert to_multiset(unknown_targets_df) == to_multiset(
        [("link_order_client", 77, 1, 4, datetime(2024, 4, 1))]
    )


def test_reloaded_dimension_is_read_without_shuffle(spark, tmp_path):
    star_store = Store(spark, f"{tmp_path}/star")
    for batch_date in (JANUARY, APRIL):
        load_dimension(
            star_store,
            CurrentState(
                spark, write_shop_as_of(tmp_path / str(batch_date), batch_date)
            ),
            CLIENT,
        )
    clients_df = star_store.read(CLIENT.name)
    assert "Exchange" not in get_executed_plan(clients_df)
    assert to_multiset(clients_df) == to_multiset(
        [(1, 5, "Anna", None), (2, 2, "Bo", None)]
    )


def test_pipeline_stops_at_failed_layer_and_resumes_from_it(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped")

    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    warehouse.generate_input(spark, input_dir, JANUARY, orders=20)
    warehouse.generate_input(spark, input_dir, APRIL, orders=40)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(vault, "assign_products", fail)
        warehouse.run_warehouse(spark, input_dir, output_dir)
    assert "summary" in Store(spark, f"{output_dir}/audit")
    assert not Store(spark, f"{output_dir}/vault").table_names
    assert not Store(spark, f"{output_dir}/star").table_names

    monkeypatch.setattr(warehouse, "load_stage", fail)
    monkeypatch.setattr(warehouse, "audit_stage", fail)
    assert (
        warehouse.run_warehouse(spark, input_dir, output_dir).read("fact_sales").count()
        == 4000
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_identity_groups_link_clients_transitively_by_shared_contacts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    clients_by_identifier = defaultdict(set)
    for client_id, _, email, phone, _, _ in read_rows(data_dir, "stage_clients"):
        if client_id is not None:
            clients_by_identifier[client_id].add(client_id)
            if len(digits := re.sub("[^0-9]", "", phone or "")) == 11:
                clients_by_identifier[re.sub("^7", "8", digits)].add(client_id)
            if re.fullmatch(EMAIL_PATTERN, email or ""):
                clients_by_identifier[email.lower()].add(client_id)
    groups = by_hand.merge_overlapping_sets(list(clients_by_identifier.values()))
    expected = [
        (client_id, min(group), len(group)) for group in groups for client_id in group
    ]
    assert to_multiset(identity_groups(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_distinct_key_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    staged_rows = {
        entity.table: read_rows(data_dir, entity.table) for entity in ENTITIES
    }
    estimates = key_growth(spark, data_dir).collect()
    assert len(estimates) == sum(
        len({row[-1] for row in rows}) for rows in staged_rows.values()
    )
    for table, batch_date, row_count, batch_estimate, cumulative_estimate in estimates:
        batch_keys = [row[0] for row in staged_rows[table] if row[-1] == batch_date]
        cumulative_keys = {
            row[0] for row in staged_rows[table] if row[-1] <= batch_date
        }
        assert row_count == len(batch_keys)
        assert batch_estimate == pytest.approx(len(set(batch_keys) - {None}), rel=0.05)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_keys - {None}), rel=0.05
        )


def test_key_growth_reports_zero_keys_when_all_ids_are_null(spark, tmp_path):
    data_dir = write_tables(tmp_path, stage_warehouses=[(None, "north", 1, JANUARY)])
    assert to_multiset(key_growth(spark, data_dir)) == to_multiset(
        [("stage_warehouses", JANUARY, 1, 0, 0)]
    )
