"""The Data Vault layer: hubs for business keys, satellites for attribute history, and links."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from stowline.functions.dates import day_start
from stowline.functions.literals import literal
from stowline.operators.allocation import allocate
from stowline.operators.changes import greatest_per_key, union_all, filter_new_rows
from stowline.operators.history import (
    derive_new_versions,
    get_current_versions,
    with_end_dates,
)
from stowline.plans.retail.cleansing import (
    CLIENTS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    WAREHOUSES,
    Entity,
    filter_by_batch_dates,
    load_metadata_columns,
    open_end_date,
)
from stowline.runtime import run_concurrently
from stowline.sources.store import Store

ORDER_LINKS = {"link_order_product": PRODUCTS, "link_order_client": CLIENTS}
ALLOCATION = "link_product_warehouse"
UNKNOWN_LINK_TARGETS = "unknown_link_targets"


def load_vault(
    spark: SparkSession,
    stage_location: str,
    vault_location: str,
    through: date = date.max,
) -> Store:
    """Incrementally load staged deliveries dated on or before ``through`` into the vault.

    All pending deliveries are loaded in one pass, with the same result as loading them one at a
    time. An entity's latest loaded delivery is reloaded if it has new rows. Late-arriving rows for
    earlier dates raise an error, because closed versions are immutable.
    """
    vault = Store(spark, vault_location)
    staged_dfs = {
        entity.name: entity.read(spark, stage_location) for entity in ENTITIES
    }
    pending = _get_pending_deliveries(
        vault, count_staged_rows(spark, stage_location), through
    )
    if ALLOCATION in vault and not any(pending.values()):
        return vault

    with vault.transaction():
        load_jobs = []
        # Submit orders first because they are by far the largest entity.
        for entity in reversed(ENTITIES):
            for batch_date in pending[entity.name].keys() & get_loaded_deliveries(
                vault, entity
            ):
                _roll_back_delivery(vault, entity, batch_date)
            pending_df = filter_by_batch_dates(
                staged_dfs[entity.name], pending[entity.name]
            )
            load_jobs += [
                partial(loader, vault, entity, pending_df)
                for loader in (load_satellite, load_hub)
            ]
            if entity is ORDERS:
                load_jobs += [
                    partial(load_order_link, vault, link, pending_df)
                    for link in ORDER_LINKS
                ]
            loaded_counts = vault.progress.setdefault(entity.name, {})
            loaded_counts.update(
                {
                    batch_date.isoformat(): count
                    for batch_date, count in pending[entity.name].items()
                }
            )
        run_concurrently(spark, load_jobs)
        run_concurrently(
            spark,
            [
                partial(_rebuild_allocation, vault),
                partial(_report_unknown_targets, vault),
            ],
        )
    return vault


def count_staged_rows(spark: SparkSession, stage_location: str) -> list[Row]:
    """Return (entity, batch_date, count) for each staged delivery."""
    batch_date_dfs = (
        entity.read(spark, stage_location).selectExpr(
            f"'{entity.name}' AS entity", "batch_date"
        )
        for entity in ENTITIES
    )
    return union_all(batch_date_dfs).groupBy("entity", "batch_date").count().collect()


def get_loaded_deliveries(vault: Store, entity: Entity) -> list[date]:
    """Return the batch dates of the entity's loaded deliveries, oldest first."""
    return sorted(map(date.fromisoformat, vault.progress.get(entity.name, {})))


def load_hub(vault: Store, entity: Entity, staged: DataFrame) -> None:
    """Insert new business keys into the hub, with their earliest batch date as the load date."""
    _insert_new_keys(vault, entity.hub, entity.valid(staged), [entity.key])


def load_order_link(vault: Store, link: str, staged: DataFrame) -> None:
    """Insert new key pairs into an ``ORDER_LINKS`` table. Corrected orders keep their old pairs."""
    target_key = ORDER_LINKS[link].key
    pairs_df = ORDERS.valid(staged).filter(f"{target_key} IS NOT NULL")
    _insert_new_keys(vault, link, pairs_df, [ORDERS.key, target_key])


def load_satellite(vault: Store, entity: Entity, staged: DataFrame) -> None:
    """Append a version for each new business key and each change in its cleansed attributes."""
    incoming_df = entity.per_delivery(staged).withColumn(
        "start_date", day_start("batch_date")
    )
    new_versions_df = derive_new_versions(
        vault.get(entity.satellite), incoming_df, entity.key, entity.attributes
    )
    vault.append(
        entity.satellite,
        new_versions_df.withColumns(load_metadata_columns(col("start_date"))),
    )


def read_satellite(vault: Store, entity: Entity) -> DataFrame:
    """Return the entity's versions with their validity intervals."""
    return with_end_dates(vault.read(entity.satellite), entity.key, open_end_date())


def read_current(vault: Store, entity: Entity) -> DataFrame:
    """Return the current version of each key, with its earliest start date as ``first_came``."""
    versions_df = vault.read(entity.satellite).drop("load_date", "record_source")
    return greatest_per_key(
        versions_df, [entity.key], ["version_no"], first_came=F.min("start_date")
    )


def assign_products(product_ids: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Assign each warehouse the first ``capacity`` products, ordered by id."""
    capacities_df = warehouses.select("warehouse_id", "capacity")
    assignments_df = allocate(
        product_ids.select("product_id"), ["product_id"], capacities_df
    )
    return assignments_df.select("product_id", "warehouse_id", "assignment_rank")


def summarize_loads(vault: Store) -> DataFrame:
    """Count added rows, closed versions and cumulative rows per table and delivery."""
    load_dfs = (
        vault.read(name).selectExpr(
            f"'{name}' AS table_name",
            "date(load_date) AS batch_date",
            (
                "version_no > 1 AS closes"
                if name.startswith("sat_")
                else "false AS closes"
            ),
        )
        for name in vault.table_names
        if name != UNKNOWN_LINK_TARGETS
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_date")
    return (
        union_all(load_dfs)
        .groupBy("table_name", "batch_date")
        .agg(F.count("*").alias("added_rows"), count_if("closes").alias("closed_rows"))
        .withColumn("total_rows", F.sum("added_rows").over(cumulative_window))
    )


def _get_pending_deliveries(
    vault: Store, staged_counts: list[Row], through: date
) -> dict[str, dict[date, int]]:
    """Return row counts by entity and date for deliveries that are new or whose count changed."""
    pending = {entity.name: {} for entity in ENTITIES}
    for name, batch_date, row_count in sorted(staged_counts):
        loaded_counts = vault.progress.get(name, {})
        if (
            batch_date > through
            or loaded_counts.get(batch_date.isoformat()) == row_count
        ):
            continue
        if loaded_counts and batch_date.isoformat() < max(loaded_counts):
            raise ValueError(
                f"The {name} delivery of {batch_date} is older than the loaded one of {max(loaded_counts)}, and "
                "has rows that the vault lacks. Closed versions never change: load a new vault."
            )
        pending[name][batch_date] = row_count
    return pending


def _roll_back_delivery(vault: Store, entity: Entity, batch_date: date) -> None:
    """Roll back the entity's latest delivery. Its tables are insert-only, so a filter suffices."""
    for name in (
        entity.hub,
        entity.satellite,
        *(ORDER_LINKS if entity is ORDERS else ()),
    ):
        vault.replace(
            name, vault.read(name).filter(to_date("load_date") < literal(batch_date))
        )


def _insert_new_keys(vault: Store, name: str, df: DataFrame, keys: list[str]) -> None:
    first_seen_df = df.groupBy(*keys).agg(F.min("batch_date").alias("load_date"))
    vault.insert_missing(
        name,
        first_seen_df.withColumns(load_metadata_columns(day_start("load_date"))),
        keys,
    )


def _rebuild_allocation(vault: Store) -> None:
    warehouses_df = get_current_versions(
        vault.read(WAREHOUSES.satellite), WAREHOUSES.key
    )
    latest_date = max(
        (day for entity in ENTITIES for day in get_loaded_deliveries(vault, entity)),
        default=None,
    )
    assignments_df = assign_products(vault.read(PRODUCTS.hub), warehouses_df)
    load_time = literal(latest_date).cast("timestamp_ntz")
    vault.replace(
        ALLOCATION, assignments_df.withColumns(load_metadata_columns(load_time))
    )


def _report_unknown_targets(vault: Store) -> None:
    """Report linked clients and products missing from their hubs. The orphan links are kept."""
    orphan_dfs = []
    for link, target in ORDER_LINKS.items():
        linked_keys_df = (
            vault.read(link)
            .groupBy(lit(link).alias("link_name"), target.key)
            .agg(
                F.count("*").alias("orders"),
                F.min(ORDERS.key).alias("first_order_id"),
                F.min("load_date").alias("first_load_date"),
            )
        )
        orphan_df = filter_new_rows(
            linked_keys_df, vault.read(target.hub), [target.key]
        )
        orphan_dfs.append(orphan_df.withColumnRenamed(target.key, "linked_id"))
    vault.replace(UNKNOWN_LINK_TARGETS, union_all(orphan_dfs))
