"""Convenience entry points that run the retail jobs on a directory of input tables.

Each runs its job in a new scratch location and returns the output table. Jobs that merge into an
existing table load the backlog first and then the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, localtimestamp
from pyspark.sql.types import StructType

from stowline.functions.literals import literal
from stowline.operators.changes import split_backlog_and_latest, union_all
from stowline.operators.defaults import DeclaredColumn, declared_schema, with_defaults
from stowline.plans.care import reports as care_reports
from stowline.plans.retail import audit, dimensions, facts, lineage, star, vault
from stowline.plans.retail.cleansing import (
    CLIENTS,
    ENTITIES,
    OPEN_END,
    ORDERS,
    PRODUCTS,
    RECORD_SOURCE,
    WAREHOUSES,
    Entity,
)
from stowline.plans.retail.current import CurrentState
from stowline.runtime import run_concurrently, new_scratch_folder
from stowline.sources.csv_files import read_csv
from stowline.sources.exports import export_csv, read_with_positions, write_sorted
from stowline.sources.store import Store, create_scratch_store
from stowline.sources.synthetic import SyntheticShop
from stowline.sources.work_tables import WorkTables

_SHOP_COLUMNS = """
    table_name string, id bigint, name string, email string, phone string, region string,
    category string, price decimal(10,2), client_id bigint, product_id bigint, order_date string,
    quantity int, capacity int
"""


def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged clients, with name, email, phone and region normalised."""
    return _read_cleansed(spark, data_dir, CLIENTS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised staged products that have a name, a category and a non-negative price."""
    return _read_cleansed(spark, data_dir, PRODUCTS)


def clean_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised staged warehouses that have an id and a positive capacity."""
    return _read_cleansed(spark, data_dir, WAREHOUSES)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged orders, with ``order_date`` parsed as a date."""
    return _read_cleansed(spark, data_dir, ORDERS).drop("quantity")


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging audit summary, which reconciles each table's rows with its hub."""
    return audit.audit_stage(spark, data_dir, new_scratch_folder(spark, "audit")).read(
        "summary"
    )


def all_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys across the retail and home-care tables."""
    retail_orphans_df = audit.orphan_report(spark, data_dir)
    return retail_orphans_df.unionByName(care_reports.orphan_report(spark, data_dir))


def hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four hubs and return one row per hub and business key, with its first load date."""
    loads = [(entity, partial(vault.load_hub, entity=entity)) for entity in ENTITIES]
    store = _run_loads_sequentially(spark, data_dir, loads)
    hub_dfs = (
        store.read(entity.hub).selectExpr(
            f"'{entity.hub}' AS hub",
            f"{entity.key} AS business_id",
            "load_date",
            "record_source",
        )
        for entity in ENTITIES
    )
    return union_all(hub_dfs)


def stage_and_hub_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hubs and return the row counts of each staging table and its hub."""
    with create_scratch_store(spark, "vault").transaction() as store:
        loads = (
            partial(vault.load_hub, store, entity, entity.read(spark, data_dir))
            for entity in ENTITIES
        )
        run_concurrently(spark, loads)
    return audit.row_counts(spark, data_dir, store)


def order_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order-product and order-client link tables and return their rows."""
    loads = [
        (ORDERS, partial(vault.load_order_link, link=link))
        for link in vault.ORDER_LINKS
    ]
    store = _run_loads_sequentially(spark, data_dir, loads)
    link_dfs = (
        store.read(link)
        .withColumnRenamed(target.key, "linked_id")
        .selectExpr(f"'{link}' AS link_name", "*")
        for link, target in vault.ORDER_LINKS.items()
    )
    return union_all(link_dfs)


def client_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each client's cleansed name, email, phone and region."""
    return _build_satellite(spark, data_dir, CLIENTS)


def product_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each product's cleansed name, category and price."""
    return _build_satellite(spark, data_dir, PRODUCTS)


def warehouse_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each warehouse's cleansed region and capacity."""
    return _build_satellite(spark, data_dir, WAREHOUSES)


def order_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each order's date."""
    return _build_satellite(spark, data_dir, ORDERS)


def product_warehouse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-to-warehouse allocation."""
    allocation_df = CurrentState(spark, data_dir).allocation()
    return allocation_df.withColumn("record_source", lit(RECORD_SOURCE))


def vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full vault and report what each batch added to each table."""
    return vault.summarize_loads(
        vault.load_vault(spark, data_dir, new_scratch_folder(spark, "vault"))
    )


def unknown_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault and return linked clients and products that are missing from their hubs."""
    vault_store = vault.load_vault(spark, data_dir, new_scratch_folder(spark, "vault"))
    return vault_store.read(vault.UNKNOWN_LINK_TARGETS)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per distinct order date."""
    return _build_dimension(spark, data_dir, dimensions.DATE)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with each product's current name and category."""
    return _build_dimension(spark, data_dir, dimensions.PRODUCT)


def client_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension, with each client's current name and email."""
    return _build_dimension(spark, data_dir, dimensions.CLIENT)


def warehouse_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse dimension, with each warehouse's current region."""
    return _build_dimension(spark, data_dir, dimensions.WAREHOUSE)


def order_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension, with current dates and consecutive keys ordered by first batch."""
    return _build_dimension(spark, data_dir, dimensions.ORDER)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the sales amount per current order and warehouse stocking its product."""
    keys = ("saleskey", "orderid", "warehouseid", "datevalue", "productid", "clientid")
    return _build_fact(spark, data_dir, facts.SALES).select(
        *keys, "salesamount", "quantity"
    )


def inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock counts whose product, warehouse and date exist in the dimensions."""
    return _build_fact(spark, data_dir, facts.INVENTORY)


def movement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers whose product, date, source and destination exist in the dimensions."""
    return _build_fact(spark, data_dir, facts.MOVEMENTS)


def activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities that join to a current order whose client exists in the dimension."""
    keys = ("activitykey", "datevalue", "clientid", "orderid")
    return _build_fact(spark, data_dir, facts.ACTIVITIES).select(
        *keys, "activitytype", "activitydetails"
    )


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault, build the star schema from it and return the integrity report."""
    vault_store = vault.load_vault(spark, data_dir, new_scratch_folder(spark, "vault"))
    star_location = new_scratch_folder(spark, "star")
    return star.load_star(spark, data_dir, vault_store.location, star_location).read(
        star.INTEGRITY
    )


def traced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from a vault one batch behind staging and return the order lineage."""
    batch_dates = sorted(
        {batch.batch_date for batch in vault.count_staged_rows(spark, data_dir)}
    )
    cutoff_date = max(batch_dates[:-1], default=date.min)
    vault_store = vault.load_vault(
        spark, data_dir, new_scratch_folder(spark, "vault"), cutoff_date
    )
    star_store = star.load_star(
        spark, data_dir, vault_store.location, new_scratch_folder(spark, "star")
    )
    return lineage.order_trace(vault_store, star_store)


def generated_shop(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 1)
) -> DataFrame:
    """Write four synthetic tables, sized to match staging, to CSV and return their union."""
    entities = (CLIENTS, PRODUCTS, ORDERS, WAREHOUSES)
    shop = SyntheticShop(
        *(max(1, entity.read(spark, data_dir).count()) for entity in entities)
    )
    output_dir = new_scratch_folder(spark, "shop")
    shop.export(spark, day, output_dir)
    exported_df = union_all(
        read_csv(
            spark,
            f"{output_dir}/{entity.table}",
            entity.read(spark, data_dir).schema[:-1],
            False,
        )
        .withColumnRenamed(entity.key, "id")
        .withColumn("table_name", lit(entity.name))
        .to(StructType.fromDDL(_SHOP_COLUMNS))
        for entity in entities
    )
    return exported_df.withColumn("order_date", col("order_date").cast("date"))


def exported_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four staging tables as CSV and read the client files back."""
    tables = {entity.table: entity.read(spark, data_dir) for entity in ENTITIES}
    output_dir = new_scratch_folder(spark, "export")
    export_csv(spark, tables, output_dir)
    return read_csv(
        spark, f"{output_dir}/{CLIENTS.table}", tables[CLIENTS.table].schema
    )


def sorted_order_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged orders sorted by id and return each id's first position and row count."""
    output_dir = new_scratch_folder(spark, "sorted")
    write_sorted(ORDERS.read(spark, data_dir), ORDERS.key, output_dir)
    return (
        read_with_positions(spark, output_dir)
        .groupBy(ORDERS.key)
        .agg(F.min("position").alias("first_position"), count("*").alias("row_count"))
        .select("first_position", ORDERS.key, "row_count")
    )


def clients_appended_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a column subset of each client batch to a wider table, with defaults for the rest."""
    clients_df = CLIENTS.valid(CLIENTS.read(spark, data_dir))
    batch_dates = sorted(
        day for (day,) in clients_df.select("batch_date").distinct().collect()
    )

    def append_batch(day: date) -> None:
        batch_df = clients_df.where(col("batch_date") == literal(day)).select(
            lit(RECORD_SOURCE).alias("record_source"), "region", "name", "client_id"
        )
        store.append(
            "clients", with_defaults(batch_df, _client_column_definitions(literal(day)))
        )

    with create_scratch_store(spark, "clients").transaction() as store:
        store.create(
            "clients", declared_schema(_client_column_definitions(localtimestamp()))
        )
        run_concurrently(spark, (partial(append_batch, day) for day in batch_dates))
    return store.read("clients")


def rebuilt_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, create, truncate and reload an orders work table, then drop ``client_id`` from it."""
    orders_df = ORDERS.read(spark, data_dir)
    work_tables = WorkTables(spark)
    work_tables.drop("orders")
    work_tables.create("orders", orders_df)
    work_tables.truncate("orders")
    work_tables.append("orders", orders_df)
    work_tables.drop_column("orders", "client_id")
    return work_tables.read("orders")


def _client_column_definitions(load_time: Column) -> tuple[DeclaredColumn, ...]:
    return (
        DeclaredColumn("client_id", "bigint", required=True),
        *(DeclaredColumn(name, "string") for name in CLIENTS.attributes),
        DeclaredColumn("start_date", "timestamp_ntz", default=load_time),
        DeclaredColumn("end_date", "string", default=lit(OPEN_END)),
        DeclaredColumn("load_date", "timestamp_ntz", default=load_time),
        DeclaredColumn("record_source", "string", required=True),
    )


def _read_cleansed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return _cast_end_date_to_string(entity.cleansed(entity.read(spark, data_dir)))


def _cast_end_date_to_string(df: DataFrame) -> DataFrame:
    """Cast ``end_date`` to a string.

    The ``OPEN_END`` sentinel is outside the timestamp range of pandas and many other clients.
    """
    return df.withColumn("end_date", col("end_date").cast("string"))


def _run_loads_sequentially(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[tuple[Entity, Callable[..., None]]],
) -> Store:
    def load_batches(entity: Entity, load_fn: Callable[..., None]) -> None:
        for staged_df in split_backlog_and_latest(
            entity.read(spark, data_dir), "batch_date"
        ):
            load_fn(store, staged=staged_df)

    with create_scratch_store(spark, "vault").transaction() as store:
        run_concurrently(
            spark, (partial(load_batches, *load_args) for load_args in loads)
        )
    return store


def _build_satellite(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    store = _run_loads_sequentially(
        spark, data_dir, [(entity, partial(vault.load_satellite, entity=entity))]
    )
    audit_columns = ("start_date", "end_date", "load_date", "record_source")
    satellite_df = _cast_end_date_to_string(vault.read_satellite(store, entity))
    return satellite_df.select(entity.key, *entity.attributes, *audit_columns)


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    with create_scratch_store(spark, "star").transaction() as store:
        dimensions.load_dimension(store, CurrentState(spark, data_dir), dimension)
    return store.read(dimension.name)


def _build_fact(spark: SparkSession, data_dir: str, fact: facts.Fact) -> DataFrame:
    with create_scratch_store(spark, "star").transaction() as store:
        star.load_facts(store, CurrentState(spark, data_dir), [fact])
    return facts.read_fact(store, fact).drop(facts.MONTH_COLUMN)
