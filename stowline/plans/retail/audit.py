"""Data quality audits of the retail stage. Findings never modify data or block a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
)

from stowline.functions.contacts import TRUNK_PREFIX, has_phone_length, is_email
from stowline.operators import quality
from stowline.operators.changes import union_all
from stowline.operators.quality import max_length, max_precision, not_null, unique
from stowline.plans.retail.cleansing import (
    CLIENTS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    WAREHOUSES,
    Entity,
)
from stowline.runtime import run_concurrently
from stowline.sources.store import Store
from stowline.sources.tables import read_table

# Uniqueness, not-null and column size constraints of the warehouse tables.
CONSTRAINTS = {
    "clients": (
        not_null("client_id"),
        unique("client_id", per=["start_date"]),
        max_length("name", 100),
        max_length("email", 100),
        max_length("phone", 15),
        max_length("region", 50),
    ),
    "products": (
        not_null("product_id"),
        unique("product_id", per=["start_date"]),
        max_length("name", 100),
        max_length("category", 50),
    ),
    "warehouses": (
        not_null("region"),
        unique("warehouse_id", per=["start_date"]),
        max_length("region", 50),
        max_precision("capacity", 10, 2),
    ),
    "orders": (not_null("client_id"), unique("order_id", per=["start_date"])),
    "activities": (
        max_length("activity_type", 50),
        max_length("activity_details", 200),
    ),
}
# (child table, column, parent entity)
FOREIGN_KEYS = (
    ("stage_orders", "client_id", CLIENTS),
    ("stage_orders", "product_id", PRODUCTS),
    ("stage_stock", "product_id", PRODUCTS),
    ("stage_stock", "warehouse_id", WAREHOUSES),
    ("stage_stock", "destination_warehouse_id", WAREHOUSES),
    ("stage_activities", "order_id", ORDERS),
)
# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_stage(
    spark: SparkSession, stage_location: str, report_location: str
) -> Store:
    """Write the ``summary``, ``repeated_keys`` and ``invalid_contacts`` audit tables."""
    findings = {
        "summary": stage_summary(spark, stage_location),
        "repeated_keys": repeated_keys(spark, stage_location),
        "invalid_contacts": invalid_contacts(spark, stage_location),
    }
    report = Store(spark, report_location)
    with report.transaction():
        run_concurrently(
            spark, (partial(report.replace, *finding) for finding in findings.items())
        )
    return report


def stage_summary(spark: SparkSession, stage_location: str) -> DataFrame:
    """Count each stage table's null-id, invalid and valid rows, and the ids that reach the hub."""
    return union_all([_reconcile(e, e.read(spark, stage_location)) for e in ENTITIES])


def _reconcile(entity: Entity, staged: DataFrame) -> DataFrame:
    batch_counts = (
        entity.converted(staged)
        .groupBy(col(entity.key).alias("id"), "batch_date")
        .agg(
            expr("count(*) AS staged"),
            expr(f"count_if({entity.key} IS NOT NULL AND {entity.is_usable}) AS valid"),
        )
    )
    id_counts = batch_counts.groupBy("id").agg(
        expr("sum(staged) AS staged"),
        expr("sum(valid) AS valid"),
        expr("max(staged) > 1 AS repeated"),
    )
    return id_counts.selectExpr(
        f"'{entity.table}' AS table_name",
        "coalesce(sum(staged), 0) AS stage_rows",
        "coalesce(sum(staged) FILTER (WHERE id IS NULL), 0) AS null_id_rows",
        "coalesce(sum(staged - valid) FILTER (WHERE id IS NOT NULL), 0) AS invalid_rows",
        "coalesce(sum(valid), 0) AS valid_rows",
        "count_if(id IS NOT NULL AND repeated) AS repeated_ids",
        "count_if(valid > 0) AS hub_rows",
        "count_if(id IS NOT NULL AND valid = 0) AS lost_ids",
    )


def row_counts(spark: SparkSession, stage_location: str, vault: Store) -> DataFrame:
    """Count the rows in each stage table and its hub, for reconciliation with ``stage_summary``."""
    counts = (
        df.selectExpr(
            f"'{entity.name}' AS entity", f"'{layer}' AS layer", "count(*) AS row_count"
        )
        for entity in ENTITIES
        for layer, df in (
            ("stage", entity.read(spark, stage_location)),
            ("hub", vault.read(entity.hub)),
        )
    )
    return union_all(counts)


def repeated_keys(spark: SparkSession, stage_location: str) -> DataFrame:
    """Find duplicate ids within a batch. Multiple ``variants`` indicate conflicting rows."""
    duplicate_dfs = (
        quality.find_duplicate_keys(
            entity.read(spark, stage_location), ["batch_date", entity.key]
        )
        .withColumnRenamed(entity.key, "business_id")
        .selectExpr(f"'{entity.table}' AS table_name", "*")
        for entity in ENTITIES
    )
    return union_all(duplicate_dfs)


def invalid_contacts(spark: SparkSession, stage_location: str) -> DataFrame:
    """Return staged clients whose raw phone, email or id is invalid, with one flag per rule."""
    failures = {
        "bad_phone_length": ~has_phone_length("phone"),
        "bad_phone_prefix": ~col("phone").startswith(TRUNK_PREFIX),
        "bad_email": ~is_email("email"),
        "missing_id": isnull("client_id"),
    }
    flags = {name: coalesce(failed, lit(False)) for name, failed in failures.items()}
    return (
        CLIENTS.read(spark, stage_location)
        .withColumns(flags)
        .filter(" OR ".join(flags))
    )


def broken_row_rules(spark: SparkSession, stage_location: str) -> DataFrame:
    """List each staged row's cleansing rule violations, to explain why rows were dropped.

    Products are revalidated after cleansing. Any ``cleansed_products`` violation means that the
    cleansing step itself lets a null name, category or price through.
    """

    def find_violations(table: str, entity: Entity, df: DataFrame) -> DataFrame:
        rules = {name: expr(condition) for name, condition in entity.faults.items()}
        rules["id_null"] = isnull(entity.key)
        if entity is CLIENTS:
            rules["phone_length"] = ~has_phone_length("phone")
        return quality.find_rule_violations(df, rules).selectExpr(
            f"'{table}' AS table_name", f"{entity.key} AS row_id", "batch_date", "rule"
        )

    violation_dfs = [
        find_violations(e.table, e, e.converted(e.read(spark, stage_location)))
        for e in ENTITIES
    ]
    cleansed = PRODUCTS.normalised(PRODUCTS.valid(PRODUCTS.read(spark, stage_location)))
    return union_all(
        [*violation_dfs, find_violations("cleansed_products", PRODUCTS, cleansed)]
    )


def constraint_report(spark: SparkSession, stage_location: str) -> DataFrame:
    """Count the cleansed rows that would violate each of the warehouse's ``CONSTRAINTS``."""
    tables = {e.name: e.cleansed(e.read(spark, stage_location)) for e in ENTITIES}
    tables["activities"] = read_table(spark, stage_location, "stage_activities")
    counts = (
        quality.count_constraint_violations(df, CONSTRAINTS[name]).withColumn(
            "entity", lit(name)
        )
        for name, df in tables.items()
    )
    return union_all(counts).select("entity", "column_name", "rule", "violations")


def orphan_report(spark: SparkSession, stage_location: str) -> DataFrame:
    """Find ids in the ``FOREIGN_KEYS`` columns that have no valid parent row in any batch."""
    orphan_dfs = []
    for table, column, parent in FOREIGN_KEYS:
        parent_ids = parent.valid(parent.read(spark, stage_location)).select(parent.key)
        orphans = quality.find_orphan_keys(
            read_table(spark, stage_location, table), column, parent_ids
        )
        orphan_dfs.append(orphans.selectExpr(f"'{table}' AS table_name", "*"))
    return union_all(orphan_dfs)


def key_growth(spark: SparkSession, stage_location: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct id counts as a cheap check on hub growth.

    Only one small HyperLogLog sketch per task and batch is shuffled.
    """
    id_dfs = (
        entity.read(spark, stage_location).selectExpr(
            f"'{entity.table}' AS table_name", "batch_date", f"{entity.key} AS id"
        )
        for entity in ENTITIES
    )
    sketches = (
        union_all(id_dfs)
        .groupBy("table_name", "batch_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _SKETCH_BITS).alias("ids"),
        )
    )
    cumulative_sketch = hll_union_agg("ids").over(
        Window.partitionBy("table_name").orderBy("batch_date")
    )
    return sketches.withColumns(
        {
            "batch_keys": hll_sketch_estimate("ids"),
            "keys_so_far": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("ids")
