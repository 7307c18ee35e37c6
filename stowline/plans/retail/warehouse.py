"""End-to-end retail warehouse pipeline: stage, audit, vault and star."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from stowline.plans.layers import run_layers
from stowline.plans.retail.audit import audit_stage
from stowline.plans.retail.stage import delivery_folder, load_stage
from stowline.plans.retail.star import load_star
from stowline.plans.retail.vault import load_vault
from stowline.sources.csv_files import write_csv
from stowline.sources.store import Store
from stowline.sources.synthetic import SyntheticShop
from stowline.sources.tables import table_path


def run_warehouse(
    spark: SparkSession,
    input_folder: str,
    warehouse_location: str,
    feeds_location: str | None = None,
) -> Store:
    """Run the pipeline on the CSV deliveries under ``input_folder`` and return the star schema.

    Each layer is written to ``<warehouse_location>/<layer>`` and reads the output of upstream
    layers. The stock and activity feeds are Parquet tables at ``feeds_location``, which defaults
    to ``input_folder``. A restarted run resumes after the last completed layer.
    """
    stage_location, audit_location, vault_location, star_location, runs_location = (
        f"{warehouse_location}/{name}"
        for name in ("stage", "audit", "vault", "star", "runs")
    )
    layers = {
        "stage": partial(load_stage, spark, input_folder, stage_location),
        "audit": partial(audit_stage, spark, stage_location, audit_location),
        "vault": partial(load_vault, spark, stage_location, vault_location),
        "star": partial(
            load_star,
            spark,
            stage_location,
            vault_location,
            star_location,
            feeds_location or input_folder,
        ),
    }
    run_layers(Store(spark, runs_location), layers)
    return Store(spark, star_location)


def generate_input(
    spark: SparkSession,
    input_folder: str,
    day: date,
    orders: int = 10_000,
    seed: int = 0,
) -> None:
    """Write a synthetic delivery and feeds for ``day`` as sample pipeline input."""
    shop = SyntheticShop(max(1, orders // 10), max(1, orders // 20), orders, seed=seed)
    for table, df in shop.tables(spark, day).items():
        write_csv(df, delivery_folder(input_folder, table, day))
    for table, generate_feed in (
        ("stage_stock", shop.stock),
        ("stage_activities", shop.activities),
    ):
        generate_feed(spark, day).write.mode("append").parquet(
            table_path(input_folder, table)
        )
