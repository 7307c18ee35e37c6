"""Daily home-care pipeline: load API calls into staging, then the warehouse, then the marts."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from stowline.operators.changes import get_max_value
from stowline.plans.care.entities import list_extract_dates
from stowline.plans.care.marts import load_marts
from stowline.plans.care.stage import load_calls
from stowline.plans.care.warehouse import FACT, load_warehouse
from stowline.plans.layers import run_layers
from stowline.sources.store import Store
from stowline.sources.tables import read_table


def run_day(
    spark: SparkSession,
    source_location: str,
    location: str,
    report_date: date | None = None,
) -> Store:
    """Run the three layers under ``location``, and return the warehouse with its marts.

    A new warehouse is first backfilled from the extracts at ``source_location``. ``report_date``
    defaults to the day after the latest extract or API call. A restarted run resumes after the last
    completed layer.
    """
    report_date = report_date or _day_after_inputs(spark, source_location)
    stage_path = f"{location}/stage"
    warehouse_path = f"{location}/warehouse"
    if FACT not in Store(spark, warehouse_path):
        load_warehouse(
            spark, report_date - timedelta(days=1), source_location, warehouse_path
        )
    layers = {
        "stage": partial(load_calls, spark, source_location, stage_path),
        "warehouse": partial(
            load_warehouse, spark, report_date, stage_path, warehouse_path
        ),
        "marts": partial(load_marts, spark, [report_date], warehouse_path),
    }
    run_layers(
        Store(spark, f"{location}/runs"), layers, run_name=report_date.isoformat()
    )
    return Store(spark, warehouse_path)


def _day_after_inputs(spark: SparkSession, source_location: str) -> date:
    calls = read_table(spark, source_location, "api_calls").selectExpr(
        "date(called_at) AS day"
    )
    input_dates = [
        *list_extract_dates(spark, source_location),
        get_max_value(calls, "day"),
    ]
    return max(filter(None, input_dates), default=date.min) + timedelta(days=1)
