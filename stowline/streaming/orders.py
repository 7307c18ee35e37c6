"""Maintain current orders and daily totals, handling late, duplicate and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stowline.operators.changes import greatest_per_key
from stowline.plans.retail.cleansing import ORDERS
from stowline.runtime import materialize
from stowline.sources.store import Store
from stowline.sources.tables import read_stream
from stowline.streaming.runner import StreamOptions, run_stream
from stowline.streaming.totals import add_to_totals

CURRENT_ORDERS = "current_orders"
DAILY_ORDERS = "daily_orders"
_CLIENT_DAYS = "client_days"
_CLIENT_DAY_KEYS = ["order_date", "client_id"]


def track_daily_orders(
    spark: SparkSession,
    order_source: str,
    output_location: str,
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Maintain each order's latest row and the daily order, quantity and distinct client totals.

    A correction retracts the order's previous row from the totals. Rows may arrive out of order.
    """
    store = Store(spark, output_location)

    def process_batch(batch_df: DataFrame) -> None:
        deltas_df = _compute_daily_deltas(store, _upsert_orders(store, batch_df))
        add_to_totals(store, DAILY_ORDERS, deltas_df, ["order_date"])

    orders_df = read_stream(spark, order_source, ORDERS.table, pace.files_per_batch)
    return run_stream(ORDERS.valid(orders_df), store, "orders", process_batch, pace)


def _upsert_orders(store: Store, batch_df: DataFrame) -> DataFrame:
    """Upsert each order's latest row; return those with ``sign`` 1 and previous rows with -1."""
    keys = [ORDERS.key]
    previous_df = store.matching(CURRENT_ORDERS, batch_df, keys)
    if previous_df is None:
        store.upsert(
            CURRENT_ORDERS, greatest_per_key(batch_df, keys, ["batch_date"]), keys
        )
        return store.read(CURRENT_ORDERS).withColumn("sign", lit(1))
    previous_df = materialize(previous_df)
    latest_df = materialize(
        greatest_per_key(batch_df.unionByName(previous_df), keys, ["batch_date"])
    )
    store.upsert(CURRENT_ORDERS, latest_df, keys)
    return latest_df.withColumn("sign", lit(1)).unionByName(
        previous_df.withColumn("sign", lit(-1))
    )


def _compute_daily_deltas(store: Store, changelog_df: DataFrame) -> DataFrame:
    """Compute daily order, quantity and distinct client deltas from a signed changelog.

    A client counts toward a day while their net order count for it is positive, so the deltas are
    also persisted per client and day.
    """
    previous_df = store.matching(_CLIENT_DAYS, changelog_df, _CLIENT_DAY_KEYS)
    per_client_df = changelog_df.groupBy(*_CLIENT_DAY_KEYS).agg(
        F.sum("sign").alias("orders"), expr("sum(sign * quantity) AS quantity")
    )
    deltas_df = store.append(
        _CLIENT_DAYS, per_client_df.sortWithinPartitions(*_CLIENT_DAY_KEYS)
    )
    if previous_df is None:
        deltas_df = deltas_df.withColumn("held", lit(0))
    else:
        previous_counts_df = previous_df.groupBy(*_CLIENT_DAY_KEYS).agg(
            F.sum("orders").alias("held")
        )
        deltas_df = deltas_df.join(previous_counts_df, _CLIENT_DAY_KEYS, "left").fillna(
            {"held": 0}
        )
    client_delta_expr = (
        "if(client_id IS NULL, 0, int(held + orders > 0) - int(held > 0)) AS clients"
    )
    return deltas_df.selectExpr("order_date", "orders", "quantity", client_delta_expr)
