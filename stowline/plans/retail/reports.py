"""Retail reports. All except ``monthly_sales`` read the stage layer and need no star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    month,
    row_number,
    when,
    year,
)

from stowline.functions.dates import month_start
from stowline.operators.changes import greatest_per_key
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import number_rows
from stowline.plans.retail.cleansing import CLIENTS, ORDERS, PRODUCTS, WAREHOUSES
from stowline.plans.retail.current import CurrentState
from stowline.plans.retail.dimensions import DATE
from stowline.plans.retail.facts import INVENTORY, MOVEMENTS, build_fact_rows
from stowline.sources.store import Store


def monthly_sales(star: Store) -> DataFrame:
    """Aggregate sales by month, warehouse and category.

    An order is counted once for each warehouse it is associated with.
    """
    months_df = star.read("dim_date").selectExpr(
        "datekey", "make_date(year, month, 1) AS first_day"
    )
    sales_df = lookup_join(star.read("fact_sales"), months_df, "datekey")
    sales_df = lookup_join(
        sales_df,
        star.read("dim_product").select("productkey", "category"),
        "productkey",
    )
    # The distinct count shuffles one row per group and client. Compute the sums separately and
    # join the warehouse attributes afterwards to keep that shuffle small.
    group_cols = ["first_day", "warehousekey", "category"]
    client_counts_df = sales_df.groupBy(*group_cols).agg(
        count_distinct("clientkey").alias("clients")
    )
    sums_df = sales_df.groupBy(*group_cols).agg(
        count("*").alias("sales_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("salesamount").alias("salesamount"),
    )
    measures = ("sales_rows", "clients", "quantity", "salesamount")
    combined_df = sums_df.unionByName(client_counts_df, allowMissingColumns=True)
    totals_df = combined_df.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in measures)
    )
    return lookup_join(totals_df, star.read("dim_warehouse"), "warehousekey").select(
        year("first_day").alias("year"),
        month("first_day").alias("month"),
        "warehouseid",
        "category",
        "region",
        *measures,
    )


def sales_rollup(spark: SparkSession, stage_location: str) -> DataFrame:
    """Roll up revenue by month, category and client region, counting each order once.

    ``level`` is the number of those three columns that a row is grouped by.
    """
    state = CurrentState(spark, stage_location)
    products_df = state.entity(PRODUCTS).select("product_id", "category", "price")
    regions_df = state.entity(CLIENTS).select("client_id", "region")
    client_sales_df = (
        lookup_join(state.entity(ORDERS), products_df, "product_id")
        .groupBy("client_id", month_start("order_date").alias("month"), "category")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("quantity"),
            expr("sum(quantity * price) AS revenue"),
        )
    )
    # Count a client's first row at every level, their first row of each month at levels >= 1, and
    # all other rows at levels >= 2. This turns distinct counts into sums, which aggregate cheaply.
    prev_month = lag("month").over(Window.partitionBy("client_id").orderBy("month"))
    min_count_level = (
        when(prev_month.isNull(), 0).when(prev_month < col("month"), 1).otherwise(2)
    )
    return (
        lookup_join(client_sales_df, regions_df, "client_id")
        .withColumn("counts_from", min_count_level)
        .rollup("month", "category", "region")
        .agg(
            expr("3 - bit_count(grouping_id()) AS level"),
            F.sum("orders").alias("orders"),
            array(*(count_if(col("counts_from") <= level) for level in range(4))).alias(
                "clients"
            ),
            F.sum("quantity").alias("quantity"),
            expr("CAST(sum(revenue) AS decimal(30,2)) AS revenue"),
        )
        .withColumn("clients", expr("clients[level]"))
        .select(
            "level",
            "month",
            "category",
            "region",
            "orders",
            "clients",
            "quantity",
            "revenue",
        )
    )


def orders_priced_as_of(spark: SparkSession, stage_location: str) -> DataFrame:
    """Price each order as of its order date, and compute the restatement at the current price."""
    product_window = Window.partitionBy("product_id").orderBy("batch_date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices_df = PRODUCTS.per_delivery(PRODUCTS.read(spark, stage_location)).select(
        "product_id",
        "price",
        col("batch_date").alias("since"),
        lead("batch_date").over(product_window).alias("until"),
        (row_number().over(product_window) == 1).alias("is_first"),
        last("price").over(unbounded_window).alias("price_now"),
    )
    # Orders that predate the first price still join to it, so that ``price_now`` is populated.
    as_of_condition = expr(
        "(is_first OR since <= order_date) AND (until IS NULL OR order_date < until)"
    )
    orders_df = CurrentState(spark, stage_location).entity(ORDERS)
    return (
        lookup_join(orders_df, prices_df, "product_id", "left", as_of_condition)
        .withColumn("price_then", expr("if(since <= order_date, price, NULL)"))
        .selectExpr(
            "order_id",
            "order_date",
            "product_id",
            "quantity",
            "price_then",
            "price_now",
            "CAST(quantity * price_then AS decimal(20,2)) AS amount_then",
            "CAST(quantity * (price_now - price_then) AS decimal(20,2)) AS restatement",
        )
    )


def client_summary(spark: SparkSession, stage_location: str) -> DataFrame:
    """Summarize each client's orders, spending and activities.

    Orders and activities are aggregated to one row per client before the join to avoid fan-out.
    """
    state = CurrentState(spark, stage_location)
    state.settle_orders()
    prices_df = state.entity(PRODUCTS).select("product_id", "price")
    purchases_df = (
        state.entity(ORDERS)
        .groupBy("client_id", "product_id")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
    )
    spending_df = (
        lookup_join(purchases_df, prices_df, "product_id")
        .groupBy("client_id")
        .agg(
            F.sum("orders").alias("orders"),
            count("*").alias("products"),
            expr("sum(quantity * price) AS revenue"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )
    order_dates_df = DATE.members(state).selectExpr("datevalue AS activity_date")
    activity_df = (
        lookup_join(state.activities(), order_dates_df, "activity_date")
        .groupBy("order_id")
        .agg(count("*").alias("activities"), F.max("activity_date").alias("latest"))
        .join(state.entity(ORDERS).select("order_id", "client_id"), "order_id")
        .groupBy("client_id")
        .agg(
            F.sum("activities").alias("activities"),
            F.max("latest").alias("last_activity_date"),
        )
    )
    clients_df = state.entity(CLIENTS).select("client_id")
    return (
        clients_df.join(spending_df, "client_id", "left")
        .join(activity_df, "client_id", "left")
        .selectExpr(
            "client_id",
            "coalesce(orders, 0) AS orders",
            "coalesce(products, 0) AS products",
            "CAST(coalesce(revenue, 0) AS decimal(30,2)) AS revenue",
            "first_order_date",
            "last_order_date",
            "coalesce(activities, 0) AS activities",
            "last_activity_date",
        )
    )


def stock_position(spark: SparkSession, stage_location: str) -> DataFrame:
    """Compute current stock per product and warehouse from the latest count and later movements."""
    state = CurrentState(spark, stage_location)
    key_cols = ["productid", "warehouseid"]
    inventory_df = (
        build_fact_rows(state, INVENTORY)
        .filter("quantityonhand IS NOT NULL")
        .selectExpr(
            *key_cols,
            "datevalue AS counted_on",
            "quantityonhand AS on_hand",
            "coalesce(quantityreserved, 0) AS reserved",
        )
    )
    daily_movements_df = (
        build_fact_rows(state, MOVEMENTS)
        .selectExpr(
            "productid",
            "datevalue",
            """stack(2,
                destinationwarehouseid, quantitymoved, 0,
                sourcewarehouseid, 0, quantitymoved
            ) AS (warehouseid, arrived, departed)""",
        )
        .groupBy(*key_cols, "datevalue")
        .agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    )
    return (
        greatest_per_key(inventory_df, key_cols)
        .join(daily_movements_df, key_cols, "left")
        .groupBy(*inventory_df.columns)
        .agg(
            expr(
                "coalesce(sum(arrived) FILTER (WHERE datevalue > counted_on), 0) AS moved_in"
            ),
            expr(
                "coalesce(sum(departed) FILTER (WHERE datevalue > counted_on), 0) AS moved_out"
            ),
        )
        .selectExpr(
            "*", "bigint(on_hand) - reserved + moved_in - moved_out AS available"
        )
    )


def warehouse_flows(spark: SparkSession, stage_location: str) -> DataFrame:
    """Aggregate the monthly quantity and current value of goods moved per warehouse pair."""
    state = CurrentState(spark, stage_location)
    route_cols = ("sourcewarehouseid", "destinationwarehouseid")
    product_flows_df = (
        build_fact_rows(state, MOVEMENTS)
        .filter("sourcewarehouseid <> destinationwarehouseid")
        .groupBy(month_start("datevalue").alias("month"), *route_cols, "productid")
        .agg(
            count("*").alias("moves"),
            expr("coalesce(sum(quantitymoved), 0) AS quantity"),
        )
    )
    prices_df = state.entity(PRODUCTS).selectExpr("product_id AS productid", "price")
    flows_df = (
        lookup_join(product_flows_df, prices_df, "productid")
        .groupBy("month", *route_cols)
        .agg(
            F.sum("moves").alias("moves"),
            count("*").alias("products"),
            F.sum("quantity").alias("quantity"),
            expr("CAST(sum(quantity * price) AS decimal(30,2)) AS goods_value"),
        )
    )
    pair_window = Window.partitionBy("month", least(*route_cols), greatest(*route_cols))
    reverse_quantity = F.sum("quantity").over(pair_window) - col("quantity")
    return flows_df.withColumn("net_quantity", col("quantity") - reverse_quantity)


def warehouses_by_capacity(spark: SparkSession, stage_location: str) -> DataFrame:
    """Rank warehouses by current capacity in descending order, breaking ties by lowest id."""
    valid_df = WAREHOUSES.valid(WAREHOUSES.read(spark, stage_location))
    current_df = greatest_per_key(valid_df, ["warehouse_id"], ["batch_date"]).drop(
        "batch_date"
    )
    return number_rows(current_df, [desc("capacity"), "warehouse_id"], "capacity_rank")
