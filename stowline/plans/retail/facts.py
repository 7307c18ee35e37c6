"""The four star schema fact tables. Rows that fail any dimension lookup are dropped."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, month, year

from stowline.operators.joins import with_hash_join_hint, fan_out_join, lookup_join
from stowline.plans.retail.cleansing import ORDERS, PRODUCTS
from stowline.plans.retail.current import CurrentState
from stowline.plans.retail.dimensions import (
    CLIENT,
    DATE,
    ORDER,
    PRODUCT,
    WAREHOUSE,
    Dimension,
)
from stowline.runtime import materialize
from stowline.sources.store import Store

# Partition column of the fact tables: the year and month of the fact date, such as 202403.
MONTH_COLUMN = "yearmonth"
# Compression codec for the large tables that are rewritten on every load.
CODEC = "zstd"

# Joins a DataFrame to each dimension whose natural key is among its columns.
KeyResolver = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DimensionRole:
    """A fact's reference to a dimension. ``prefix`` disambiguates a role-playing dimension."""

    dimension: Dimension
    prefix: str = ""

    @property
    def key(self) -> str:
        return self.prefix + self.dimension.key

    @property
    def natural(self) -> str:
        return self.prefix + self.dimension.natural

    def key_map(self, star: Store) -> DataFrame:
        key_map_df = star.read(self.dimension.name).select(
            self.dimension.key, self.dimension.natural
        )
        return key_map_df.toDF(self.key, self.natural)


@dataclass(frozen=True)
class Fact:
    """A fact table definition. ``quantity`` and ``amount`` name its control total columns."""

    name: str
    key: str
    build: Callable[[CurrentState, KeyResolver], DataFrame]
    roles: tuple[DimensionRole, ...]
    quantity: str | None = None
    amount: str | None = None


def load_fact(star: Store, state: CurrentState, fact: Fact) -> None:
    """Rebuild the fact table using surrogate keys from the stored dimensions."""

    def resolve_surrogate_keys(df: DataFrame) -> DataFrame:
        for role in (role for role in fact.roles if role.natural in df.columns):
            key_map_df = role.key_map(star)
            if role.dimension is DATE:
                df = df.withColumn(
                    MONTH_COLUMN, 100 * year(DATE.natural) + month(DATE.natural)
                )
            if role.dimension is DATE and fact.name in star:
                # Exclude dates left with no orders after corrections; the dimension retains them.
                key_map_df = key_map_df.join(
                    DATE.members(state), DATE.natural, "left_semi"
                )
            df = _map_keys(df, key_map_df, role.natural, role.key)
        return df

    row_key = (monotonically_increasing_id() + 1).alias(fact.key)
    fact_df = fact.build(state, resolve_surrogate_keys).select(row_key, "*")
    star.create(fact.name, fact_df.schema, partition_by=[MONTH_COLUMN])
    star.replace(fact.name, fact_df, CODEC)


def read_fact(star: Store, fact: Fact) -> DataFrame:
    """Read a fact table, replacing its dimension surrogate keys with natural keys."""
    fact_df = star.read(fact.name)
    for role in fact.roles:
        fact_df = _map_keys(
            fact_df, with_hash_join_hint(role.key_map(star)), role.key, role.natural
        )
    return fact_df


def build_fact_rows(state: CurrentState, fact: Fact) -> DataFrame:
    """Build the fact rows with natural keys, without loading a star schema."""

    def drop_unmatched_rows(df: DataFrame) -> DataFrame:
        for role in (role for role in fact.roles if role.natural in df.columns):
            natural_keys_df = role.dimension.members(state).select(
                role.dimension.natural
            )
            df = lookup_join(df, natural_keys_df.toDF(role.natural), role.natural)
        return df

    return fact.build(state, drop_unmatched_rows)


def _map_keys(
    df: DataFrame, key_map_df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    columns = [target_key if name == source_key else name for name in df.columns]
    return lookup_join(df, key_map_df, source_key).select(*columns)


def _build_sales(state: CurrentState, resolve: KeyResolver) -> DataFrame:
    """Build sales rows, resolving keys before the fan-out join to avoid shuffling its output."""
    orders_df = state.entity(ORDERS).selectExpr(
        "order_id AS orderid",
        "order_date AS datevalue",
        "client_id AS clientid",
        "product_id",
        "quantity",
    )
    allocation_df = (
        state.allocation()
        .join(state.entity(PRODUCTS), "product_id")
        .selectExpr(
            "product_id AS productid",
            "warehouse_id AS warehouseid",
            "product_id",
            "price",
        )
    )
    allocation_df = materialize(resolve(allocation_df))
    sales_df = fan_out_join(
        resolve(orders_df), allocation_df, "product_id", ["orderid"], estimate=orders_df
    )
    amount = (col("quantity") * col("price")).cast("decimal(20,2)")
    return sales_df.withColumn("salesamount", amount).drop("product_id", "price")


def _build_inventory(state: CurrentState, resolve: KeyResolver) -> DataFrame:
    stock_counts_df = state.stock("count").selectExpr(
        "stock_date AS datevalue",
        "product_id AS productid",
        "warehouse_id AS warehouseid",
        "quantity_on_hand AS quantityonhand",
        "quantity_reserved AS quantityreserved",
    )
    return resolve(stock_counts_df)


def _build_movements(state: CurrentState, resolve: KeyResolver) -> DataFrame:
    movements_df = state.stock("move").selectExpr(
        "stock_date AS datevalue",
        "product_id AS productid",
        "warehouse_id AS sourcewarehouseid",
        "destination_warehouse_id AS destinationwarehouseid",
        "quantity_moved AS quantitymoved",
    )
    return resolve(movements_df)


def _build_activities(state: CurrentState, resolve: KeyResolver) -> DataFrame:
    activities_df = state.activities().selectExpr(
        "activity_date AS datevalue",
        "activity_type AS activitytype",
        "activity_details AS activitydetails",
        "order_id",
    )
    order_clients_df = state.entity(ORDERS).selectExpr(
        "order_id", "client_id AS clientid"
    )
    return resolve(
        lookup_join(activities_df, order_clients_df, "order_id").withColumnRenamed(
            "order_id", "orderid"
        )
    )


# Each sale is repeated in full for every warehouse that stocks its product, so sums across
# warehouses overcount; ``reports.sales_rollup`` counts each order once. The order id is stored as
# a degenerate dimension to avoid a join between two fact-sized tables.
SALES = Fact(
    "fact_sales",
    key="saleskey",
    build=_build_sales,
    roles=(
        DimensionRole(DATE),
        DimensionRole(PRODUCT),
        DimensionRole(CLIENT),
        DimensionRole(WAREHOUSE),
    ),
    quantity="quantity",
    amount="salesamount",
)
INVENTORY = Fact(
    "fact_inventory",
    key="inventorykey",
    build=_build_inventory,
    roles=(DimensionRole(DATE), DimensionRole(PRODUCT), DimensionRole(WAREHOUSE)),
    quantity="quantityonhand",
)
MOVEMENTS = Fact(
    "fact_product_movement",
    key="movementkey",
    build=_build_movements,
    roles=(
        DimensionRole(DATE),
        DimensionRole(PRODUCT),
        DimensionRole(WAREHOUSE, "source"),
        DimensionRole(WAREHOUSE, "destination"),
    ),
    quantity="quantitymoved",
)
ACTIVITIES = Fact(
    "fact_customer_activity",
    key="activitykey",
    build=_build_activities,
    roles=(DimensionRole(DATE), DimensionRole(CLIENT), DimensionRole(ORDER)),
)
FACTS = (SALES, INVENTORY, MOVEMENTS, ACTIVITIES)
