"""The five star schema dimensions: current attributes (SCD Type 1) with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from stowline.operators.changes import get_max_value, filter_new_rows
from stowline.operators.numbering import number_rows
from stowline.plans.retail.cleansing import (
    CLIENTS,
    ORDERS,
    PRODUCTS,
    WAREHOUSES,
    Entity,
)
from stowline.plans.retail.current import CurrentState
from stowline.sources.store import Store


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition.

    ``members`` returns its current source rows, each with a first-seen date in ``first_came``.
    """

    name: str
    key: str
    natural: str
    members: Callable[[CurrentState], DataFrame]


def load_dimension(star: Store, state: CurrentState, dimension: Dimension) -> None:
    """Upsert dimension members, assigning new ones surrogate keys above the current maximum.

    Keys are assigned in order of first batch date and then natural key, so they are the same
    whether batches are loaded incrementally or together. Existing members keep their keys, and
    those missing from the source are retained. The merged table is rewritten in full, once,
    because the fact loads and checks read it many times.
    """
    natural_key = dimension.natural
    members_df = dimension.members(state)
    existing_df = star.get(dimension.name)
    columns = [name for name in members_df.columns if name != "first_came"]
    dimension_df = number_rows(
        filter_new_rows(members_df, existing_df, [natural_key]),
        ["first_came", natural_key],
        dimension.key,
        after=get_max_value(existing_df, dimension.key) or 0,
    ).select(dimension.key, *columns)
    if existing_df is not None:
        current_df = members_df.select(natural_key, struct(*columns).alias("now"))
        latest_values = coalesce("now", struct(*columns))
        updated_df = existing_df.join(current_df, natural_key, "left").withColumn(
            "now", latest_values
        )
        dimension_df = dimension_df.unionByName(
            updated_df.select(dimension.key, "now.*")
        )
    star.replace(dimension.name, dimension_df.sortWithinPartitions(natural_key))


def _build_date_members(state: CurrentState) -> DataFrame:
    return (
        state.entity(ORDERS)
        .groupBy(col("order_date").alias("datevalue"))
        .agg(F.min("first_came").alias("first_came"))
        .selectExpr(
            "*", *(f"{part}(datevalue) AS {part}" for part in ("day", "month", "year"))
        )
    )


def make_member_selector(
    entity: Entity, **column_mapping: str
) -> Callable[[CurrentState], DataFrame]:
    """Return a function that selects dimension members from an entity's current rows.

    Each keyword argument maps a dimension column to its source column.
    """
    select_exprs = [f"{source} AS {alias}" for alias, source in column_mapping.items()]
    return lambda state: state.entity(entity).selectExpr(*select_exprs, "first_came")


DATE = Dimension(
    "dim_date", key="datekey", natural="datevalue", members=_build_date_members
)
PRODUCT = Dimension(
    "dim_product",
    key="productkey",
    natural="productid",
    members=make_member_selector(
        PRODUCTS, productid="product_id", productname="name", category="category"
    ),
)
CLIENT = Dimension(
    "dim_client",
    key="clientkey",
    natural="clientid",
    members=make_member_selector(
        CLIENTS, clientid="client_id", clientname="name", email="email"
    ),
)
WAREHOUSE = Dimension(
    "dim_warehouse",
    key="warehousekey",
    natural="warehouseid",
    members=make_member_selector(
        WAREHOUSES, warehouseid="warehouse_id", region="region"
    ),
)
ORDER = Dimension(
    "dim_order",
    key="orderkey",
    natural="orderid",
    members=make_member_selector(ORDERS, orderid="order_id", orderdate="order_date"),
)
DIMENSIONS = (DATE, PRODUCT, CLIENT, WAREHOUSE, ORDER)
