"""Current state of the retail entities, used to build the star schema and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stowline.plans.retail.cleansing import (
    ORDERS,
    PRODUCTS,
    WAREHOUSES,
    Entity,
    filter_by_batch_dates,
)
from stowline.plans.retail.vault import (
    ALLOCATION,
    ORDER_LINKS,
    assign_products,
    get_loaded_deliveries,
    read_current,
)
from stowline.runtime import materialize
from stowline.sources.store import Store
from stowline.sources.tables import read_table


class CurrentState:
    """Provides current entity rows, the product allocation, and the stock and activity feeds.

    Entities are read from the vault if one is given, and otherwise directly from staging, with the
    same result. Feeds are read from ``feeds_location``, which defaults to the staging location.
    """

    def __init__(
        self,
        spark: SparkSession,
        stage_location: str,
        vault: Store | None = None,
        feeds_location: str | None = None,
    ):
        self._spark = spark
        self._stage_location = stage_location
        self._feeds_location = feeds_location or stage_location
        self._vault = vault
        self._settled_orders: DataFrame | None = None

    def settle_orders(self) -> None:
        """Materialize the current orders so that repeated reads don't recompute them."""
        self._settled_orders = materialize(self.entity(ORDERS))

    def entity(self, entity: Entity) -> DataFrame:
        """Return one cleansed row per business key, with its first-seen date in ``first_came``."""
        if entity is ORDERS and self._settled_orders is not None:
            return self._settled_orders
        if self._vault is None:
            return entity.current(entity.read(self._spark, self._stage_location))
        return (
            self._vault_orders()
            if entity is ORDERS
            else read_current(self._vault, entity)
        )

    def _vault_orders(self) -> DataFrame:
        """Return the hub's orders with their current order dates and linked business keys.

        The vault stores no quantities and doesn't track which links of a corrected order are
        current. Only those two are taken from the order's latest staged row in the loaded batches.
        """
        vault, key = self._vault, ORDERS.key
        staged_df = ORDERS.read(self._spark, self._stage_location)
        current_df = ORDERS.current(
            filter_by_batch_dates(staged_df, get_loaded_deliveries(vault, ORDERS))
        )
        orders_df = (
            vault.read(ORDERS.hub)
            .selectExpr(key, "load_date AS first_came")
            .join(read_current(vault, ORDERS).select(key, *ORDERS.attributes), key)
            .join(current_df.drop("first_came", *ORDERS.attributes), key, "left")
        )
        for link, target in ORDER_LINKS.items():
            link_df = vault.read(link).selectExpr(
                f"{key} AS _order", f"{target.key} AS _linked"
            )
            # BETWEEN keeps the linked id out of the equi-join keys, so orders aren't repartitioned.
            join_condition = expr(
                f"{key} = _order AND {target.key} BETWEEN _linked AND _linked"
            )
            orders_df = orders_df.join(link_df, join_condition, "left").drop(
                "_order", target.key
            )
            orders_df = orders_df.withColumnRenamed("_linked", target.key)
        return orders_df

    def allocation(self) -> DataFrame:
        """Return the product-to-warehouse allocation."""
        if self._vault is not None:
            return self._vault.read(ALLOCATION)
        return assign_products(self.entity(PRODUCTS), self.entity(WAREHOUSES))

    def stock(self, record_type: str) -> DataFrame:
        """Return the stock feed filtered by ``record_type`` ('count' or 'move')."""
        stock_df = read_table(self._spark, self._feeds_location, "stage_stock")
        return stock_df.filter(col("record_type") == record_type)

    def activities(self) -> DataFrame:
        return read_table(self._spark, self._feeds_location, "stage_activities")
