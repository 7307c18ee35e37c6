"""Synthetic retail staging tables of any size, for demos and load tests.

Every value is derived from a hash of the seed, the row ID and the field name, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    expr,
    format_string,
    get,
    initcap,
    lit,
    printf,
    when,
)

from stowline.sources.exports import export_csv

# Default regions and product categories for the generated data.
REGIONS = ("Moscow", "Tula", "Saint-Peterburg", "Kazan")
CATEGORIES = ("Electronics", "Clothing", "Books", "For car")

_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdgklmnprstvz" for vowel in "aeiou"
)
_PHONE_FORMATS = ("8%03d%03d%04d", "+7 %03d %03d-%04d", "8 (%03d) %03d-%04d")


@dataclass(frozen=True)
class SyntheticShop:
    """Retail data generator with configurable row counts and value sets. IDs start at 1."""

    client_count: int = 1_000
    product_count: int = 500
    order_count: int = 10_000
    warehouse_count: int = 100
    seed: int = 0
    regions: Sequence[str] = REGIONS
    categories: Sequence[str] = CATEGORIES

    def tables(self, spark: SparkSession, as_of: date) -> dict[str, DataFrame]:
        """Return the four source tables, keyed by staging table name."""
        return {
            "stage_clients": self.clients(spark),
            "stage_products": self.products(spark),
            "stage_warehouses": self.warehouses(spark),
            "stage_orders": self.orders(spark, as_of),
        }

    def export(self, spark: SparkSession, as_of: date, output_dir: str) -> None:
        """Write the four tables as CSV folders, overwriting any previous export."""
        export_csv(spark, self.tables(spark, as_of), output_dir)

    def clients(self, spark: SparkSession) -> DataFrame:
        """Generate clients with a name, email, phone number (in mixed formats) and region."""
        first_name = self._word("given", 2)
        last_name = self._word("family", 3)
        phone = printf(
            self._choice("format", _PHONE_FORMATS),
            self._between("area", 0, 99),
            self._between("exchange", 0, 999),
            self._between("line", 0, 9999),
        )
        return spark.range(1, self.client_count + 1).select(
            col("id").alias("client_id"),
            initcap(concat_ws(" ", first_name, last_name)).alias("name"),
            format_string("%s.%s%d@mail.example", first_name, last_name, "id").alias(
                "email"
            ),
            phone.alias("phone"),
            self._choice("client region", self.regions).alias("region"),
        )

    def products(self, spark: SparkSession) -> DataFrame:
        """Generate products with a one-word name, a category and a price from 10 to 1,000."""
        price_cents = self._between("price", 1_000, 100_000).cast("decimal(10,0)")
        return spark.range(1, self.product_count + 1).select(
            col("id").alias("product_id"),
            initcap(self._word("product", 3)).alias("name"),
            self._choice("category", self.categories).alias("category"),
            (price_cents / 100).cast("decimal(10,2)").alias("price"),
        )

    def warehouses(self, spark: SparkSession) -> DataFrame:
        """Generate warehouses with a region and a capacity from 1,000 to 10,000."""
        return spark.range(1, self.warehouse_count + 1).select(
            col("id").alias("warehouse_id"),
            self._choice("warehouse region", self.regions).alias("region"),
            self._between("capacity", 1_000, 10_000).cast("int").alias("capacity"),
        )

    def orders(self, spark: SparkSession, as_of: date) -> DataFrame:
        """Generate orders of 1 to 10 units for existing clients, in the year up to ``as_of``."""
        return spark.range(1, self.order_count + 1).select(
            col("id").alias("order_id"),
            self._between("client", 1, self.client_count).alias("client_id"),
            self._between("product", 1, self.product_count).alias("product_id"),
            self._day("order age", as_of).cast("string").alias("order_date"),
            self._between("quantity", 1, 10).cast("int").alias("quantity"),
        )

    def stock(self, spark: SparkSession, as_of: date) -> DataFrame:
        """Generate stock counts and transfers, one record for every four orders."""
        is_count = self._between("kind", 0, 1) == 0
        quantity = self._between("amount", 1, 500).cast("int")
        destination = self._between("destination", 1, self.warehouse_count)
        return spark.range(self.order_count // 4).select(
            self._between("stocked product", 1, self.product_count).alias("product_id"),
            when(is_count, "count").otherwise("move").alias("record_type"),
            self._between("warehouse", 1, self.warehouse_count).alias("warehouse_id"),
            when(~is_count, destination).alias("destination_warehouse_id"),
            self._day("stock age", as_of).alias("stock_date"),
            when(is_count, quantity).alias("quantity_on_hand"),
            when(is_count, quantity % 10).alias("quantity_reserved"),
            when(~is_count, quantity).alias("quantity_moved"),
        )

    def activities(self, spark: SparkSession, as_of: date) -> DataFrame:
        """Generate one payment per order, on the order date."""
        return self.orders(spark, as_of).selectExpr(
            "order_id",
            "date(order_date) AS activity_date",
            "'payment' AS activity_type",
            "string(NULL) AS activity_details",
        )

    def _day(self, field: str, as_of: date) -> Column:
        return date_sub(lit(as_of), self._between(field, 0, 365).cast("int"))

    def _between(self, field: str, low: int, high: int) -> Column:
        return expr(
            f"{low} + pmod(xxhash64({self.seed}L, '{field}', id), {high - low + 1})"
        )

    def _choice(self, field: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), self._between(field, 0, len(values) - 1).cast("int")
        )

    def _word(self, field: str, num_syllables: int) -> Column:
        return concat(
            *(self._choice(f"{field} {i}", _SYLLABLES) for i in range(num_syllables))
        )
