"""Validation and normalisation rules for the four staged retail entities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower

from stowline.functions.contacts import (
    TRUNK_PREFIX,
    has_phone_length,
    is_email,
    normalise_phone,
)
from stowline.functions.dates import day_start, strict_date
from stowline.functions.literals import literal
from stowline.functions.text import title_case
from stowline.operators.changes import greatest_per_key
from stowline.sources.tables import read_table

# Audit column values, and the placeholder for a missing region or category.
RECORD_SOURCE = "stage"
OPEN_END = "9999-12-31 23:59:59"
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Entity:
    """A staged entity and its cleansing rules.

    ``faults`` maps rule names to SQL predicates that mark a row as invalid; they are evaluated
    after ``conversions``. ``attributes`` are the columns whose history is tracked.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    faults: Mapping[str, str] = field(default_factory=dict)
    conversions: Callable[[], dict[str, Column]] = dict
    normalisations: Callable[[], dict[str, Column]] = dict

    @property
    def table(self) -> str:
        return f"stage_{self.name}"

    @property
    def hub(self) -> str:
        return f"hub_{self.name}"

    @property
    def satellite(self) -> str:
        return f"sat_{self.name}"

    @property
    def is_usable(self) -> str:
        return (
            " AND ".join(f"NOT ({predicate})" for predicate in self.faults.values())
            or "true"
        )

    def read(self, spark: SparkSession, stage_location: str) -> DataFrame:
        return read_table(spark, stage_location, self.table)

    def converted(self, staged_df: DataFrame) -> DataFrame:
        return staged_df.withColumns(self.conversions())

    def normalised(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.normalisations())

    def valid(self, staged_df: DataFrame) -> DataFrame:
        """Return the valid rows with a non-null business key, before normalisation."""
        return self.converted(staged_df).filter(
            f"{self.key} IS NOT NULL AND {self.is_usable}"
        )

    def cleansed(self, staged_df: DataFrame) -> DataFrame:
        """Drop invalid rows, normalise the rest and replace ``batch_date`` with audit columns."""
        normalised_df = self.normalised(
            self.converted(staged_df).filter(self.is_usable)
        )
        return add_audit_columns(normalised_df, day_start("batch_date")).drop(
            "batch_date"
        )

    def per_delivery(self, staged_df: DataFrame) -> DataFrame:
        """Deduplicate valid rows by key and batch, keeping the greatest row, then normalise."""
        return self.normalised(
            greatest_per_key(self.valid(staged_df), [self.key, "batch_date"])
        )

    def current(self, staged_df: DataFrame) -> DataFrame:
        """Return the latest valid row for each key, normalised.

        ``first_came`` is the earliest batch date in which the key has a valid row.
        """
        latest_df = greatest_per_key(
            self.valid(staged_df),
            [self.key],
            ["batch_date"],
            first_came=F.min("batch_date"),
        )
        return self.normalised(latest_df).drop("batch_date")


def filter_by_batch_dates(
    staged_df: DataFrame, batch_dates: Iterable[date]
) -> DataFrame:
    """Return the staged rows whose ``batch_date`` is in ``batch_dates``."""
    return staged_df.filter(col("batch_date").isin(*map(literal, batch_dates)))


def open_end_date() -> Column:
    """Return the sentinel ``end_date`` that marks a row as current."""
    return lit(OPEN_END).cast("timestamp_ntz")


def add_audit_columns(df: DataFrame, load_time: Column) -> DataFrame:
    """Add audit columns for rows that become effective at ``load_time``."""
    validity_columns = {"start_date": load_time, "end_date": open_end_date()}
    return df.withColumns({**validity_columns, **load_metadata_columns(load_time)})


def load_metadata_columns(load_time: Column) -> dict[str, Column]:
    """Return the ``load_date`` and ``record_source`` column expressions."""
    return {"load_date": load_time, "record_source": lit(RECORD_SOURCE)}


def filter_contactable_clients(clients_df: DataFrame) -> DataFrame:
    """Return cleansed clients with a well-formed phone and email. Loads don't apply this filter."""
    has_valid_phone = has_phone_length("phone") & col("phone").startswith(TRUNK_PREFIX)
    return clients_df.filter(has_valid_phone & is_email("email"))


CLIENTS = Entity(
    "clients",
    key="client_id",
    attributes=("name", "email", "phone", "region"),
    normalisations=lambda: {
        "name": title_case("name"),
        "email": lower("email"),
        "phone": normalise_phone("phone"),
        "region": coalesce("region", lit(UNKNOWN)),
    },
)
PRODUCTS = Entity(
    "products",
    key="product_id",
    attributes=("name", "category", "price"),
    faults={
        "name_null": "name IS NULL",
        "category_null": "category IS NULL",
        "price_null": "price IS NULL",
        "price_negative": "price < 0",
    },
    normalisations=lambda: {
        "name": title_case("name"),
        "category": expr(
            f"if(trim(category) = '', '{UNKNOWN}', lower(trim(category)))"
        ),
    },
)
WAREHOUSES = Entity(
    "warehouses",
    key="warehouse_id",
    attributes=("region", "capacity"),
    faults={
        "id_null": "warehouse_id IS NULL",
        "capacity_invalid": "capacity IS NULL OR capacity <= 0",
    },
    normalisations=lambda: {
        "region": title_case("region"),
        "capacity": col("capacity").cast("decimal(12,2)"),
    },
)
ORDERS = Entity(
    "orders",
    key="order_id",
    attributes=("order_date",),
    faults={
        "id_null": "order_id IS NULL",
        "product_null": "product_id IS NULL",
        "quantity_invalid": "quantity IS NULL OR quantity <= 0",
        "date_invalid": "order_date IS NULL",
    },
    conversions=lambda: {"order_date": strict_date(col("order_date"))},
)
ENTITIES = (CLIENTS, PRODUCTS, WAREHOUSES, ORDERS)
