"""The three home-care entities and their periodic full extracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.sources.tables import read_table


@dataclass(frozen=True)
class Entity:
    """An entity definition. ``name`` identifies the entity in API calls."""

    name: str
    key: str
    fields: tuple[str, ...]
    extract_table: str
    person_type: str | None = None

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Select this entity's extract rows as (key, fields, extract_date), keeping duplicates."""
        if self.person_type:
            df = df.filter(col("person_type") == self.person_type)
            df = df.withColumnRenamed("person_id", self.key)
        return df.select(self.key, *self.fields, "extract_date")

    def extracts(self, spark: SparkSession, location: str) -> DataFrame:
        return self.own_rows(read_table(spark, location, self.extract_table))


CLIENTS = Entity(
    "clients",
    key="client_id",
    fields=("name", "phone", "region_id"),
    extract_table="care_people",
    person_type="client",
)
NURSES = Entity(
    "nurses",
    key="nurse_id",
    fields=("name", "specialization", "region_id"),
    extract_table="care_people",
    person_type="nurse",
)
REQUESTS = Entity(
    "requests",
    key="request_id",
    fields=("client_id", "nurse_id", "service_date", "status", "service_cost"),
    extract_table="care_requests",
)
PEOPLE = (CLIENTS, NURSES)
ENTITIES = (*PEOPLE, REQUESTS)


def list_extract_dates(spark: SparkSession, location: str) -> list[date]:
    """Return the distinct extract dates of people and requests, oldest first."""
    people, requests = (
        read_table(spark, location, table).select("extract_date")
        for table in (CLIENTS.extract_table, REQUESTS.extract_table)
    )
    return sorted(day for (day,) in people.union(requests).distinct().collect())
