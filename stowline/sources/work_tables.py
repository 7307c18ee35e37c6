"""Work tables in the Spark catalog, for layers that are fully rebuilt rather than merged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stowline.runtime import new_scratch_folder


class WorkTables:
    """A new ``database`` of managed Parquet tables in shared scratch space.

    Dropping or truncating a table deletes its files. Each instance creates its own database and
    folder, so it can only delete files that it wrote.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.database = f"stowline_work_{uuid.uuid4().hex}"
        folder = new_scratch_folder(spark, "tables")
        spark.sql(f"CREATE DATABASE {self.database} LOCATION {{folder}}", folder=folder)

    def read(self, name: str) -> DataFrame:
        return self._spark.table(self._qualified(name))

    def create(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._qualified(name), format="parquet")

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, matching columns by name."""
        df.write.saveAsTable(self._qualified(name), format="parquet", mode="append")

    def truncate(self, name: str) -> None:
        """Delete all rows from the table, keeping its schema."""
        self._spark.sql(f"TRUNCATE TABLE {self._qualified(name)}")

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def drop_column(self, name: str, column: str) -> None:
        """Rewrite the table without ``column``, since Parquet tables cannot drop one in place."""
        df = self.read(name)
        temp_table = f"narrower_{uuid.uuid4().hex}"
        if column not in df.columns:
            raise ValueError(f"{name} has no column {column}")
        self.create(temp_table, df.drop(column))
        self.drop(name)
        self._spark.sql(
            f"ALTER TABLE {self._qualified(temp_table)} RENAME TO {self._qualified(name)}"
        )

    def _qualified(self, name: str) -> str:
        return f"{self.database}.`{name}`"
