"""A store of named Parquet tables with atomic multi-table commits.

Plain Parquet supports neither transactions nor updates, and the loads need both. Every write goes
to a new folder, and a small JSON commit file, written last, lists the active folders. A job that
fails partway leaves the previous commit in effect. Stored files are never modified or deleted.
Only one writer per location is supported at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stowline.filesystem import HadoopPath
from stowline.operators.changes import greatest_per_key, filter_new_rows
from stowline.operators.joins import build_key_filter
from stowline.runtime import releasing_intermediates, new_scratch_folder

logger = logging.getLogger(__name__)

_MERGED_SUFFIX = "-merged"


@dataclass
class _Table:
    schema: dict
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    upsert_count: int = 0

    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema)

    def upsert_type(self) -> StructType:
        return self.row_type().add("_upsert_no", "integer").add("_gone", "boolean")


class Store:
    """The tables at ``location``. Other jobs only see changes committed through ``transaction``.

    ``progress`` is a small JSON dictionary that is committed with the tables. Jobs record their
    high-water marks in it, which makes reruns and replayed micro-batches idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._open_last_commit()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Commit the block's writes and ``progress`` atomically, or roll back if the block fails.

        Reads inside the block see its earlier writes.
        """
        try:
            with releasing_intermediates(self.spark):
                yield self
            tables = {name: asdict(table) for name, table in self._tables.items()}
            commit = json.dumps({"tables": tables, "progress": self.progress})
            self._commit_file(self._version + 1).create_text(commit)
            self._version += 1
            logger.info("Committed version %d of %s", self._version, self.location)
        except BaseException:
            self._open_last_commit()
            raise

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"{self.location} has no table {name}, only {self.table_names}"
            )
        return self._current_rows(name, narrow=lambda df: df)

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it doesn't exist yet."""
        return self.read(name) if name in self else None

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def matching(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame | None:
        """Return the stored rows whose key occurs in ``df``, or None if the table doesn't exist."""
        return (
            self._current_rows(name, build_key_filter(df, keys))
            if name in self
            else None
        )

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it doesn't already exist."""
        self._tables.setdefault(name, _Table(schema.jsonValue(), list(partition_by)))

    def replace(self, name: str, df: DataFrame, codec: str | None = None) -> None:
        """Create the table from ``df``, replacing any existing data and schema.

        The files are compressed with ``codec``, which defaults to the session's codec.
        """
        partition_cols = self._tables[name].partition_by if name in self else []
        table = _Table(
            df.schema.jsonValue(), [col for col in partition_cols if col in df.columns]
        )
        table.folders.append(self._write(name, table, df, codec=codec))
        self._tables[name] = table

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` by column name, creating the table if needed; return the written rows."""
        self.create(name, df.schema)
        table = self._tables[name]
        folder = self._write(name, table, self._fitted(name, df))
        table.folders.append(folder)
        return self._scan(name, table.row_type(), [folder])

    def insert_missing(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append the rows whose key isn't in the table yet. ``df`` must be unique on ``keys``."""
        return self.append(name, filter_new_rows(df, self.get(name), keys))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` on its non-null ``keys``, and delete the keys in ``deleted``.

        Only the changes are written; they are merged on read until ``compact`` runs. A key that
        has been upserted or deleted must therefore be upserted again, not appended.
        """
        table = self._tables.get(name)
        if table is None:
            self.replace(name, df.sortWithinPartitions(*keys))
            return
        changes_df = self._fitted(name, df).withColumn("_gone", lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*keys, lit(True).alias("_gone"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        table.upsert_count += 1
        changes_df = changes_df.withColumn("_upsert_no", lit(table.upsert_count))
        table.upserts.append(
            self._write(name, table, changes_df.sortWithinPartitions(*keys))
        )
        table.keys = list(keys)

    def compact(self) -> None:
        """Rewrite each multi-folder table into a single folder, with its upserts applied."""
        for name, table in list(self._tables.items()):
            if len(table.folders) + len(table.upserts) > 1:
                self.replace(name, self.read(name))

    def merge_recent_loads(self, limit: int) -> None:
        """Merge each table's new folders once they exceed ``limit``. No row is merged twice."""
        for name, table in self._tables.items():
            folder_groups = (
                (table.folders, table.row_type()),
                (table.upserts, table.upsert_type()),
            )
            for folders, schema in folder_groups:
                unmerged = [
                    folder for folder in folders if not folder.endswith(_MERGED_SUFFIX)
                ]
                if len(unmerged) > limit:
                    df = self._scan(name, schema, unmerged)
                    if folders is table.upserts:
                        df = greatest_per_key(df, table.keys, ["_upsert_no"])
                    folders[-len(unmerged) :] = [
                        self._write(name, table, df, _MERGED_SUFFIX)
                    ]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders; a retention job may delete them between runs."""
        used = {
            path
            for table in self._tables.values()
            for path in table.folders + table.upserts
        }
        table_names = HadoopPath(self.spark, f"{self.location}/tables").child_names()
        all_folders = (
            f"tables/{name}/{load}"
            for name in table_names
            for load in HadoopPath(
                self.spark, f"{self.location}/tables/{name}"
            ).child_names()
        )
        return [
            f"{self.location}/{folder}" for folder in all_folders if folder not in used
        ]

    def _open_last_commit(self) -> None:
        """Load the latest commit. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = next(
            1 << exponent for exponent in count() if is_missing(1 << exponent)
        )
        self._version = bisect_left(range(1, upper_bound), True, key=is_missing)
        commit = (
            json.loads(self._commit_file(self._version).read_text())
            if self._version
            else {}
        )
        self._tables = {
            name: _Table(**table) for name, table in commit.get("tables", {}).items()
        }
        self.progress: dict[str, Any] = commit.get("progress", {})

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.location}/commits/{version:010d}.json")

    def _current_rows(
        self, name: str, narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge the upserts into the base rows, applying the key filter ``narrow`` to both."""
        table = self._tables[name]
        base_df = narrow(self._scan(name, table.row_type(), table.folders))
        if not table.upserts:
            return base_df
        upserts_df = narrow(self._scan(name, table.upsert_type(), table.upserts))
        latest_df = greatest_per_key(upserts_df, table.keys, ["_upsert_no"]).filter(
            "NOT _gone"
        )
        return filter_new_rows(base_df, upserts_df, table.keys).unionByName(
            latest_df.select(*base_df.columns)
        )

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        schema = self._tables[name].row_type()
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(f"{name} has the columns {schema.names}, not {df.columns}")
        return df.to(schema.toNullable())

    def _write(
        self,
        name: str,
        table: _Table,
        df: DataFrame,
        suffix: str = "",
        codec: str | None = None,
    ) -> str:
        folder = f"tables/{name}/load={self._version + 1:010d}-{uuid.uuid4().hex[:12]}{suffix}"
        writer = df.write.option("compression", codec) if codec else df.write
        writer.partitionBy(table.partition_by).parquet(f"{self.location}/{folder}")
        return folder

    def _scan(self, name: str, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.location}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if not (paths and self._tables[name].partition_by):
            return reader.parquet(*paths)
        reader = reader.option("basePath", f"{self.location}/tables/{name}")
        return reader.parquet(*paths).select(*schema.names)


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in shared scratch space."""
    return Store(spark, new_scratch_folder(spark, purpose))
