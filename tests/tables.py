"""Helpers for reading and writing small input tables without running Spark jobs."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.sources.tables import SCHEMAS, table_path


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table to ``folder``. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(folder, table_name)).to_pylist()
    ]


def add_stream_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> str:
    """Add a file to a streaming source folder, with a later mtime than the existing files."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    temp_file = folder / ".draft"
    pq.write_table(to_arrow_table(table_name, rows), temp_file)
    os.utime(temp_file, (temp_file.stat().st_mtime + file_index,) * 2)
    temp_file.rename(folder / f"{file_index:04d}.parquet")
    return str(folder)


def to_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
