"""Helpers for comparing a query's result with its SQL specification run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stowline.specifications import Specification, get_specification


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Register each Parquet table in ``data_dir`` as a view of the same name and run ``sql``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_specification(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> None:
    assert_table_matches(
        query(spark, data_dir).toArrow(), get_specification(query), data_dir
    )


def assert_table_matches(result: pa.Table, spec: Specification, data_dir: str) -> None:
    """Assert that schema and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = result.drop_columns(spec.omits), run_sql(spec.sql, data_dir)
    assert _describe_schema(actual) == _describe_schema(expected), (
        _describe_schema(actual),
        _describe_schema(expected),
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exactly_sortable(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{f.name} {getattr(f.type, 'value_type', f.type)}" for f in table.schema]


def _is_exactly_sortable(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_nested(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        _assert_same_values(name, actual.is_null(), expected.is_null())
        left = actual.drop_null().to_numpy()
        right = expected.drop_null().to_numpy()
        np.testing.assert_allclose(left, right, rtol=1e-12, atol=1e-12, err_msg=name)
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        mismatches = [pair for pair in pairs if pair[0] != pair[1]]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
