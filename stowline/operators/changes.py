"""Deduplicate rows by key and detect new or changed rows.

Deduplication uses an aggregation rather than a window function, so each task partially aggregates
its rows before the shuffle and hot keys don't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from stowline.functions.literals import literal


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, then by the other columns, nulls lowest.

    ``measures`` are additional aggregates over all rows of each key, appended as columns.
    """
    return _deduplicate_by_key(F.max, df, keys, order_by, measures)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the least row per key by ``order_by``, then by the other columns, nulls lowest."""
    return _deduplicate_by_key(F.min, df, keys, order_by, {})


def _deduplicate_by_key(
    agg_fn: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*sort_cols)).alias("_winner"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    output_cols = [name if name in keys else f"_winner.{name}" for name in columns]
    return deduplicated.select(*output_cols, *measures)


def filter_new_rows(
    df: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key isn't in ``existing``, which is None before the initial load."""
    if existing is None:
        return df
    return df.join(existing.select(*keys), list(keys), "left_anti").select(*df.columns)


def changed_columns(before: Column, after: Column, names: Sequence[str]) -> Column:
    """Return the comma-separated names of struct fields that differ, using null-safe equality."""
    changed = (when(~before[name].eqNullSafe(after[name]), name) for name in names)
    return concat_ws(",", *changed)


def get_max_value(df: DataFrame | None, column: str) -> Any:
    """Return the maximum of ``column``, or None if there is no table or no non-null value."""
    return None if df is None else df.agg(F.max(column)).first()[0]


def get_latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum ``column`` value, using a literal for predicate pushdown."""
    return df.filter(col(column) == literal(get_max_value(df, column)))


def split_backlog_and_latest(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split dated rows into two loads for a new table: the backfill and the latest date."""
    latest_date = literal(get_max_value(df, column))
    return df.filter(col(column) < latest_date), df.filter(col(column) == latest_date)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
