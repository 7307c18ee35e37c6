"""Joins between large, possibly skewed tables and their lookup or dimension tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    width_bucket,
    zeroifnull,
)

from stowline.functions.literals import literal
from stowline.runtime import materialize, get_parallelism

# Target output rows per fan-out task. A partitioned write sorts all of them in that same task.
_ROWS_PER_TASK = 1_000_000
_SHARES_PER_TASK = 32
_BROADCAST_KEYS = 500_000
_HASHED_KEYS_PER_TASK = 2_000_000
_KEY_RANGES = 32
_TO_DOUBLE_SQL = {"bigint": "double({})", "date": "double(unix_date({}))"}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    No join hint is set: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits
    the skewed partitions of ``df``. Skew handling applies only when both sides come directly from a
    shuffle, which is not the case for a table just grouped by the join key. Rewriting the lookup
    key as an equivalent expression forces a separate shuffle. Aggregate by the join key before the
    lookup rather than after it, since Spark won't split partitions that the next step relies on.

    ``where`` is an additional join condition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_exprs = {f"_{key}": greatest(key, key) for key in keys}
    conditions = [col(key) == col(f"_{key}") for key in keys]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumns(key_exprs).drop(*keys), conditions, how).drop(
        *key_exprs
    )


def with_hash_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a hash join hint to a narrow, materialized table so that ``lookup_join`` avoids a sort.

    By default, Spark uses a sort-merge join once the table is too large to broadcast, and task
    memory then scales with the larger side. No hint is added if partitions might not fit in memory.
    """
    row_count = lookup_df.count()
    if row_count <= _BROADCAST_KEYS:
        return broadcast(lookup_df)
    num_partitions = int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup_df.hint("shuffle_hash")
        if row_count <= num_partitions * _HASHED_KEYS_PER_TASK
        else lookup_df
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_id: str | Sequence[str],
    estimate: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right``, which has many rows per key, balancing output across tasks.

    Adaptive query execution sizes tasks by their input and does not account for join fan-out. The
    output rows are therefore counted first, and keys with a large output are salted by ``row_id``.
    Counting rescans ``left``, unless a cheaper ``estimate`` with roughly the same keys is given.
    """
    row_id = row_id if isinstance(row_id, str) else ", ".join(row_id)
    left_counts, right_counts = (
        df.groupBy(key).count() for df in (estimate or left, right)
    )
    pair_count = (left_counts["count"] * right_counts["count"]).alias("n")
    output_counts = materialize(
        left_counts.join(right_counts, key).select(key, pair_count)
    )
    total_rows = output_counts.agg(F.sum("n")).first()[0] or 1
    num_tasks = max(
        get_parallelism(left.sparkSession), math.ceil(total_rows / _ROWS_PER_TASK)
    )
    salt_counts = output_counts.select(
        key, ceil(col("n") / total_rows * num_tasks * _SHARES_PER_TASK).alias("_salts")
    )
    # Safe to broadcast: fewer than num_tasks * _SHARES_PER_TASK keys can have multiple salts.
    hot_keys = broadcast(salt_counts.filter("_salts > 1"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        df = (
            df.join(hot_keys, key, "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", expr(salt_sql))
        )
        return df.drop("_salts").repartition(num_tasks, key, "_salt")

    salted_left = add_salt(left, f"pmod(xxhash64({row_id}), _salts)")
    replicated_right = add_salt(right, "explode(sequence(0L, _salts - 1))")
    return salted_left.join(replicated_right.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the rows whose key occurs in ``batch``.

    Use this to match a small batch against a large table without shuffling the table. The batch's
    ranges of the first key are pushed down to the scan, which skips files and pages outside them if
    the table was written in key order. A late-arriving row adds a range instead of widening one.
    """
    first_key = col(keys[0])
    predicates = [
        first_key.between(*map(literal, bounds))
        for bounds in _find_occupied_ranges(batch, keys[0])
    ]
    in_range = reduce(Column.__or__, predicates, lit(False))
    batch_keys = batch.select(*keys).distinct()
    return lambda df: lookup_join(df.filter(in_range), batch_keys, keys, "left_semi")


def _find_occupied_ranges(batch: DataFrame, key: str) -> list[tuple]:
    """Split keys into equal-width buckets and return (min, max) per run of non-empty buckets."""
    values = batch.select(key).filter(isnotnull(key))
    cast_template = _TO_DOUBLE_SQL.get(dict(values.dtypes)[key])
    if cast_template is None:
        return values.agg(F.min(key), F.max(key)).collect()
    numeric_key = expr(cast_template.format(key))
    low, high = values.agg(F.min(numeric_key), F.max(numeric_key)).first()
    bucket = zeroifnull(width_bucket(numeric_key, lit(low), lit(high), _KEY_RANGES))
    ranges = {}
    for bucket_id, start, end in sorted(
        values.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ):
        ranges[bucket_id] = ranges.pop(bucket_id - 1, [start])[0], end
    return list(ranges.values())


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, as_of_col: str, valid_from_col: str
) -> DataFrame:
    """Left-join each row to its key's latest version on or before ``as_of_col``.

    ``versions`` has one row per key and ``valid_from_col``. It comes from periodic snapshots, so
    each key has few versions.
    """
    valid_to = lead(valid_from_col).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    intervals = versions.withColumn("_until", valid_to).withColumnRenamed(
        valid_from_col, "_since"
    )
    is_effective = expr(
        f"_since <= {as_of_col} AND (_until IS NULL OR {as_of_col} < _until)"
    )
    return lookup_join(df, intervals, key, "left", is_effective).drop(
        "_since", "_until"
    )
