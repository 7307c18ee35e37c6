"""Consecutive, deterministic row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from stowline.functions.literals import bigint_array
from stowline.operators.joins import lookup_join
from stowline.runtime import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers ``after + 1, after + 2, ...`` as ``output_col``, ordered by ``order_by``.

    The rows are range-partitioned, sorted and materialized, which fixes the sampled range bounds. A
    row's number is its index in its partition plus the sizes of the preceding partitions; only
    those sizes are collected to the driver. If ``order_by`` is a total order, the numbers don't
    depend on the input partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))
    index = col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    return indexed.withColumn(
        output_col, _partition_row_offset(indexed) + index + (after + 1)
    ).drop("_place")


def _partition_row_offset(indexed: DataFrame) -> Column:
    """Return the total row count of the partitions preceding each row's partition."""
    if len(indexed.inputFiles()) <= 1:
        return lit(0)
    partition_id = shiftright("_place", _INDEX_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    sizes = (row_counts.get(index, 0) for index in range(max(row_counts, default=0)))
    return get(bigint_array(accumulate(sizes, initial=0)), partition_id)


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add row numbers 1, 2, ... per non-null key as ``output_col``, ordered by ``order_by``.

    Unlike ``row_number``, this distributes a hot key across many tasks.
    """
    numbered = number_rows(df, [*keys, *order_by], output_col)
    offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    rebased = lookup_join(numbered, offsets, keys).withColumn(
        output_col, col(output_col) - col("_first") + 1
    )
    return rebased.drop("_first")


def quantile_slice(df: DataFrame, column: str, num_slices: int) -> Column:
    """Return a slice number that splits ``df`` into ascending quantiles of the integer ``column``.

    Adding it to an ordered window's partition keys splits a hot key across ``num_slices`` tasks.
    """
    quantiles = df.approxQuantile(
        column, [index / num_slices for index in range(num_slices)], 0.2 / num_slices
    )
    splits = sorted({int(quantile) for quantile in quantiles[1:]})
    # Quantiles are returned as doubles, which can round up past the largest bigint.
    bounds = bigint_array([min(split, 2**63 - 1) for split in splits])
    step_sizes = bigint_array(
        [1 << bit for bit in reversed(range(len(splits).bit_length()))]
    )

    def binary_search_step(acc: Column, step: Column) -> Column:
        at_or_above_bound = get(bounds, (acc + step - 1).cast("int")) <= col(column)
        return when(at_or_above_bound, acc + step).otherwise(acc)

    return aggregate(step_sizes, lit(0).cast("bigint"), binary_search_step)
