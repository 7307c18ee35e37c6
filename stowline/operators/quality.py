"""Data quality checks that report violations without modifying the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    when,
)

# Size of the duplicate-key bitmap, in 64-bit words.
_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class Constraint:
    """A column constraint, with the SQL aggregate that counts the rows violating it."""

    column: str
    rule: str
    violations: str


def not_null(column: str) -> Constraint:
    return Constraint(column, "not_null", f"count_if({column} IS NULL)")


def unique(column: str, per: Sequence[str] = ()) -> Constraint:
    """Require non-null (``column``, ``per``) keys to be unique. Each extra row is a violation."""
    keys = [column, *per]
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in keys)
    return Constraint(
        column,
        "unique",
        f"count_if({not_null_sql}) - count(DISTINCT {', '.join(keys)})",
    )


def max_length(column: str, max_chars: int) -> Constraint:
    return Constraint(column, "length", f"count_if(length({column}) > {max_chars})")


def max_precision(column: str, precision: int, scale: int) -> Constraint:
    """Require values to be within the range of a decimal(``precision``, ``scale``)."""
    limit = 10 ** (precision - scale)
    return Constraint(column, "precision", f"count_if(abs({column}) >= {limit})")


def count_constraint_violations(
    df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one (column_name, rule, violations) row per constraint, computed in a single pass."""
    count_exprs = (
        f"named_struct('column_name', '{constraint.column}', 'rule', '{constraint.rule}', "
        f"'violations', {constraint.violations})"
        for constraint in constraints
    )
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        inline("counts")
    )


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule whose condition is true, with the rule's name in ``rule``."""
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.withColumn("rule", explode(violated_rules)).filter("rule IS NOT NULL")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct rows (``variants``)."""
    row_counts = (
        _filter_duplicate_candidates(df, keys)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        row_counts.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
    )


def _filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus a few false positives, without shuffling full rows.

    Each duplicate key sets one bit in a fixed-size bitmap, which is broadcast as a Bloom filter.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {_BITMAP_WORDS})").alias(
        "_word"
    )
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    bitmap = duplicate_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word")
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return non-null foreign keys not in ``parent_ids``, as (column_name, missing_id, row_count).

    Both sides are reduced to one row per id before the join.
    """
    referenced_ids = (
        child_df.filter(col(foreign_key).isNotNull())
        .groupBy(col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("row_count"))
    )
    orphans = referenced_ids.join(
        parent_ids.toDF("missing_id").distinct(), "missing_id", "left_anti"
    )
    return orphans.select(
        lit(foreign_key).alias("column_name"), "missing_id", "row_count"
    )
