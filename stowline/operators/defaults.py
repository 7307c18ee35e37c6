"""Schema alignment for appending by column name to a table with defaults and NOT NULL columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class DeclaredColumn:
    name: str
    data_type: str
    default: Column | None = None
    required: bool = False


def declared_schema(columns: Sequence[DeclaredColumn]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{column.name} {column.data_type}" for column in columns)
    )


def with_defaults(df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Align ``df`` to the declared schema so that it can be appended.

    Missing columns take their defaults, while explicit nulls stay null. An unknown column raises
    immediately; a null in a required column fails the job that writes the rows.
    """
    input_columns = set(df.columns)
    if unknown_columns := input_columns - {column.name for column in columns}:
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}"
        )

    def resolve_column(column: DeclaredColumn) -> Column:
        value = (
            col(column.name) if column.name in input_columns else lit(column.default)
        )
        if column.required:
            value = coalesce(value, raise_error(f"{column.name} must not be null"))
        return value.cast(column.data_type).alias(column.name)

    return df.select(*map(resolve_column, columns))
