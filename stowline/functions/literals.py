"""Literals that ``lit`` does not support or builds slowly."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def literal(value: Any) -> Column:
    """Build a literal like ``lit``, with added support for dates before the year 1000."""
    return expr(f"DATE '{value}'") if type(value) is date else lit(value)


def date_array(days: Iterable[date]) -> Column:
    """Build an array literal of the distinct ``days``, in ascending order."""
    dates_sql = ", ".join(f"'{day}'" for day in sorted(set(days)))
    return expr(f"CAST(array({dates_sql}) AS array<date>)")


def bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array that is a single constant in the query plan, regardless of length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")
