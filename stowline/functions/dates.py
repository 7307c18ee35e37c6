"""Date expressions that are independent of ANSI mode and the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, make_dt_interval, trunc, when


def strict_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd (year 1 or later), returning null if invalid.

    A plain cast would also accept '2024', '2024-1-5' and padded strings.
    """
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def day_start(date_col: str) -> Column:
    """Convert a date column to a ``timestamp_ntz`` at midnight."""
    return col(date_col).cast("timestamp_ntz")


def month_start(datetime_col: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the first day of the month."""
    return trunc(col(datetime_col).cast("date"), "month")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))
