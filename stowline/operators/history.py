"""SCD Type 2 history: one row per version of a key's tracked columns.

History tables are append-only, with the schema (key, tracked columns, start_date, version_no). A
load inserts only new versions, and each end date is derived from the next version's start date. A
load therefore never rewrites the table, and no version can be closed without a successor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from stowline.operators.changes import changed_columns, greatest_per_key
from stowline.operators.joins import build_key_filter, lookup_join
from stowline.operators.numbering import number_rows_per_key
from stowline.runtime import materialize


def derive_new_versions(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the versions to append to ``history`` from periodic snapshots.

    ``snapshots`` has one row per key and ``start_date``, for any number of dates, so a key's window
    size is bounded by the number of dates. A row creates a version if its key is new or it differs
    from the previous row. Rows dated on or before the start of the key's current version are
    ignored, which makes reloading a snapshot idempotent. The output is in key order, so a later
    load reads only the key ranges that it affects.
    """
    df = snapshots.select(key, *tracked_cols, "start_date", lit(0).alias("version_no"))
    key_window = Window.partitionBy(key).orderBy("start_date")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if history is not None:
        df = materialize(df)
        existing = history.transform(build_key_filter(df, [key])).select(*df.columns)
        current_start = F.max(expr("if(version_no > 0, start_date, NULL)")).over(
            full_window
        )
        df = (
            df.unionByName(existing)
            .withColumn("_open_since", current_start)
            .filter("version_no > 0 OR _open_since IS NULL OR start_date > _open_since")
        )
    values = struct(*tracked_cols)
    compared = df.withColumns(
        {
            "_unchanged": values.eqNullSafe(lag(values).over(key_window)),
            "_stored_versions": F.max("version_no").over(full_window),
        }
    )
    version_no = col("_stored_versions") + row_number().over(key_window)
    new_versions = compared.filter("version_no = 0 AND NOT _unchanged")
    return new_versions.select(
        key, *tracked_cols, "start_date", version_no.alias("version_no")
    )


def derive_new_versions_from_events(
    history: DataFrame,
    events: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Return the versions to append to ``history`` from a change log.

    ``events`` must all be later than the history, and have a ``start_date`` and a unique
    ``order_by`` value. Keys may be heavily skewed, so each event is matched to its predecessor with
    a self-join on position instead of a window.
    """
    values = struct(*tracked_cols)
    numbered = number_rows_per_key(events, [key], [order_by], "_position")
    current = get_current_versions(
        lookup_join(history, numbered.select(key).distinct(), key, "left_semi"), key
    )
    prev_versions = current.select(
        key, lit(1).alias("_position"), values.alias("_before")
    )
    prev_events = numbered.select(
        key, (col("_position") + 1).alias("_position"), values
    )
    paired = numbered.join(prev_versions.union(prev_events), [key, "_position"], "left")
    changes = paired.filter(~values.eqNullSafe(col("_before"))).drop("_before")
    new_versions = number_rows_per_key(changes, [key], [order_by], "_opened")
    return lookup_join(
        new_versions, current.select(key, "version_no"), key, "left"
    ).selectExpr(
        key,
        *tracked_cols,
        "start_date",
        "int(coalesce(version_no, 0) + _opened) AS version_no",
    )


def get_current_versions(history: DataFrame, key: str) -> DataFrame:
    """Return the current version of each key."""
    return greatest_per_key(history, [key], ["version_no"])


def with_end_dates(history: DataFrame, key: str, open_end_date: Column) -> DataFrame:
    """Add each version's exclusive ``end_date`` to a history built from periodic snapshots."""
    next_start = lead("start_date").over(Window.partitionBy(key).orderBy("version_no"))
    return history.withColumn("end_date", coalesce(next_start, open_end_date))


def with_event_end_dates(
    history: DataFrame, key: str, open_end_date: Column
) -> DataFrame:
    """Add each version's exclusive ``end_date`` to a change-log history, which may be skewed."""
    next_versions = history.selectExpr(
        key, "version_no - 1 AS version_no", "start_date AS end_date"
    )
    joined = history.join(next_versions, [key, "version_no"], "left")
    return joined.withColumn("end_date", coalesce("end_date", open_end_date))


def find_changed_keys(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the key, ``order_by`` value and ``changed_columns`` of each tracked change."""
    after = struct(*tracked_cols)
    before = lag(after).over(Window.partitionBy(key).orderBy(order_by))
    pairs = snapshots.select(
        key, order_by, before.alias("before"), after.alias("after")
    )
    changed = changed_columns(col("before"), col("after"), tracked_cols)
    return pairs.filter("before <> after").select(
        key, order_by, changed.alias("changed_columns")
    )
