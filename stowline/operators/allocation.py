"""Allocate the top-ranked items to each recipient, up to its capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stowline.operators.joins import fan_out_join
from stowline.operators.numbering import number_rows

_RANKS_PER_RUN = 64


def allocate(
    items: DataFrame, order_by: Sequence[str], recipients: DataFrame
) -> DataFrame:
    """Pair each recipient with the first ``capacity`` items, numbered in ``assignment_rank``.

    Items are ranked once and bucketed by rank, and each recipient joins only the buckets within its
    capacity. All recipients need the first bucket, which skews the join key, so the join is
    partitioned by output size.
    """
    ranked = number_rows(items, order_by, "assignment_rank")
    capped = recipients.withColumn(
        "_taken", expr(f"bigint(least(capacity, {ranked.count()}))")
    )
    buckets = expr(f"explode(sequence(0, (_taken - 1) DIV {_RANKS_PER_RUN}))")
    requests = capped.filter("capacity >= 1 AND _taken >= 1").withColumn(
        "_run", buckets
    )
    bucketed_items = ranked.withColumn(
        "_run", expr(f"(assignment_rank - 1) DIV {_RANKS_PER_RUN}")
    )
    pairs = fan_out_join(requests, bucketed_items, "_run", recipients.columns).filter(
        "assignment_rank <= _taken"
    )
    return pairs.drop("_run", "_taken")
