"""Running totals updated incrementally from micro-batch deltas.

Shuffles and writes scale with the batch size rather than with the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.runtime import materialize
from stowline.sources.store import Store


def add_to_totals(
    output: Store, table: str, deltas: DataFrame, keys: Sequence[str]
) -> None:
    """Add ``deltas`` to the stored totals, deleting any key whose first measure reaches 0."""
    measures = [name for name in deltas.columns if name not in keys]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    totals = deltas.groupBy(*keys).agg(*sum_exprs)
    if table in output:
        totals = materialize(totals)
        totals = (
            totals.unionByName(output.matching(table, totals, keys))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
    is_zero = col(measures[0]) == 0
    output.upsert(table, totals.filter(~is_zero), keys, deleted=totals.filter(is_zero))
