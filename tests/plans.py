"""Helpers for capturing a job's physical plans and detecting patterns that don't scale."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

UNSCALABLE_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a window in a single partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}

written_plans: ContextVar[list[str] | None] = ContextVar("written_plans", default=None)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def scanned_rows(rows: DataFrame) -> int:
    """Execute the query and return the number of rows read by its file scans."""
    return _measure_operator_metric(rows, "FileSourceScanExec", "numOutputRows")


def measure_shuffle_bytes(rows: DataFrame) -> int:
    """Execute the query and return its total uncompressed shuffle size in bytes."""
    return _measure_operator_metric(rows, "ShuffleExchangeExec", "dataSize")


def _measure_operator_metric(rows: DataFrame, operator: str, metric: str) -> int:
    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return sum_metric(rows._jdf.queryExecution().executedPlan())


def rows_per_task(rows: DataFrame) -> list[int]:
    """Return the output row count of each task in the final stage, excluding empty partitions."""
    return [count for _, count in rows.groupBy(spark_partition_id()).count().collect()]


def find_unscalable_patterns(plans: list[str]) -> list[str]:
    return [
        name
        for name, pattern in UNSCALABLE_PATTERNS.items()
        if any(re.search(pattern, plan) for plan in plans)
    ]


@contextmanager
def recording_writes() -> Iterator[None]:
    """Append each Parquet write's plan to ``written_plans`` if it is set in the current context."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        if (plans := written_plans.get()) is not None:
            plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield
