"""Exports for downstream systems: CSV folders and globally sorted Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, spark_partition_id, xxhash64

from stowline.filesystem import HadoopPath
from stowline.operators.joins import lookup_join
from stowline.runtime import get_parallelism, run_concurrently
from stowline.sources.csv_files import write_csv

# Spark zero-pads part numbers to five digits, so file names sort correctly only up to this limit.
_MAX_SORTED_FILES = 100_000


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str
) -> None:
    """Export each table as CSV to ``<location>/<name>``, replacing any previous export.

    All tables are written to a temporary folder and then renamed into place, so a failed write
    changes nothing. Replaced folders are archived under ``_replaced`` for a retention policy to
    clean up.
    """
    run_id = uuid.uuid4().hex[:12]
    temp_folder = f"{location}/_writing-{run_id}"
    try:
        write_jobs = (
            partial(write_csv, df, f"{temp_folder}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, write_jobs)
        for name in tables:
            if (target_path := HadoopPath(spark, f"{location}/{name}")).exists():
                target_path.move_to(
                    HadoopPath(spark, f"{location}/_replaced/{run_id}/{name}")
                )
            HadoopPath(spark, f"{temp_folder}/{name}").move_to(target_path)
    finally:
        HadoopPath(spark, temp_folder).remove_tree()


def write_sorted(
    df: DataFrame, key: str, folder: str, files: int | None = None
) -> None:
    """Write Parquet files to a new ``folder``, globally sorted by ``key`` with nulls last.

    File name order matches key order. Rows are range-partitioned on the key and a salt, so a
    skewed key can span several files.
    """
    files = files or get_parallelism(df.sparkSession)
    if files > _MAX_SORTED_FILES:
        raise ValueError(
            f"Name order holds for at most {_MAX_SORTED_FILES} files, not {files}"
        )
    sort_order = asc_nulls_last(key)
    salted_df = df.withColumn("_salt", xxhash64(*df.columns, spark_partition_id()))
    partitioned_df = salted_df.repartitionByRange(files, sort_order, "_salt").drop(
        "_salt"
    )
    partitioned_df.sortWithinPartitions(sort_order).write.option(
        "maxRecordsPerFile", 0
    ).parquet(folder)


def read_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder, adding a 1-based ``position`` ordered by file name and row index."""
    df = spark.read.parquet(folder).selectExpr(
        "*", "_metadata.file_name AS file_name", "_metadata.row_index AS position"
    )
    row_counts = dict(sorted(df.groupBy("file_name").count().collect()))
    offsets = list(accumulate(row_counts.values(), initial=1))[:-1]
    offset_table = pa.table(
        {
            "file_name": pa.array(list(row_counts), pa.string()),
            "_start": pa.array(offsets, pa.int64()),
        }
    )
    joined_df = lookup_join(df, spark.createDataFrame(offset_table), "file_name")
    return joined_df.withColumn("position", expr("_start + position")).drop(
        "file_name", "_start"
    )
