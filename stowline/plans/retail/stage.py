"""The stage layer: delivered CSV files, cast to their schemas and stored without cleansing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from stowline.filesystem import HadoopPath
from stowline.functions.literals import literal
from stowline.operators.changes import union_all, filter_new_rows
from stowline.plans.retail.cleansing import ENTITIES
from stowline.runtime import run_concurrently
from stowline.sources.csv_files import read_csv
from stowline.sources.store import Store
from stowline.sources.tables import SCHEMAS

LOADED_FILES = "loaded_files"
_GLOB_METACHARACTERS = r"[][{}*?\\]"
_DELIVERY_PREFIX = "batch_date="
_DELIVERIES_PER_COMMIT = 10


class DeliveryError(RuntimeError):
    """Raised when deliveries fail to load. They add no rows; the others are still committed."""


def delivery_folder(input_folder: str, table: str, batch_date: date | str) -> str:
    """Return the expected folder of a table's CSV delivery for ``batch_date``."""
    return f"{input_folder}/{table}/{_DELIVERY_PREFIX}{batch_date}"


def load_stage(
    spark: SparkSession,
    input_folder: str,
    stage_location: str,
    line_breaks_in_values: bool = True,
) -> Store:
    """Incrementally load new CSV files under ``input_folder``, tracking loaded files by path.

    Files are expected in ``<table>/batch_date=<yyyy-MM-dd>`` folders and may arrive late for an
    already loaded date. A folder's new files are committed atomically with their ``loaded_files``
    entries, and committed folders survive an interrupted job. A malformed file fails the job, but
    only after the valid folders have been committed.
    """
    if not HadoopPath(spark, input_folder).exists():
        raise FileNotFoundError(f"There is no input folder {input_folder}")
    schemas = {
        entity.table: StructType.fromDDL(SCHEMAS[entity.table]) for entity in ENTITIES
    }
    with Store(spark, stage_location).transaction() as stage:
        stage.create(LOADED_FILES, StructType.fromDDL("file string"))
        for table, schema in schemas.items():
            stage.create(table, schema, partition_by=["batch_date"])
    failures: dict[str, Exception] = {}

    def load_delivery(table: str, batch_date: str, files: list[str]) -> list[str]:
        paths = [
            re.sub(_GLOB_METACHARACTERS, r"\\\g<0>", f"{input_folder}/{file}")
            for file in files
        ]
        try:
            df = read_csv(spark, paths, schemas[table][:-1], line_breaks_in_values)
            stage.append(
                table,
                df.withColumn("batch_date", literal(date.fromisoformat(batch_date))),
            )
        except Exception as error:
            failures[delivery_folder(input_folder, table, batch_date)] = error
            return []
        return files

    load_jobs = [
        partial(load_delivery, *delivery)
        for delivery in _find_new_files(stage, input_folder)
    ]
    for start in range(0, len(load_jobs), _DELIVERIES_PER_COMMIT):
        with stage.transaction():
            loaded_files = run_concurrently(
                spark, load_jobs[start : start + _DELIVERIES_PER_COMMIT]
            )
            file_entries = pa.table(
                {"file": pa.array(chain(*loaded_files), pa.string())}
            )
            stage.append(LOADED_FILES, spark.createDataFrame(file_entries).coalesce(1))
    if failures:
        message = f"Could not load {', '.join(sorted(failures))}"
        raise DeliveryError(message) from failures[min(failures)]
    return stage


def delivery_profile(stage: Store) -> DataFrame:
    """Count rows, distinct rows, nulls and characters per staged delivery to detect data loss."""
    profile_dfs = []
    for entity in ENTITIES:
        df = stage.read(entity.table)
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in df.columns)
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        profile_df = distinct_df.groupBy(
            lit(entity.table).alias("table_name"), "batch_date"
        ).agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS distinct_rows"),
            expr(f"sum(copies * ({null_count_expr})) AS null_cells"),
            expr(
                f"sum(copies * length(concat_ws('', {', '.join(string_cols)}))) AS text_chars"
            ),
        )
        profile_dfs.append(profile_df)
    return union_all(profile_dfs)


def growth_by_run(stages: Sequence[Store]) -> DataFrame:
    """Return the stage's ``delivery_profile`` after each run, with the number of rows added.

    Each delivery has one row per run, zero-filled for runs before its first file arrived.
    """
    measures = ("row_count", "distinct_rows", "null_cells", "text_chars")
    profiles_df = union_all(
        delivery_profile(stage).withColumn("run_no", lit(run_no))
        for run_no, stage in enumerate(stages, 1)
    )
    measures_by_run = map_from_entries(
        collect_list(struct("run_no", struct(*measures)))
    )
    added_rows_expr = (
        "zeroifnull(runs[run_no].row_count) - zeroifnull(runs[run_no - 1].row_count)"
    )
    return (
        profiles_df.groupBy("table_name", "batch_date")
        .agg(measures_by_run.alias("runs"))
        .withColumn("run_no", expr(f"explode(sequence(1, {len(stages)}))"))
        .selectExpr(
            "run_no",
            "table_name",
            "batch_date",
            f"{added_rows_expr} AS added_rows",
            *(f"zeroifnull(runs[run_no].{name}) AS {name}" for name in measures),
        )
    )


def _find_new_files(stage: Store, input_folder: str) -> list[Row]:
    """Return (table, day, files) for each folder with files that have not been loaded.

    The result is collected to the driver because the reader needs explicit paths.
    """
    table_pattern = "|".join(entity.table for entity in ENTITIES)
    path_pattern = f"/(({table_pattern})/{_DELIVERY_PREFIX}([^/]*)/.+)$"
    listing_df = stage.spark.read.format("binaryFile").load(
        input_folder, recursiveFileLookup=True
    )
    files_df = listing_df.select(
        *(regexp_extract("path", path_pattern, group) for group in (1, 2, 3))
    )
    files_df = files_df.toDF("file", "table", "day").filter("file <> ''")
    new_files_df = filter_new_rows(files_df, stage.read(LOADED_FILES), ["file"])
    return sorted(
        new_files_df.groupBy("table", "day").agg(collect_list("file")).collect()
    )
