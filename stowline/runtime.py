"""Scratch space, lineage truncation and concurrency helpers for multi-step jobs."""

from __future__ import annotations

import atexit
import contextvars
import functools
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from stowline.filesystem import HadoopPath

T = TypeVar("T")

_scratch_lock = threading.Lock()
_intermediates: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "intermediates", default=None
)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused location inside the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _scratch_lock:
        return _single_process_root()


@functools.cache
def _single_process_root() -> str:
    """Return a temporary scratch root for local mode, removed at process exit."""
    own_folder = tempfile.mkdtemp(prefix="stowline-")
    atexit.register(shutil.rmtree, own_folder, ignore_errors=True)
    return f"file:{own_folder}"


def new_intermediate_folder(spark: SparkSession) -> str:
    """Return a scratch folder path and register it for cleanup.

    The folder is removed when the enclosing ``releasing_intermediates`` block exits, or at
    process exit if there is none.
    """
    folder = new_scratch_folder(spark, "step")
    if (tracked_folders := _intermediates.get()) is not None:
        tracked_folders.append(folder)
    else:
        atexit.register(_remove_at_exit, HadoopPath(spark, folder))
    return folder


def _remove_at_exit(own_folder: HadoopPath) -> None:
    with suppress(Py4JError, ConnectionError):  # The JVM may have already shut down.
        own_folder.remove_tree()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space once and return a DataFrame that scans the result.

    Unlike a cache, the result survives executor loss. Unlike ``checkpoint()``, it gives downstream
    steps column pruning and size statistics.
    """
    return _write_and_read_back(df, new_intermediate_folder(df.sparkSession))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then remove the intermediates it created."""
    folder = new_intermediate_folder(spark)
    with releasing_intermediates(spark):
        return _write_and_read_back(build_df(), folder)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the intermediates that ``materialize`` wrote inside the block."""
    tracked_folders: list[str] = []
    token = _intermediates.set(tracked_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in tracked_folders:
            HadoopPath(spark, folder).remove_tree()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition inputs with fewer files than cores to parallelize expensive per-row work.

    Inputs with enough files are already parallel and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, xxhash64(key))
        if len(df.inputFiles()) < num_cores
        else df
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before raising the first failure, so no writes remain in flight.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
