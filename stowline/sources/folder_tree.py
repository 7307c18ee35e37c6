"""Read whole text files recursively from a directory tree.

Spark's file sources skip empty files and anything whose name starts with '_' or '.', and they
list the tree in one process. Here the executors both list and read the files, using Arrow
filesystems (local or mounted directories, S3, GCS and HDFS).
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stowline.filesystem import HadoopPath
from stowline.operators.changes import union_all
from stowline.runtime import materialize, get_parallelism

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
_FILE_SCHEMA = pa.schema({"file_path": pa.string(), "text": pa.string()})
_BATCH_BYTES = 16 << 20


def read_text_tree(
    spark: SparkSession, root: str, suffix: str, entries_per_task: int = 20_000
) -> DataFrame:
    """Read every file under ``root`` whose name ends in ``suffix`` as a (file_path, text) row.

    Paths are relative to the root. The text is unchanged, or null if the file isn't UTF-8.
    """
    uri = HadoopPath(spark, root).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(uri)
        records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_stream(
                base_path + path, compression=None
            ) as stream:
                content = stream.readall()
            records.append({"file_path": path, "text": _decode_utf8_or_none(content)})
            buffered_bytes += len(content) + len(path)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _FILE_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _FILE_SCHEMA)

    paths_df = _list_files(spark, uri, suffix, entries_per_task)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, paths_df.count() // entries_per_task
    )
    return paths_df.repartition(num_partitions, "path").mapInArrow(
        read_files, "file_path string, text string"
    )


def _list_files(
    spark: SparkSession, uri: str, suffix: str, entries_per_task: int
) -> DataFrame:
    """List the matching files with a distributed breadth-first traversal.

    Each task lists its assigned folders, descends until it has seen ``entries_per_task`` entries,
    and returns any unvisited folders. Those are repartitioned for the next iteration.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(uri)
        queue = deque(path for batch in batches for path in batch["path"].to_pylist())
        assigned_remaining, entry_count = len(queue), 0
        while queue and (assigned_remaining > 0 or entry_count < entries_per_task):
            folder = queue.popleft()
            entries = filesystem.get_file_info(fs.FileSelector(base_path + folder))
            assigned_remaining = assigned_remaining - 1
            entry_count = entry_count + len(entries)
            subfolders = [
                e.base_name for e in entries if e.type == fs.FileType.Directory
            ]
            queue += (f"{folder}{name}/" for name in subfolders)
            files = [
                folder + e.base_name
                for e in entries
                if e.is_file and e.path.endswith(suffix)
            ]
            if files:
                yield pa.record_batch(
                    [files, [False] * len(files)], schema=_ENTRY_SCHEMA
                )
        yield pa.record_batch([list(queue), [True] * len(queue)], schema=_ENTRY_SCHEMA)

    file_dfs = []
    folders_df = spark.sql("SELECT '' AS path")
    while True:
        entries_df = materialize(
            folders_df.mapInArrow(list_entries, "path string, is_folder boolean")
        )
        file_dfs.append(entries_df.filter("NOT is_folder").select("path"))
        unvisited_df = entries_df.filter("is_folder").select("path")
        if unvisited_df.isEmpty():
            return union_all(file_dfs)
        folders_df = unvisited_df.repartition(get_parallelism(spark), "path")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, base_path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem, base_path.rstrip("/") + "/"


def _decode_utf8_or_none(content: bytes) -> str | None:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None
