"""File utilities for the Hadoop file system configured in the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"Could not move {self._path.toString()} to {target._path.toString()}"
            )

    def remove_tree(self) -> None:
        """Delete this directory recursively. Use only on scratch directories this job created."""
        self._system.delete(self._path, True)
