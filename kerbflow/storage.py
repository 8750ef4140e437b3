"""File utilities for any file system that Spark can read (HDFS, object stores, local)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a Java class by its fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = get_java_class(spark, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for programs that do not know Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def draft(self) -> StoragePath:
        """Return a unique, hidden staging path in this directory, to write to and then pass to :meth:`commit`."""
        return self / f"_drafts/{uuid.uuid4().hex}"

    def commit(self, staging_path: StoragePath, name: str) -> bool:
        """Atomically rename a fully written staging path to ``name``.

        The first commit wins: if ``name`` already exists, delete the staging path and return False.
        """
        target = self / name
        if target.exists():
            staging_path.remove()
            return False
        if not self._system.rename(staging_path._path, target._path):
            raise OSError(f"could not rename {staging_path.path} to {target.path}")
        return True

    def write_json(self, name: str, content: Any) -> None:
        """Stage a small JSON document and commit it to this directory."""
        staging_path = self.draft()
        output_stream = self._system.create(staging_path._path, False)
        try:
            output_stream.write(bytearray(json.dumps(content).encode()))
        finally:
            output_stream.close()
        self.commit(staging_path, name)

    def read_json(self) -> Any:
        input_stream = self._system.open(self._path)
        try:
            return json.loads(bytes(input_stream.readAllBytes()))
        finally:
            input_stream.close()

    def remove(self) -> None:
        """Delete recursively. Use only for staging paths, records and table versions the caller wrote in this run."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete on JVM exit. Use only for temporary tables the caller wrote in this run."""
        self._system.deleteOnExit(self._path)


class Journal:
    """A directory of sequentially numbered JSON records, where the latest record is the current state.

    Each run retains only the last two records that it wrote.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._written: list[str] = []

    def next_number(self) -> int:
        names = self.folder.names()
        return int(names[-1].partition("-")[0]) + 1 if names else 0

    def has(self, token: str) -> bool:
        """Return whether a retained record was written with ``token``, which indicates a retried batch."""
        return any(name.partition("-")[2] == token for name in self.folder.names())

    def last(self, default: Any = None) -> Any:
        names = self.folder.names()
        return (self.folder / names[-1]).read_json() if names else default

    def add(self, token: str, content: Any) -> None:
        name = f"{self.next_number():012d}-{token}"
        self.folder.write_json(name, content)
        self._written.append(name)
        if len(self._written) > 2:
            (self.folder / self._written.pop(0)).remove()
