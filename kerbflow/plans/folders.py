"""The input and working directories of a job run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.session import configure, new_scratch_path, write_table
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sinks.logged import CommitLogFolder
from kerbflow.sources.capture import Cursor, read_stored_cursor
from kerbflow.sources.tables import ParquetTable
from kerbflow.sources.topics import ArchivedLog, FolderTopic
from kerbflow.streaming.runner import StreamRunner


class DataDir:
    """An input directory with one ``<name>.parquet`` file or directory per table and exported log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.folder = str(path).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def log(self, name: str, spread: bool = True) -> ArchivedLog:
        key_column = "device_topic" if name == "device_messages" else "msg_key"
        return ArchivedLog(self.spark, self.path(name), key_column, spread)

    def read(self, name: str) -> DataFrame:
        return (self.table(name) if name in TABLE_SCHEMAS else self.log(name)).read()

    def cursor(self, source_table: str) -> Cursor:
        return read_stored_cursor(self.read("capture_cursors"), source_table)


class WorkDir:
    """The working directory for a run's topics, tables and checkpoints; defaults to a new shared scratch path.

    A stream restarted with the same directory resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure(spark)
        self.folder = str(path or new_scratch_path(spark, "run")).rstrip("/")
        self.runner = StreamRunner(spark, self.path("progress"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(f"topics/{name}"))

    def batches(self, name: str, schema: str) -> CommitLogFolder:
        return CommitLogFolder(self.spark, self.path(name), schema)

    def keyed(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, self.path(name))
