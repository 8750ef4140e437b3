"""An append-only Parquet table with a commit log, so streaming readers avoid directory listings."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbflow.sinks.batches import BatchFolder, conform_to_schema, consume
from kerbflow.storage import Journal, get_java_class

_COMMIT_LOG = "_spark_metadata"
# A retry only replays a job's last batch, so only the most recent tokens are needed.
_MAX_RETAINED_TOKENS = 100

_write_locks: dict[str, Lock] = defaultdict(Lock)


class CommitLogFolder(BatchFolder):
    """A flat folder written by Spark's streaming file sink, whose commit log tracks the committed files.

    Spark readers detect the log automatically and use it instead of listing the folder. With a
    ``retention``, older files expire from the log, which bounds its size, but they are not deleted.
    Writes from jobs in the same application are serialized by a lock. As with any file sink, other
    applications must not write concurrently, and the folder cannot be moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        retention: timedelta | None = None,
    ):
        super().__init__(spark, path, schema)
        self.retention = retention
        self._claims = Journal(self.folder / "_tokens")

    def append(self, df: DataFrame, token: str) -> None:
        """Append a batch idempotently. The sink tracks batches by id, so the next id is reserved for ``token`` first."""
        with _write_locks[self.folder.uri()]:
            batch_ids = self._committed()
            if token in batch_ids:
                return consume(df)
            sink = self._sink
            batch_id = max(batch_ids.values(), default=-1) + 1
            if self._is_logged(batch_id):
                raise FileExistsError(
                    f"another writer has added batch {batch_id} to {self.folder.path}"
                )
            self._claims.add(
                token,
                dict([*batch_ids.items(), (token, batch_id)][-_MAX_RETAINED_TOKENS:]),
            )
            sink.addBatch(batch_id, conform_to_schema(df, self.schema)._jdf)

    def batch_count(self) -> int:
        return max(self._committed().values(), default=-1) + 1

    def _committed(self) -> dict[str, int]:
        """Map recent tokens to batch ids, ignoring the last reservation if its writer failed before committing."""
        batch_ids = self._claims.last({})
        if batch_ids and not self._is_logged(max(batch_ids.values())):
            batch_ids.popitem()
        return batch_ids

    def _is_logged(self, batch_id: int) -> bool:
        return any(
            (self.folder / f"{_COMMIT_LOG}/{batch_id}{suffix}").exists()
            for suffix in ("", ".compact")
        )

    @cached_property
    def _sink(self) -> Any:
        """The JVM file sink, called directly because ``writeStream`` cannot write a polled or ``foreachBatch`` batch."""
        if not (self.folder / _COMMIT_LOG).exists() and self.folder.names():
            raise FileExistsError(
                f"{self.folder.path} holds files that a commit log would hide; use a new folder"
            )
        options = (
            {"retention": f"{self.retention // timedelta(milliseconds=1)}ms"}
            if self.retention
            else {}
        )
        python_utils = get_java_class(
            self.spark, "org.apache.spark.api.python.PythonUtils"
        )
        execution_package = "org.apache.spark.sql.execution"
        parquet_format = get_java_class(
            self.spark, f"{execution_package}.datasources.parquet.ParquetFileFormat"
        )()
        sink_class = get_java_class(
            self.spark, f"{execution_package}.streaming.sinks.FileStreamSink"
        )
        return sink_class(
            self.spark._jsparkSession,
            self.folder.path,
            parquet_format,
            python_utils.toSeq([]),
            python_utils.toScalaMap(options),
        )


class FailOnRejectSink(CommitLogFolder):
    """A dead-letter sink that writes rejected messages and then fails the job if there were any."""

    def append(self, df: DataFrame, token: str) -> None:
        super().append(df, token)
        if not df.isEmpty():
            raise ValueError(
                f"some messages were rejected; they are in {self.folder.path}"
            )
