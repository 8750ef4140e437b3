"""A message log archive, partitioned by arrival date, that replaces expired partitions with summaries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.schemas import MESSAGE_SCHEMA
from kerbflow.sinks.batches import conform_to_schema, empty_dataframe
from kerbflow.storage import StoragePath

DATE_COLUMN = "arrival_date"
_REPLACED = "_replaced"


class ExpiringArchive:
    """Writes ``messages/<batch>/arrival_date=...`` and ``summaries/<pass>/arrival_date=...`` under ``path``.

    ``summarise`` aggregates messages into rows of ``summary_schema``, which must include ``arrival_date``
    and a ``messages`` count. Each expiry pass is committed atomically with the list of folders it
    replaces, so every message is counted exactly once, even after a crash.

    Replaced folders written by this run are deleted. Those from earlier runs are no longer read, and
    :meth:`overdue_folders` lists them for the storage retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        summarise: Callable[[DataFrame], DataFrame],
        summary_schema: str,
    ):
        self.spark, self.summarise = spark, summarise
        self.summary_schema = StructType.fromDDL(summary_schema)
        self._messages = StoragePath(spark, path) / "messages"
        self._summaries = StoragePath(spark, path) / "summaries"
        self._written: set[str] = set()

    def add(self, log: DataFrame) -> None:
        """Archive the messages in ``log`` whose seq is above the last archived seq."""
        last_seq = max(
            (int(name.partition("=")[2]) for name in self._messages.names()),
            default=None,
        )
        new_df = log if last_seq is None else log.where(F.col("seq") > last_seq)
        end_seq = new_df.agg(F.max("seq")).first()[0]
        staging_dir = self._messages.draft()
        if end_seq is not None:
            # Keep log order so that each task covers few dates and therefore writes few files.
            dated_df = new_df.where(F.col("seq") <= end_seq).withColumn(
                DATE_COLUMN, F.to_date("arrived_at")
            )
            dated_df.write.partitionBy(DATE_COLUMN).parquet(staging_dir.path)
            if self._messages.commit(staging_dir, name := f"copied_to={end_seq}"):
                self._written.add(name)

    def expire(self, as_of: date, retention_days: int = 30) -> None:
        """Summarise partitions more than ``retention_days`` before ``as_of``, leaving the others untouched."""
        cutoff_date = as_of - timedelta(days=retention_days)
        if expired := [
            folder
            for folder in self._kept()
            if date.fromisoformat(folder.rpartition("=")[2]) < cutoff_date
        ]:
            messages = self._read_messages(expired)
            staging_dir = self._summaries.draft()
            summaries = conform_to_schema(
                self.summarise(messages), self.summary_schema
            ).hint("rebalance", DATE_COLUMN)
            summaries.write.partitionBy(DATE_COLUMN).parquet(staging_dir.path)
            _check_counts(
                messages,
                self.spark.read.schema(self.summary_schema).parquet(staging_dir.path),
            )
            staging_dir.write_json(_REPLACED, expired)
            self._summaries.commit(
                staging_dir, f"pass={cutoff_date}-{uuid.uuid4().hex}"
            )
        for folder in self._replaced():
            if folder.partition("/")[0] in self._written:
                (self._messages / folder).remove()

    def messages(self) -> DataFrame:
        return self._read_messages(self._kept())

    def summaries(self) -> DataFrame:
        """Read all summaries. A date that received late messages after expiring has rows from multiple passes."""
        if not self._summaries.names():
            return empty_dataframe(self.spark, self.summary_schema)
        return conform_to_schema(
            self.spark.read.schema(self.summary_schema).parquet(self._summaries.path),
            self.summary_schema,
        )

    def overdue_folders(self) -> list[StoragePath]:
        return [
            folder
            for name in sorted(self._replaced())
            if (folder := self._messages / name).exists()
        ]

    def _replaced(self) -> set[str]:
        pass_dirs = (self._summaries / name for name in self._summaries.names())
        return {
            folder
            for pass_dir in pass_dirs
            for folder in (pass_dir / _REPLACED).read_json()
        }

    def _kept(self) -> list[str]:
        all_folders = {
            f"{batch}/{day}"
            for batch in self._messages.names()
            for day in (self._messages / batch).names()
        }
        return sorted(all_folders - self._replaced())

    def _read_messages(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{MESSAGE_SCHEMA}, {DATE_COLUMN} date")
        root = self._messages.path
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return conform_to_schema(
            reader.parquet(*[f"{root}/{folder}" for folder in folders]), schema
        )


def _check_counts(messages: DataFrame, summaries: DataFrame) -> None:
    signed_counts = summaries.select(DATE_COLUMN, "messages").union(
        messages.select(DATE_COLUMN, F.lit(-1))
    )
    if (
        mismatch := signed_counts.groupBy(DATE_COLUMN)
        .agg(F.sum("messages").alias("excess"))
        .where(F.col("excess") != 0)
        .first()
    ):
        raise ValueError(
            f"the summaries of {mismatch[DATE_COLUMN]} are off by {mismatch.excess} messages; nothing was expired"
        )
