"""Message logs with a common schema, whether backed by Kafka or Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.schemas import MESSAGE_SCHEMA
from kerbflow.sinks.logged import CommitLogFolder


class Source(Protocol):
    """A message log with the columns ``(seq, arrived_at, msg_key, msg_value)``."""

    def stream(self) -> DataFrame:
        """Stream the log from its earliest message.

        ``Runner.consume`` orders each micro-batch across partitions. Until then, seq is unique
        but only orders messages within a partition.
        """

    def read(self) -> DataFrame:
        """Read all messages currently in the log. A higher seq means a later arrival."""

    def snapshot(self, since: int | None = None) -> DataFrame:
        """Read current messages with the same seq as the stream, optionally from ``since`` (epoch microseconds)."""
        messages = self._unordered(since)
        return (
            messages
            if since is None
            else messages.where(F.col("arrived_at") >= F.timestamp_micros(F.lit(since)))
        )

    def _unordered(self, since: int | None) -> DataFrame:
        return self.read()


class Topic(Source, Protocol):
    def publish(self, messages: DataFrame, token: str) -> None:
        """Append ``(seq, msg_key, msg_value)`` rows. ``token`` is an idempotency token that is reused on retries.

        Readers see each key's messages in the order of the supplied seq, regardless of any
        shuffle.
        """


class FolderTopic(Topic):
    """A topic stored as Parquet files on shared storage. Each batch is committed atomically and exactly once.

    ``options`` are passed to Spark's file source. Batches older than ``retention`` are not visible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        retention: timedelta | None = None,
    ):
        self.spark = spark
        self.batches = CommitLogFolder(spark, path, MESSAGE_SCHEMA, retention)
        self.options = dict(options or {})

    def stream(self) -> DataFrame:
        return self.batches.stream(**self.options)

    def read(self) -> DataFrame:
        return self.batches.read()

    def publish(self, messages: DataFrame, token: str) -> None:
        arrived_at = F.current_timestamp().alias("arrived_at")
        self.batches.append(
            messages.select("seq", arrived_at, "msg_key", "msg_value"), token
        )


@dataclass(frozen=True)
class ArchivedLog(Source):
    """A log exported to a Parquet file or folder. By default, streaming reads all of it in the first micro-batch.

    ``options`` are passed to Spark's file source; set ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` for
    smaller batches. An export with fewer input splits than the cluster has cores is repartitioned first,
    because parsing a message costs several times as much as shuffling it.
    """

    spark: SparkSession
    path: str
    key_column: str = "msg_key"
    spread: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        # The streaming file source accepts a single file only if its path is a glob pattern.
        folder, separator, name = self.path.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(self._schema).options(
            recursiveFileLookup="true", **self.options
        )
        return self._shaped(reader.parquet(f"{folder}{separator}{{{name}}}"))

    def read(self) -> DataFrame:
        return self._shaped(self._scan())

    @property
    def _schema(self) -> str:
        return MESSAGE_SCHEMA.replace("msg_key", self.key_column)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    @cached_property
    def _has_few_splits(self) -> bool:
        return (
            self._scan().rdd.getNumPartitions()
            < self.spark.sparkContext.defaultParallelism
        )

    def _shaped(self, messages: DataFrame) -> DataFrame:
        messages = messages.withColumnRenamed(self.key_column, "msg_key")
        if self.spread and self._has_few_splits:
            return messages.repartition(
                self.spark.sparkContext.defaultParallelism, "seq"
            )
        return messages


def replay(
    log: DataFrame,
    topic: FolderTopic,
    num_batches: int,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Copy new messages from ``log`` to ``topic`` in up to ``num_batches`` similarly sized batches, oldest first.

    Replay resumes from the topic's highest seq, so no messages are lost or duplicated if it is
    interrupted or the log has grown. Original arrival times are preserved.
    """
    seq = F.col("seq")
    last_seq = topic.read().agg(F.max("seq")).first()[0]
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    remaining_df = log if last_seq is None else log.where(seq > last_seq)
    boundaries, end_seq = remaining_df.agg(
        F.percentile_approx(seq, percentiles), F.max(seq)
    ).first()
    for boundary in [] if end_seq is None else sorted({*boundaries[:-1], end_seq}):
        topic.batches.append(remaining_df.where(seq <= boundary), f"up-to-{boundary}")
        remaining_df = log.where(seq > boundary)
        after_batch()
