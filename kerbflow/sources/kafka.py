"""Kafka-backed topics. Requires the ``spark-sql-kafka-0-10`` package on the cluster."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import cast_to_string
from kerbflow.session import materialize
from kerbflow.sources.partitions import sequence_by_log_time, sequence_by_offset
from kerbflow.sources.topics import Topic


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. ``options``, such as security settings or ``maxOffsetsPerTrigger``, go to Spark's connector."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        return sequence_by_offset(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read(self) -> DataFrame:
        """Read the topic, materializing it first because ordering takes multiple scans and the topic may grow."""
        return sequence_by_log_time(materialize(self.snapshot()))

    def publish(self, messages: DataFrame, token: str) -> None:
        """Publish with at-least-once delivery. A retry resends the batch, leaving each key's latest message the same."""
        to_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Use all cores for parsing, even if the topic has few partitions.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **client_options,
        }

    def snapshot_options(self, since: int | None = None) -> dict[str, str]:
        options = {**self.read_options(), "startingOffsets": "earliest"}
        if since is None:
            return options
        return {
            **options,
            "startingTimestamp": str(since // 1000),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def _unordered(self, since: int | None) -> DataFrame:
        return sequence_by_offset(
            self.spark.read.format("kafka")
            .options(**self.snapshot_options(since))
            .load()
        )


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, sequenced by offset within a partition and by log time across partitions."""
    return sequence_by_log_time(sequence_by_offset(records))


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted so that each key's offsets follow seq order."""
    sorted_df = messages.repartition(
        F.coalesce("msg_key", cast_to_string("seq"))
    ).sortWithinPartitions("seq")
    return sorted_df.select(
        *[
            F.col(f"msg_{column}").cast("binary").alias(column)
            for column in ("key", "value")
        ]
    )
