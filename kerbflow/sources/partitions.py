"""Total ordering for a partitioned log, where offsets are per partition and timestamps can be out of order.

A message's *log time* is the running maximum timestamp of its partition up to its offset. It never
decreases with offset, so it preserves the order within a partition and is comparable across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import cast_to_string, collection_literal
from kerbflow.operators.timeline import Timeline, max_before
from kerbflow.sources.topics import Source
from kerbflow.storage import Journal, StoragePath

# Column names match those of Spark's Kafka source.
RECORD_SCHEMA = (
    "partition int, offset long, timestamp timestamp, key binary, value binary"
)

# The low bits of a seq hold the partition number. The upper 52 hold microseconds, supporting timestamps up to 2108.
_PARTITION_BITS = 11
_MAX_TIMESTAMP_MICROS = 2**52 - 2**47


class PartitionClock(NamedTuple):
    """A partition's last offset, log time (epoch microseconds) and maximum lead (timestamp minus offset)."""

    partition: int
    offset: int
    log_time: int | None
    lead: int


def sequence_by_offset(records: DataFrame) -> DataFrame:
    """Convert records to messages with ``partition`` and ``offset``. The seq is ordered only within a partition."""
    return records.select(
        _encode_seq(F.col("offset")).alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        cast_to_string("key").alias("msg_key"),
        cast_to_string("value").alias("msg_value"),
        "partition",
        "offset",
    )


def is_partitioned(messages: DataFrame) -> bool:
    return "offset" in messages.columns


def sequence_by_log_time(
    messages: DataFrame, initial_clocks: list[PartitionClock] | None = None
) -> DataFrame:
    """Add ``log_time`` to the output of :func:`sequence_by_offset` and reassign seq in log time order.

    ``initial_clocks`` holds each partition's state before these messages. The time encoded in seq advances
    by at least one microsecond per offset, which preserves the order of messages with equal log times.
    Large partitions are scanned in slices, so ``messages`` is read more than once.
    """
    clocks_by_partition = collection_literal(
        {clock.partition: clock[2:] for clock in initial_clocks or []},
        "map<string,array<long>>",
    )
    initial_state = clocks_by_partition[cast_to_string("partition")]
    timeline = Timeline.of(messages, ["partition"], ["offset"]).add(
        _time=max_before("arrived_at"), _lead=max_before(_lead())
    )
    log_time = F.greatest("arrived_at", "_time", F.timestamp_micros(initial_state[0]))
    seq = _encode_seq(F.col("offset") + F.greatest(_lead(), "_lead", initial_state[1]))
    return timeline.rows.withColumns({"log_time": log_time, "seq": seq}).drop(
        "_time", "_lead"
    )


class PartitionClockStore:
    """Persists each partition's clock across micro-batches and restarts."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(StoragePath(spark, path))

    def current(self) -> list[PartitionClock]:
        return self._stored("after")

    def order(self, batch: DataFrame, token: str) -> DataFrame:
        """Apply :func:`sequence_by_log_time` to the next batch, which should be cached. Retries get the same order."""
        if not self._journal.has(token):
            previous_clocks = self.current()
            updated_clocks = {clock.partition: clock for clock in previous_clocks}
            aggregates = (
                F.max("offset"),
                F.unix_micros(F.max("arrived_at")),
                F.max(_lead()),
            )
            for row in batch.groupBy("partition").agg(*aggregates).collect():
                updated_clocks[row.partition] = PartitionClock(
                    *map(_null_safe_max, row, updated_clocks.get(row.partition, row))
                )
            self._journal.add(
                token,
                {"before": previous_clocks, "after": sorted(updated_clocks.values())},
            )
        return sequence_by_log_time(batch, self._stored("before"))

    def _stored(self, state_key: str) -> list[PartitionClock]:
        return [
            PartitionClock(*clock)
            for clock in self._journal.last({state_key: []})[state_key]
        ]


@dataclass(frozen=True)
class ArchivedPartitions(Source):
    """A topic exported to a Parquet folder with ``RECORD_SCHEMA``. Files must arrive in offset order per partition.

    ``options`` are passed to Spark's file source, as in :class:`~kerbflow.sources.topics.ArchivedLog`.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        return sequence_by_offset(
            self.spark.readStream.schema(RECORD_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        return sequence_by_log_time(self.snapshot())

    def _unordered(self, since: int | None) -> DataFrame:
        return sequence_by_offset(
            self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)
        )


def _lead() -> Column:
    """Return the message timestamp in microseconds, clamped to the supported range, minus its offset."""
    return F.least(
        F.greatest(F.unix_micros("arrived_at"), F.lit(0)), F.lit(_MAX_TIMESTAMP_MICROS)
    ) - F.col("offset")


def _encode_seq(position: Column) -> Column:
    partition = F.col("partition")
    max_partitions = 2**_PARTITION_BITS
    validated_partition = F.when(partition < max_partitions, partition).otherwise(
        F.raise_error(f"a topic may have {max_partitions} partitions")
    )
    return position.cast("long") * max_partitions + validated_partition


def _null_safe_max(first: int | None, second: int | None) -> int | None:
    return max((value for value in (first, second) if value is not None), default=None)
