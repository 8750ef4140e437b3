"""Split a source into a backlog for batch backfill and a stream of the messages that follow it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.json import cast_to_string, collection_literal
from kerbflow.schemas import MESSAGE_SCHEMA
from kerbflow.sinks.batches import BatchFolder, conform_to_schema
from kerbflow.sources.partitions import is_partitioned
from kerbflow.sources.topics import Source
from kerbflow.streaming.runner import StreamRunner


class Backlog:
    """The messages already in ``source`` when a job first started. Falsy if there were none.

    ``add_clock`` adds a ``clock`` column to raw messages. ``newest`` is that column's maximum over the
    backlog in epoch microseconds, or 0 if there is none.
    """

    def __init__(
        self,
        runner: StreamRunner,
        job: str,
        name: str,
        source: Source,
        add_clock: Callable[[DataFrame], DataFrame],
    ):
        def get_high_water_marks() -> list:
            messages = add_clock(source.snapshot())
            max_exprs = (
                F.max("seq"),
                F.unix_micros(F.max("arrived_at")),
                F.unix_micros(F.max("clock")),
            )
            return (
                messages.withColumn("partition", _partition(messages))
                .groupBy("partition")
                .agg(*max_exprs)
                .collect()
            )

        self.source = source
        self._ends = {
            partition: marks
            for partition, *marks in runner.remember(
                job, f"{name}_backlog", get_high_water_marks
            )
        }
        self._handed_over = BatchFolder(
            runner.spark, runner.folder(job, f"waiting_{name}"), MESSAGE_SCHEMA
        )
        self.newest = max(
            (clock or 0 for _, _, clock in self._ends.values()), default=0
        )

    def __bool__(self) -> bool:
        return bool(self._ends)

    def read(self) -> DataFrame:
        messages = self.source.snapshot()
        return messages.where(~self._came_later(messages))

    def hand_over(self, messages: DataFrame, token: str) -> None:
        """Persist the backlog messages that must be replayed into the stream."""
        self._handed_over.append(messages, token)

    def stream(self) -> DataFrame:
        """Stream the replayed messages, all in the first micro-batch, and every message after the backlog."""
        live_df = self.source.stream()
        return self._handed_over.stream().union(
            conform_to_schema(
                live_df.where(self._came_later(live_df)), self._handed_over.schema
            )
        )

    def _came_later(self, messages: DataFrame) -> Column:
        """Return a predicate that matches messages past their partition's high-water mark.

        For an unpartitioned source, this constant-folds into comparisons that can be pushed down to file statistics.
        Arrival time is also checked because a row that is captured late is published with its original, lower ID.
        """
        high_water_mark = collection_literal(self._ends, "map<string,array<long>>")[
            cast_to_string(_partition(messages))
        ]
        return (
            high_water_mark.isNull()
            | (F.col("seq") > high_water_mark[0])
            | (F.col("arrived_at") > F.timestamp_micros(high_water_mark[1]))
        )


def _partition(messages: DataFrame) -> Column:
    return F.col("partition") if is_partitioned(messages) else F.lit(0)
