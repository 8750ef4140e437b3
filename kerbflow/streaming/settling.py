"""Finalize streaming results once event time has passed their due time.

Spark's stream-stream joins and stateful functions send all rows for a key to one task, and a join
followed by a best-match selection produces every pair first. Jobs built on this module instead apply
a batch DataFrame function to each micro-batch plus a buffer of recent rows, so they can use
timelines that are split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import duration_micros
from kerbflow.session import cached
from kerbflow.sinks.batches import BatchFolder, conform_to_schema
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.streaming.runner import ALLOWED_LATENESS, StreamRunner

_EVENT_METADATA_SCHEMA = "input string, seq long, arrived_at timestamp, event_time timestamp, expires timestamp, frontier long"


@dataclass(frozen=True)
class FinalizationRule:
    """Defines how results are computed from events.

    Events have the columns ``input`` (one of ``inputs``), ``seq``, ``arrived_at``, ``event_time`` and
    ``expires`` (when the event stops affecting results), plus those in ``fields``. ``decide`` maps any
    set of events to results, each with a ``due`` column holding the event time at which it is final.

    If each result depends on only one vehicle's events, set ``due`` to the due time of the result that
    an event produces, if any. Each batch then processes only the vehicles that have a result due.
    """

    inputs: tuple[str, ...]
    fields: str
    decide: Callable[[DataFrame], DataFrame]
    due: Column | None = None


class ResultFinalizer:
    """Appends each result exactly once, after every input has passed its due time by ``lateness``.

    No event in the first batch is considered late. After that, events whose results were already due
    are ignored, as with a watermark. Event time is capped at arrival time when tracking progress, so a
    future-dated message cannot finalize results early.
    """

    def __init__(
        self,
        runner: StreamRunner,
        job: str,
        rule: FinalizationRule,
        output: BatchFolder,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self.rule = rule
        self.output = output
        self.lateness = lateness
        schema = f"{_EVENT_METADATA_SCHEMA}, {rule.fields}"
        keys = ["vehicle_id", "input", "seq"]
        self.buffer = KeyedTable(
            runner.spark, runner.folder(job, "buffer"), schema, keys
        )

    def handle(self, events: DataFrame, token: str) -> None:
        """Emit newly due results and buffer the batch's events. Expired events are evicted at the next compaction."""
        with cached(
            conform_to_schema(
                events.withColumn("frontier", F.lit(None)), self.buffer.schema
            )
        ) as batch_df:
            all_events_df = batch_df.unionByName(self.buffer.unmerged())
            previous_frontier, current_frontier = self._frontiers(all_events_df)
            is_newly_due = _is_at_or_after_frontier(
                "due", previous_frontier
            ) & ~_is_at_or_after_frontier("due", current_frontier)
            if self.rule.due is None:
                candidates_df = all_events_df
            else:
                due_vehicles_df = (
                    all_events_df.withColumn("due", self.rule.due)
                    .where(is_newly_due)
                    .select("vehicle_id")
                )
                buffered_df = self.buffer.read(among=due_vehicles_df)
                candidates_df = batch_df.join(
                    due_vehicles_df.distinct(), "vehicle_id", "left_semi"
                ).unionByName(buffered_df)
            with cached(
                candidates_df.where(
                    _is_at_or_after_frontier("expires", previous_frontier)
                )
            ) as unexpired_df:
                self.output.append(
                    self.rule.decide(unexpired_df).where(is_newly_due), token
                )
            is_unexpired = _is_at_or_after_frontier("expires", current_frontier)
            self.buffer.upsert(
                batch_df.where(is_unexpired).withColumn(
                    "frontier", F.lit(current_frontier)
                ),
                token,
                keep=is_unexpired,
            )

    def all_results(self) -> DataFrame:
        """Return the finalized results plus the pending ones that would follow if the input ended now."""
        frontier = self.buffer.unmerged().agg(F.max("frontier")).first()[0]
        unexpired_df = self.buffer.read().where(
            _is_at_or_after_frontier("expires", frontier)
        )
        pending_df = self.rule.decide(unexpired_df).where(
            _is_at_or_after_frontier("due", frontier)
        )
        return self.output.read().unionByName(
            conform_to_schema(pending_df, self.output.schema)
        )

    def _frontiers(self, events: DataFrame) -> tuple[int | None, int | None]:
        """Return the frontier (the event time up to which results are final) before and after this batch."""
        capped_event_time = F.unix_micros(F.least("event_time", "arrived_at"))
        progress_df = events.groupBy("input").agg(
            F.max(capped_event_time).alias("newest"), F.max("frontier").alias("before")
        )
        progress_rows = progress_df.collect()
        previous_frontier = max(
            (row.before for row in progress_rows if row.before is not None),
            default=None,
        )
        if len(progress_rows) < len(self.rule.inputs):
            return previous_frontier, previous_frontier
        new_frontier = min(row.newest for row in progress_rows) - duration_micros(
            self.lateness
        )
        return previous_frontier, (
            new_frontier
            if previous_frontier is None
            else max(previous_frontier, new_frontier)
        )


def _is_at_or_after_frontier(time_col: str, frontier: int | None) -> Column:
    return F.lit(True) if frontier is None else F.unix_micros(time_col) >= frontier
