"""Polling-based change data capture (CDC): publish a table's new rows to a topic using a checkpointed cursor.

Each poll records its planned range, publishes it, and only then checkpoints the cursor. After a
crash, the recorded range is republished with the same idempotency token, so no rows are lost and
a folder topic receives no duplicates.

Transactions can commit out of order. Timestamp-based capture lags the clock by ``settle``. ID-based capture
publishes visible rows immediately, stores the gaps between IDs, and rechecks them until ``settle`` has elapsed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.times import epoch_micros
from kerbflow.operators.messages import rows_to_change_json, to_messages
from kerbflow.session import write_table
from kerbflow.sinks.batches import empty_dataframe
from kerbflow.sources.gaps import (
    GAP_SCHEMA,
    MIN_ID,
    MAX_SPANS,
    fill_gaps,
    build_gap_predicate,
    create_gap,
)
from kerbflow.sources.tables import PolledTable
from kerbflow.sources.topics import Topic
from kerbflow.storage import StoragePath

# Key for heartbeat messages, which carry no row, only the time up to which all changes have been published.
HEARTBEAT_KEY = "heartbeat"

_PENDING_MESSAGE_SCHEMA = "seq long, msg_key string, msg_value string"


class Cursor(NamedTuple):
    """The change time (epoch microseconds) and ID of the last published row. None sorts before any value."""

    time: int | None = None
    id: int | None = None


def read_stored_cursor(cursors: DataFrame, source_table: str) -> Cursor:
    """Read the cursor for ``source_table`` from a ``capture_cursors`` table."""
    row = (
        cursors.where(F.col("source_table") == source_table)
        .select(F.unix_micros("last_time"), "last_id")
        .first()
    )
    return Cursor(*row) if row else Cursor()


@dataclass(frozen=True)
class CaptureSpec:
    """Defines which columns to capture and how to detect new rows.

    ``fields`` maps JSON field names to columns. Without ``time_columns``, a row is new if its ID
    is above the cursor's. Otherwise, its change time is the first non-null time column, and IDs
    only break ties. ``settle`` is the longest a transaction can take to commit without its rows
    being missed.
    """

    fields: Mapping[str, str]
    id_column: str = "id"
    time_columns: Sequence[str] = ()
    settle: timedelta | None = None

    @property
    def change_time(self) -> Column:
        if not self.time_columns:
            return F.lit(None).cast("long")
        return F.unix_micros(F.coalesce(*self.time_columns))

    @property
    def watches_gaps(self) -> bool:
        return bool(self.settle) and not self.time_columns

    def beyond(self, cursor: Cursor) -> Column:
        id_after_cursor = (
            F.lit(True) if cursor.id is None else F.col(self.id_column) > cursor.id
        )
        if not self.time_columns:
            return id_after_cursor
        if cursor.time is None:
            return self._on_change_time(lambda time: time.isNotNull())
        cursor_time = F.timestamp_micros(F.lit(cursor.time))
        return self._on_change_time(
            lambda time: (time > cursor_time)
            | ((time == cursor_time) & id_after_cursor)
        )

    def up_to(self, cursor: Cursor) -> Column:
        id_up_to_cursor = F.col(self.id_column) <= cursor.id
        if not self.time_columns:
            return id_up_to_cursor
        cursor_time = F.timestamp_micros(F.lit(cursor.time))
        return self._on_change_time(
            lambda time: (time < cursor_time)
            | ((time == cursor_time) & id_up_to_cursor)
        )

    def next_cursor(
        self, df: DataFrame, cursor: Cursor, max_rows: int | None, now: datetime
    ) -> Cursor | None:
        """Return the end cursor for a poll starting at ``cursor``, or None if there are no new rows."""
        new_df = df.where(self.beyond(cursor))
        if self.settle and self.time_columns:
            new_df = new_df.where(
                self._on_change_time(lambda time: time <= F.lit(now - self.settle))
            )
        positions = new_df.select(
            self.change_time.alias("time"), F.col(self.id_column).alias("id")
        )
        if max_rows is not None:
            positions = positions.orderBy("time", "id").limit(max_rows)
        last_position = positions.orderBy(F.desc("time"), F.desc("id")).first()
        return Cursor(*last_position) if last_position else None

    def messages(self, df: DataFrame) -> DataFrame:
        """Convert rows to messages, using the change time as seq, or the ID if there are no time columns."""
        seq = (
            self.change_time
            if self.time_columns
            else F.col(self.id_column).cast("long")
        )
        return rows_to_change_json(df, self.fields, seq)

    def heartbeat(self, spark: SparkSession, now: datetime) -> DataFrame:
        """Build a heartbeat message whose only field is the latest change time visible to a poll at ``now``."""
        watermark = F.lit(now - (self.settle or timedelta()))
        time_field = next(
            name
            for name, column in self.fields.items()
            if column == self.time_columns[0]
        )
        fields = [F.unix_millis(watermark).alias(time_field)]
        return to_messages(
            spark.range(0, 1, 1, 1),
            F.lit(HEARTBEAT_KEY),
            fields,
            F.unix_micros(watermark),
        )

    def _on_change_time(self, condition) -> Column:
        """Apply ``condition`` to the change time using plain comparisons, which allow predicate pushdown."""
        predicate = F.lit(False)
        previous_are_null = F.lit(True)
        for name in self.time_columns:
            predicate |= previous_are_null & condition(F.col(name))
            previous_are_null &= F.col(name).isNull()
        return predicate


def capture_inserts(
    fields: Mapping[str, str], id_column: str = "id", settle: timedelta | None = None
) -> CaptureSpec:
    """Capture inserts by incrementing ID. Updates and deletes are not detected."""
    return CaptureSpec(fields, id_column, settle=settle)


def capture_changes(
    fields: Mapping[str, str],
    time_columns: Sequence[str],
    id_column: str = "id",
    settle: timedelta | None = None,
) -> CaptureSpec:
    """Capture inserts and updates by change time. Deletes are not detected."""
    return CaptureSpec(fields, id_column, tuple(time_columns), settle)


class Poller:
    """Polls a table and publishes its changes. ``start`` is used only until ``checkpoint_path`` holds a cursor.

    If ``heartbeat`` is set, a timestamp-based capture that has caught up publishes at most one heartbeat
    per interval. This lets streams that wait on the topic advance while the table is idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        capture: CaptureSpec,
        table: PolledTable,
        topic: Topic,
        checkpoint_path: str,
        start: Cursor = Cursor(),
        max_rows: int | None = None,
        heartbeat: timedelta | None = None,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        if heartbeat is not None and not capture.time_columns:
            raise ValueError("only a capture by change time can send heartbeats")
        self.spark = spark
        self.capture = capture
        self.table = table
        self.topic = topic
        self.max_rows = max_rows
        self.heartbeat = heartbeat
        self.clock = clock
        self._planned = StoragePath(spark, checkpoint_path) / "planned"
        self._sent = StoragePath(spark, checkpoint_path) / "sent"
        completed_polls = self._sent.names()
        self._polls = int(completed_polls[-1]) + 1 if completed_polls else 0
        self.cursor = (
            Cursor(*(self._sent / completed_polls[-1]).read_json())
            if completed_polls
            else start
        )
        self._last_records: list[StoragePath] = []
        self._polled_at: datetime | None = None
        self._beat_at: datetime | None = None

    def poll(self) -> bool:
        """Publish the next range of rows. If there is none, write nothing and return False."""
        name, now = f"{self._polls:012d}", self.clock()
        plan_dir = self._planned / name
        written_paths = [self._sent / name]
        if not plan_dir.exists():
            self._plan(name, now)
            self._polled_at = now
            if not plan_dir.exists():
                return False
            written_paths.append(plan_dir)
        plan = (plan_dir / "plan").read_json()
        end_cursor = Cursor(*plan["end"])
        if (plan_dir / "messages").exists():
            messages = self.spark.read.schema(_PENDING_MESSAGE_SCHEMA).parquet(
                (plan_dir / "messages").path
            )
        else:
            messages = self._read(
                self.capture.beyond(self.cursor) & self.capture.up_to(end_cursor)
            )
        self.topic.publish(messages, plan["token"])
        self._sent.write_json(name, end_cursor)
        # The checkpoint files this poller wrote for the previous poll are no longer needed.
        for path in self._last_records:
            path.remove()
        self.cursor, self._polls, self._last_records = (
            end_cursor,
            self._polls + 1,
            written_paths,
        )
        return True

    def catch_up(self) -> None:
        """Poll until there are no new rows, then publish a heartbeat if one is due."""
        while self.poll():
            pass
        now = self._polled_at
        if self.heartbeat is not None and (
            self._beat_at is None or now - self._beat_at >= self.heartbeat
        ):
            self.topic.publish(
                self.capture.heartbeat(self.spark, now), f"heartbeat-{uuid.uuid4().hex}"
            )
            self._beat_at = now

    def open_gaps(self) -> DataFrame:
        """Return the ID gaps that the next poll will recheck. Each gap gets one final check after it expires."""
        gaps_path = self._planned / f"{self._polls - 1:012d}" / "gaps"
        if not gaps_path.exists():
            return empty_dataframe(self.spark, StructType.fromDDL(GAP_SCHEMA))
        gaps = self.spark.read.schema(GAP_SCHEMA).parquet(gaps_path.path)
        return (
            gaps
            if self._polled_at is None
            else gaps.where(F.col("until") >= epoch_micros(self._polled_at))
        )

    def _plan(self, name: str, now: datetime) -> None:
        """Record the plan for this poll if there is anything to publish."""
        staging_dir = self._planned.draft()
        end_cursor = self.capture.next_cursor(
            self.table.read(), self.cursor, self.max_rows, now
        )
        if (
            self._stage_with_gaps(staging_dir, end_cursor, now)
            if self.capture.watches_gaps
            else end_cursor is not None
        ):
            staging_dir.write_json(
                "plan",
                {
                    "end": end_cursor or self.cursor,
                    "token": f"{name}-{uuid.uuid4().hex}",
                },
            )
            self._planned.commit(staging_dir, name)

    def _stage_with_gaps(
        self, staging_dir: StoragePath, end_cursor: Cursor | None, now: datetime
    ) -> bool:
        """Stage new rows, including those found in gaps, and the remaining gaps. Return False if no rows are new.

        The rows are read once and written to a file, because a row committed between two reads could
        end up in both the messages and the gaps, or in neither.
        """
        gaps = self.open_gaps()
        predicate = self._behind_cursor(gaps)
        if end_cursor is not None:
            low = MIN_ID if self.cursor.id is None else self.cursor.id + 1
            gaps = gaps.union(
                create_gap(
                    self.spark,
                    low,
                    end_cursor.id,
                    epoch_micros(self.clock() + self.capture.settle),
                )
            )
            is_new = self.capture.beyond(self.cursor) & self.capture.up_to(end_cursor)
            predicate = is_new if predicate is None else predicate | is_new
        elif predicate is None or self._read(predicate).isEmpty():
            return False
        pending_messages, remaining_gaps = fill_gaps(
            gaps, write_table(self._read(predicate), (staging_dir / "read").path), "seq"
        )
        if (
            write_table(pending_messages, (staging_dir / "messages").path).isEmpty()
            and end_cursor is None
        ):
            staging_dir.remove()
            return False
        remaining_gaps.where(F.col("until") >= epoch_micros(now)).write.parquet(
            (staging_dir / "gaps").path
        )
        (staging_dir / "read").remove()
        return True

    def _behind_cursor(self, gaps: DataFrame) -> Column | None:
        """Build a predicate for rows committed late into ``gaps``, or return None if there can be none.

        With more than ``MAX_SPANS`` gaps, the covering spans include already published rows, and after the
        first poll they can cover the whole table. In that case, fetch only the IDs in those spans and narrow
        the predicate to the new ones. A row committed in between keeps its gap open for a later poll.
        """
        id_column = self.capture.id_column
        predicate = build_gap_predicate(gaps, id_column)
        if predicate is None or gaps.count() <= MAX_SPANS:
            return predicate
        temp_dir = self._planned.draft()
        try:
            ids = self.table.read_where(predicate).select(
                F.col(id_column).cast("long").alias("low")
            )
            late_ids, _ = fill_gaps(
                gaps, write_table(ids, (temp_dir / "ids").path), "low"
            )
            late_id_ranges = write_table(
                late_ids.withColumn("high", F.col("low")), (temp_dir / "filled").path
            )
            return build_gap_predicate(late_id_ranges, id_column)
        finally:
            temp_dir.remove()

    def _read(self, predicate: Column) -> DataFrame:
        return self.capture.messages(self.table.read_where(predicate))
