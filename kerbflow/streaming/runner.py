"""Start checkpointed streaming queries and supervise several of them concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import (
    FIRST_COMPLETED,
    FIRST_EXCEPTION,
    ThreadPoolExecutor,
    wait,
)
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType

from kerbflow.session import cached
from kerbflow.sources.partitions import PartitionClockStore, is_partitioned
from kerbflow.sources.topics import Source, Topic
from kerbflow.storage import StoragePath

# How far a message may lag behind the latest event time and still be processed.
ALLOWED_LATENESS = timedelta(minutes=1)


@dataclass(frozen=True)
class StreamRunner:
    """Runs each job with its own checkpoint and state directory under ``progress``, which must be on shared storage.

    Without an ``interval``, a job processes all available input and stops. With one, such as
    ``"10 seconds"``, it keeps running on a processing-time trigger.
    """

    spark: SparkSession
    progress: str
    interval: str | None = None

    def folder(self, job: str, name: str) -> str:
        """Return the path for state that the job persists between batches."""
        return f"{self.progress}/{job}/{name}"

    def remember(self, job: str, name: str, compute: Callable[[], Any]) -> Any:
        """Return a persisted JSON value that is computed on the job's first start and never changes."""
        metadata_dir = StoragePath(self.spark, self.folder(job, "notes"))
        if not (metadata_dir / name).exists():
            metadata_dir.write_json(name, compute())
        return (metadata_dir / name).read_json()

    def once(self, job: str, name: str, action: Callable[[str], None]) -> None:
        """Call ``action(token)`` unless it has already succeeded. Retries get the same idempotency token."""
        self.remember(job, name, lambda: action(f"{name}-{self._job_id(job)}"))

    def start(
        self,
        job: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch(batch_df, token)`` for each micro-batch. Retries get the same idempotency token.

        ``mode`` is Spark's output mode: new rows (``append``), the groups that changed (``update``)
        or all groups (``complete``).
        """
        job_id = self._job_id(job)
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"{batch_id:012d}-{job_id}"
            )
        )
        return self.resume(job, writer).queryName(f"{job}-{job_id}").start()

    def consume(
        self,
        job: str,
        source: Source,
        transform: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Like :meth:`start`, for jobs that depend on arrival order. ``transform`` must be stateless.

        Messages from a partitioned log are first assigned a ``seq`` that is comparable across partitions.
        """
        messages = source.stream()
        if not is_partitioned(messages):
            return self.start(job, transform(messages), process_batch)
        clock_store = self.log_clocks(job)

        def process_in_order(batch_df: DataFrame, token: str) -> None:
            with cached(batch_df) as cached_df:
                process_batch(transform(clock_store.order(cached_df, token)), token)

        return self.start(job, messages, process_in_order)

    def log_clocks(self, job: str) -> PartitionClockStore:
        return PartitionClockStore(self.spark, self.folder(job, "clocks"))

    def write_topic(
        self, job: str, messages: DataFrame, topic: Topic, mode: str = "append"
    ) -> StreamingQuery:
        return self.start(job, messages, topic.publish, mode)

    def resume(self, job: str, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure ``writer`` with the job's checkpoint location and this runner's trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.option(
            "checkpointLocation", self.folder(job, "checkpoint")
        ).trigger(**trigger)

    def _job_id(self, job: str) -> str:
        return self.remember(job, "id", lambda: uuid.uuid4().hex)


def with_watermark(
    df: DataFrame,
    time_col: str,
    delay: timedelta = ALLOWED_LATENESS,
    clock: DataFrame | None = None,
) -> DataFrame:
    """Add a watermark so Spark closes windows and evicts state more than ``delay`` behind ``time_col``.

    If ``clock`` (a stream with a single timestamp column) is given, it drives the watermark instead of
    ``df``. A clock can cap event times at arrival time, so a future-dated message does not make others
    late, and it can advance while ``df`` is idle. The rows keep their own timestamps.
    """
    # Spark drops a row that lies exactly on the watermark, hence the extra millisecond.
    threshold = f"{delay // timedelta(milliseconds=1) + 1} milliseconds"
    if clock is None:
        return df.withWatermark(time_col, threshold)
    # A union takes the watermark of its first input, here the clock with all rows filtered out. The filter and
    # the null columns reference the time column, because Spark pushes any other filter below the watermark.
    clock_time = F.col(time_col)
    watermark_df = (
        clock.toDF(time_col)
        .withWatermark(time_col, threshold)
        .where(clock_time < F.timestamp_micros(F.lit(-(2**63))))
    )
    null_cols = {
        field.name: F.get(
            F.array().cast(ArrayType(field.dataType)), F.second(clock_time)
        )
        for field in df.schema
    }
    return watermark_df.select(
        *[
            clock_time if name == time_col else value.alias(name)
            for name, value in null_cols.items()
        ]
    ).union(df)


def batch_seq() -> Column:
    """Return a ``seq`` for messages that supersede earlier ones. Unlike a counter, wall-clock time survives a rebuild."""
    return F.unix_micros(F.current_timestamp())


def run_concurrently(
    start_fns: Sequence[Callable[[], StreamingQuery]], drain: bool = False
) -> None:
    """Run jobs concurrently. As soon as one terminates, stop the rest and raise its error, if any.

    With ``drain``, jobs are stopped once all available input is processed. List each job after its
    upstream jobs, and start them with a trigger interval, so that it also receives their final messages.
    """
    queries: list[StreamingQuery] = []
    with ThreadPoolExecutor(max(1, len(start_fns))) as pool:
        try:
            for start_fn in start_fns:
                queries.append(start_fn())
            futures = [
                pool.submit(q.processAllAvailable if drain else q.awaitTermination)
                for q in queries
            ]
            done, _ = wait(
                futures, return_when=FIRST_EXCEPTION if drain else FIRST_COMPLETED
            )
            for future in done:
                future.result()
            if drain:
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
