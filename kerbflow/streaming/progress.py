"""Log throughput, state size and dropped late rows for each micro-batch of every running query."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)


class ProgressListener(StreamingQueryListener):
    """Logs query starts, progress and failures. Register it with ``spark.streams.addListener``."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        log_progress(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("query %s failed: %s", event.id, event.exception)


def log_progress(progress: StreamingQueryProgress) -> None:
    """Log batch metrics, at WARNING level if late rows were dropped, since that loss is otherwise silent."""
    late_row_count = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    log.log(
        logging.WARNING if late_row_count else logging.INFO,
        "%s batch %d: %d rows in, %.0f per second, %d in state, %d dropped as late, watermark %s",
        progress.name,
        progress.batchId,
        progress.numInputRows,
        progress.processedRowsPerSecond,
        sum(operator.numRowsTotal for operator in progress.stateOperators),
        late_row_count,
        progress.eventTime.get("watermark", "none"),
    )
