"""Streaming application that wires the selected jobs to the configured topics and tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow import schemas
from kerbflow.records.activities import ACTIVITY_CAPTURE
from kerbflow.records.vehicles import VEHICLE_CAPTURE
from kerbflow.session import configure
from kerbflow.settings import Settings
from kerbflow.sources.capture import Poller
from kerbflow.streaming import alerts, counts, spaces
from kerbflow.streaming.runner import StreamRunner, run_concurrently

# Maps each change capture job to its source table, capture rule and target topic.
CAPTURES = {
    "capture_activities": ("activity_logs", ACTIVITY_CAPTURE, schemas.ACTIVITY_TOPIC),
    "capture_vehicles": ("vehicles", VEHICLE_CAPTURE, schemas.VEHICLE_TOPIC),
}
POLL_INTERVAL = "5 seconds"

# In dependency order: each job is listed after its upstream jobs.
ALL_JOBS = (
    *CAPTURES,
    "alerts",
    "hourly_counts",
    "hourly_hashes",
    "visit_counts",
    "visit_hashes",
    "routing",
    "space_states",
    "space_envelopes",
    "space_updates",
)


def run_app(spark: SparkSession, settings: Settings, drain: bool = False) -> None:
    """Run the configured jobs until one fails or, with ``drain``, until all available input is processed.

    When restarted with the same folder, every job resumes from its checkpoint.
    """
    unknown_jobs = set(settings.jobs) - set(ALL_JOBS)
    if unknown_jobs:
        raise ValueError(f"unknown jobs {sorted(unknown_jobs)}; choose from {ALL_JOBS}")
    runner = StreamRunner(
        configure(spark), f"{settings.folder}/progress", settings.interval
    )
    stream_starters = _build_stream_starters(runner, settings)

    starters = []
    for job, (table, capture_rule, topic) in CAPTURES.items():
        if job in settings.jobs:
            source = settings.table(spark, table)
            target = settings.topic(spark, topic)
            rule = replace(capture_rule, settle=settings.settle)
            start_cursor = settings.start_cursor(spark, table)
            cursor_path = runner.folder(job, "cursor")
            heartbeat = settings.heartbeat if rule.time_columns else None
            poller = Poller(
                spark,
                rule,
                source,
                target,
                cursor_path,
                start_cursor,
                settings.poll_rows,
                heartbeat,
            )
            # Run the initial load before starting the streams, so they treat the whole table as backlog.
            poller.catch_up()
            if not drain:
                starters.append(partial(_start_polling, runner, job, poller))
    starters += [
        stream_starters[job]
        for job in ALL_JOBS
        if job in stream_starters and job in settings.jobs
    ]
    run_concurrently(starters, drain)


def _build_stream_starters(
    runner: StreamRunner, settings: Settings
) -> dict[str, Callable[[], StreamingQuery]]:
    """Map each job name to a function that starts its stream. Sources and sinks are opened lazily."""
    spark = runner.spark
    get_source = partial(settings.source, spark)
    get_topic = partial(settings.topic, spark)
    get_table = partial(settings.table, spark)
    get_hash_store = partial(settings.hashes, spark)
    get_reject_sink = partial(settings.rejects, spark)
    start_counts = (
        counts.start_closing_hourly_counts
        if settings.close_hours
        else counts.start_hourly_counts
    )
    start_alerts = partial(alerts.start_lossless_alerts, history=settings.alert_history)
    if settings.alert_lateness_seconds is not None:
        has_heartbeats = (
            settings.heartbeat is not None and "capture_vehicles" in settings.jobs
        )
        start_alerts = partial(
            alerts.start_alerts,
            lateness=timedelta(seconds=settings.alert_lateness_seconds),
            hot_vehicles=settings.hot_vehicles,
            backfill_until=settings.backfill_alerts_until,
            patience=None if has_heartbeats else alerts.MAX_INPUT_LAG,
        )
    return {
        "alerts": lambda: start_alerts(
            runner,
            get_source(schemas.ACTIVITY_TOPIC),
            get_source(schemas.VEHICLE_TOPIC),
            get_topic(schemas.ALERT_TOPIC),
        ),
        "hourly_counts": lambda: start_counts(
            runner,
            get_source(schemas.ACTIVITY_TOPIC),
            get_table("vehicles"),
            get_topic(schemas.HOURLY_COUNT_TOPIC),
        ),
        "hourly_hashes": lambda: counts.start_serving(
            runner,
            get_source(schemas.HOURLY_COUNT_TOPIC),
            counts.HOURLY_KEYSPACE,
            get_hash_store(counts.HOURLY_KEYSPACE),
        ),
        "visit_counts": lambda: counts.start_visit_counts(
            runner,
            get_source(schemas.ACTIVITY_TOPIC),
            get_topic(schemas.VISIT_COUNT_TOPIC),
        ),
        "visit_hashes": lambda: counts.start_serving(
            runner,
            get_source(schemas.VISIT_COUNT_TOPIC),
            counts.VISIT_KEYSPACE,
            get_hash_store(counts.VISIT_KEYSPACE),
        ),
        "routing": lambda: spaces.start_routing(
            runner, get_source(schemas.DEVICE_TOPIC), get_topic
        ),
        "space_states": lambda: spaces.start_space_states(
            runner,
            get_source(schemas.SENSOR_TOPIC),
            get_table("sensors"),
            get_topic(schemas.RAW_SPACE_TOPIC),
        ),
        "space_envelopes": lambda: spaces.start_space_envelopes(
            runner,
            get_source(schemas.RAW_SPACE_TOPIC),
            get_topic(schemas.SPACE_TOPIC),
            get_reject_sink("space_envelopes"),
        ),
        "space_updates": lambda: spaces.start_space_updates(
            runner,
            get_source(schemas.SPACE_TOPIC),
            settings.spaces(spark),
            get_reject_sink("space_updates"),
        ),
    }


def _start_polling(runner: StreamRunner, job: str, poller: Poller) -> StreamingQuery:
    """Poll the database on each trigger of a rate stream.

    Spark has no streaming database source, and this lets the poller be supervised like any other job.
    """
    rate_df = (
        runner.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    polling_runner = StreamRunner(runner.spark, runner.progress, POLL_INTERVAL)
    return polling_runner.start(job, rate_df, lambda batch_df, token: poller.catch_up())
