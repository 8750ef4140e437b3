"""Streaming count aggregations and the hash store that serves them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import decode_json
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.schemas import (
    ACTIVITY_TOPIC,
    HOURLY_COUNT_MESSAGE,
    HOURLY_COUNT_TOPIC,
    MOTOR_TYPES,
    VISIT_COUNT_TOPIC,
)
from kerbflow.sinks.hashes import open_folder_hash_store
from kerbflow.sources.topics import Source, replay
from kerbflow.streaming import counts


def hourly_vehicle_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count car, motorbike and truck movements per hour, and return the latest message for each hour."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    topic = work.topic(HOURLY_COUNT_TOPIC)
    query = counts.start_hourly_counts(
        work.runner, data.log("activity_messages"), data.table("vehicles"), topic
    )
    query.awaitTermination()
    return _read_latest_counts(topic)


def hourly_counts_bounded_lateness(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Count like :func:`hourly_vehicle_counts`, but close each hourly window after one minute of allowed lateness.

    The log is replayed in order with its original arrival times, so windows close as they would in a live run.
    """
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    activities = work.topic(ACTIVITY_TOPIC)
    topic = work.topic(HOURLY_COUNT_TOPIC)
    runner = replace(work.runner, interval="0 seconds")
    query = counts.start_closing_hourly_counts(
        runner, activities, data.table("vehicles"), topic
    )
    try:
        query.processAllAvailable()
        replay(
            data.log("activity_messages", spread=False).read(),
            activities,
            num_batches,
            query.processAllAvailable,
        )
    finally:
        query.stop()
    return read_final_counts(topic)


def hourly_lot_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count movements per lot, hour and direction, with a column for every vehicle type."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    table = work.keyed("lot_hours", counts.LOT_HOUR_SCHEMA, counts.LOT_HOUR_KEYS)
    query = counts.start_lot_hour_counts(
        work.runner, data.log("activity_messages"), data.table("vehicles"), table
    )
    query.awaitTermination()
    return table.read()


def stream_sliding_lot_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each lot's entries and exits in one-hour windows that slide every 15 minutes."""
    work = WorkDir(spark, work_dir)
    table = work.keyed("lot_windows", counts.LOT_WINDOW_SCHEMA, counts.LOT_WINDOW_KEYS)
    counts.start_sliding_traffic(
        work.runner, DataDir(spark, data_dir).log("activity_messages"), table
    ).awaitTermination()
    return table.read()


def lot_visit_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each lot's running visit count, write it to the hash store, and return the stored counts."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    topic = work.topic(VISIT_COUNT_TOPIC)
    store = open_folder_hash_store(spark, work.path("hashes"))
    counts.start_visit_counts(
        work.runner, data.log("activity_messages"), topic
    ).awaitTermination()
    counts.start_serving(
        work.runner, topic, counts.VISIT_KEYSPACE, store
    ).awaitTermination()
    fields = ["parking_lot_id", "visit_count"]
    hashes = (
        store.read()
        .groupBy("hash_key")
        .pivot("field_name", fields)
        .agg(F.first("field_value"))
    )
    return hashes.select(*[F.col(name).cast("long") for name in fields], "hash_key")


def served_hourly_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest published counts into one hash per hour, and return every field in the store."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    store = open_folder_hash_store(spark, work.path("hashes"))
    query = counts.start_serving(
        work.runner, data.log("hourly_count_messages"), counts.HOURLY_KEYSPACE, store
    )
    query.awaitTermination()
    return store.read().drop("seq")


def read_final_counts(topic: Source) -> DataFrame:
    """Return ``hour_start`` and the counts from the latest message for each hour."""
    return _read_latest_counts(topic).select(
        F.col("msg_key").cast("timestamp").alias("hour_start"), *MOTOR_TYPES
    )


def _read_latest_counts(topic: Source) -> DataFrame:
    latest = latest_per_key(topic.read(), ["msg_key"], ["seq"])
    return decode_json(latest, "msg_value", HOURLY_COUNT_MESSAGE, "counts").select(
        "msg_key", "msg_value", "counts.*"
    )
