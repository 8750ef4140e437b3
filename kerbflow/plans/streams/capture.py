"""Change data capture (CDC) from database tables to topics, and the downstream jobs that consume them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import decode_json
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import ACTIVITY_CAPTURE, decode_activities
from kerbflow.records.vehicles import VEHICLE_CAPTURE, decode_vehicles
from kerbflow.schemas import (
    ACTIVITY_TOPIC,
    ALERT_MESSAGE,
    ALERT_TOPIC,
    HOURLY_COUNT_TOPIC,
    MOTOR_TYPES,
    VEHICLE_TOPIC,
)
from kerbflow.sinks.hashes import open_folder_hash_store
from kerbflow.sources.capture import Cursor, Poller
from kerbflow.sources.topics import FolderTopic
from kerbflow.streaming.alerts import start_lossless_alerts
from kerbflow.streaming.counts import (
    HOURLY_KEYSPACE,
    start_hourly_counts,
    start_serving,
)
from kerbflow.streaming.replica import start_replica, open_vehicle_replica

_CAPTURES = {
    "activity_logs": (ACTIVITY_CAPTURE, ACTIVITY_TOPIC),
    "vehicles": (VEHICLE_CAPTURE, VEHICLE_TOPIC),
}


def capture_activity_inserts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the activity rows inserted since the stored cursor, and return the messages."""
    data = DataDir(spark, data_dir)
    topic = _run_capture(
        data, WorkDir(spark, work_dir), "activity_logs", data.cursor("activity_logs")
    )
    return decode_activities(topic.read()).select(
        F.col("activity_log_id").alias("id"),
        F.lit(ACTIVITY_TOPIC).alias("topic"),
        "msg_key",
        "msg_value",
    )


def capture_vehicle_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the vehicles inserted or updated since the stored cursor, and return the messages."""
    data = DataDir(spark, data_dir)
    topic = _run_capture(
        data, WorkDir(spark, work_dir), "vehicles", data.cursor("vehicles")
    )
    return decode_vehicles(topic.read()).select(
        "id",
        F.timestamp_micros("seq").alias("changed_at"),
        F.lit(VEHICLE_TOPIC).alias("topic"),
        "msg_key",
        "msg_value",
    )


def database_to_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Capture the activity and vehicle tables in full, and return the alerts generated from their topics."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    activities = _run_capture(data, work, "activity_logs")
    vehicles = _run_capture(data, work, "vehicles")
    alerts = work.topic(ALERT_TOPIC)
    start_lossless_alerts(
        work.runner, activities, vehicles, alerts, before_1970=True
    ).awaitTermination()
    return decode_json(alerts.read(), "msg_value", ALERT_MESSAGE, "alert").select(
        F.col("msg_key").cast("long").alias("activity_log_id"),
        "alert.vehicle_id",
        "alert.license_plate",
        "alert.parking_lot_id",
        F.col("alert.timestamp").cast("timestamp").alias("event_time"),
        "alert.activity_type",
        "alert.owner_id",
    )


def database_to_hourly_hashes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Capture all activities, write their hourly counts to the hash store, and return each hour's hash."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    counts = work.topic(HOURLY_COUNT_TOPIC)
    store = open_folder_hash_store(spark, work.path("hashes"))
    activities = _run_capture(data, work, "activity_logs")
    start_hourly_counts(
        work.runner, activities, data.table("vehicles"), counts, before_1970=True
    ).awaitTermination()
    start_serving(work.runner, counts, HOURLY_KEYSPACE, store).awaitTermination()
    return (
        store.read()
        .groupBy("hash_key")
        .pivot("field_name", MOTOR_TYPES)
        .agg(F.first("field_value"))
    )


def vehicle_replica_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the vehicle change stream into a replica table, keeping the latest version of each vehicle."""
    work = WorkDir(spark, work_dir)
    replica = open_vehicle_replica(spark, work.path("vehicles"))
    start_replica(
        work.runner, DataDir(spark, data_dir).log("vehicle_messages"), replica
    ).awaitTermination()
    return replica.read()


def _run_capture(
    data: DataDir, work: WorkDir, table: str, start_cursor: Cursor = Cursor()
) -> FolderTopic:
    capture, topic_name = _CAPTURES[table]
    topic = work.topic(topic_name)
    cursor_dir = work.runner.folder(f"capture_{table}", "cursor")
    Poller(
        data.spark, capture, data.table(table), topic, cursor_dir, start_cursor
    ).catch_up()
    return topic
