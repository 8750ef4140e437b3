"""Alerts about tracked vehicles."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.schemas import ALERT_TOPIC
from kerbflow.streaming import alerts, cooldown


def tracked_vehicle_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on every movement of a vehicle that was marked as tracked in the preceding 30 days."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    topic = work.topic(ALERT_TOPIC)
    query = alerts.start_alerts(
        work.runner, data.log("activity_messages"), data.log("vehicle_messages"), topic
    )
    query.awaitTermination()
    return topic.read().select("msg_key", "msg_value")


def backfilled_vehicle_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stream_period: timedelta = timedelta(days=1),
) -> DataFrame:
    """Backfill tracked-vehicle alerts with a batch join, and stream only the final ``stream_period``."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    max_arrival = (
        data.log("activity_messages", spread=False)
        .read()
        .agg(F.unix_seconds(F.max("arrived_at")))
        .first()[0]
    )
    cutover = (
        None
        if max_arrival is None
        else datetime.fromtimestamp(max_arrival, UTC) - stream_period
    )
    activities = data.log("activity_messages")
    vehicles = data.log("vehicle_messages")
    topic = work.topic(ALERT_TOPIC)
    alerts.start_alerts(
        work.runner, activities, vehicles, topic, backfill_until=cutover
    ).awaitTermination()
    return topic.read().select("msg_key", "msg_value")


def activity_version_left_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Left join each activity to its vehicle's versions from the preceding 30 days."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    activities = data.log("activity_messages")
    output = work.batches("version_pairs", alerts.VERSION_PAIR_SCHEMA)
    alerts.start_version_pairs(
        work.runner, activities, data.log("vehicle_messages"), output
    ).awaitTermination()
    return alerts.finalize_version_pairs(activities, output)


def alerts_latest_version(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert at most once per activity, and only if the vehicle's latest version is tracked."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    output = work.batches("latest_version_alerts", alerts.LATEST_VERSION_ALERT_SCHEMA)
    query, finalizer = alerts.start_latest_version_alerts(
        work.runner, data.log("activity_messages"), data.log("vehicle_messages"), output
    )
    query.awaitTermination()
    return finalizer.all_results()


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rate-limit notifications to one per tracked vehicle every six hours, counting suppressed alerts."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    output = work.batches("notifications", cooldown.NOTIFICATION_SCHEMA)
    query = cooldown.start_cooldown(
        work.runner, data.log("activity_messages"), data.table("vehicles"), output
    )
    query.awaitTermination()
    return output.read()
