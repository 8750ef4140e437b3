"""Audits of mismatches between the streams and the database, and of records the streaming jobs silently drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import hour_start
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.operators.joins import lookup_join
from kerbflow.operators.timeline import Timeline, max_before
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import decode_activities
from kerbflow.records.sensors import decode_readings, to_update_rows
from kerbflow.records.vehicles import (
    VEHICLE_FIELDS,
    decode_vehicles,
    lookup_vehicles,
    vehicle_versions,
)
from kerbflow.schemas import MOTOR_TYPES
from kerbflow.session import materialize


def activity_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the activity ids that are missing, duplicated or stale in the topic, or deleted from the table."""
    data = DataDir(spark, data_dir)
    payload = F.struct(
        "activity_type",
        "vehicle_id",
        "parking_lot_id",
        F.unix_millis("logged_at").alias("ms"),
    )
    # All messages for an id match the table row if and only if their min and max both do.
    topic_rows = (
        decode_activities(data.read("activity_messages"))
        .dropna(subset=["activity_log_id"])
        .groupBy(F.col("activity_log_id").alias("id"))
        .agg(
            F.count("*").alias("messages"),
            F.min(payload).alias("least"),
            F.max(payload).alias("greatest"),
        )
    )
    table_rows = data.read("activity_logs").select("id", payload.alias("row"))
    row = F.col("row")
    message_count = F.col("messages")
    finding = (
        F.when(message_count.isNull() & _is_captured(data), "missed")
        .when(row.isNull(), "deleted")
        .when((F.col("least") != row) | (F.col("greatest") != row), "differs")
        .when(message_count > 1, "repeated")
    )
    mismatches = (
        table_rows.join(topic_rows, "id", "full")
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
    )
    return mismatches.select(
        "id", "finding", F.coalesce(message_count, F.lit(0)).alias("messages")
    )


def vehicle_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles whose table row and latest message differ due to deletes, uncaptured updates or lag."""
    data = DataDir(spark, data_dir)
    payload = F.struct(*VEHICLE_FIELDS)
    latest_versions = latest_per_key(
        vehicle_versions(data.read("vehicle_messages")), ["id"], ["changed_at", "seq"]
    )
    topic_rows = latest_versions.select(
        "id", payload.alias("version"), F.col("changed_at").alias("topic_changed_at")
    )
    changed_at = F.date_trunc("millisecond", F.coalesce("updated_at", "created_at"))
    table_rows = data.read("vehicles").select(
        "id", payload.alias("row"), changed_at.alias("table_changed_at")
    )
    finding = (
        F.when(F.col("row").isNull(), "deleted")
        .when(F.col("version").isNull(), "never_sent")
        .when(F.col("table_changed_at") > F.col("topic_changed_at"), "behind")
        .when(F.col("row") != F.col("version"), "differs")
    )
    mismatches = (
        table_rows.join(topic_rows, "id", "full")
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
    )
    return mismatches.select("id", "finding", "table_changed_at", "topic_changed_at")


def hourly_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours and vehicle types whose streamed counts differ from a recount of the captured rows."""
    data = DataDir(spark, data_dir)

    def tag_source(df: DataFrame, is_streamed: bool) -> DataFrame:
        hour = hour_start("logged_at").alias("hour_start")
        return df.dropna(subset=["logged_at"]).select(
            "vehicle_id", hour, F.lit(is_streamed).alias("is_streamed")
        )

    combined = tag_source(
        decode_activities(data.read("activity_messages")), True
    ).union(tag_source(data.read("activity_logs").where(_is_captured(data)), False))
    motor_vehicles = data.read("vehicles").where(
        F.col("vehicle_type").isin(*MOTOR_TYPES)
    )
    return (
        lookup_vehicles(combined, motor_vehicles, ["vehicle_type"])
        .groupBy("hour_start", "vehicle_type")
        .agg(
            F.count_if("is_streamed").alias("streamed"),
            F.count_if(~F.col("is_streamed")).alias("recounted"),
        )
        .withColumn("drift", F.col("streamed") - F.col("recounted"))
        .where(F.col("drift") != 0)
    )


def _is_captured(data: DataDir) -> Column:
    """Return whether an activity's id is at or below the capture cursor."""
    last_id = data.cursor("activity_logs").id
    return F.lit(False) if last_id is None else F.col("id") <= last_id


def suspect_space_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid space updates that match no row, or arrive out of order and overwrite a newer state."""
    data = DataDir(spark, data_dir)
    valid_updates = to_update_rows(data.read("space_envelopes")).where(
        F.col("reason").isNull()
    )
    updates = materialize(
        valid_updates.select("seq", F.col("id").alias("parking_space_id"), "updated_at")
    )
    with_prior_max = (
        Timeline.of(updates, ["parking_space_id"], ["seq"])
        .add(newest_sent=max_before("updated_at"))
        .rows
    )
    table_rows = data.read("parking_spaces").select(
        "id", F.struct("updated_at").alias("stored")
    )
    space_exists = F.col("stored").isNotNull()
    prior_updated_at = F.when(
        space_exists, F.greatest("newest_sent", "stored.updated_at")
    )
    finding = F.when(~space_exists, "unknown_space").when(
        F.col("updated_at") < prior_updated_at, "stale"
    )
    return (
        lookup_join(with_prior_max, table_rows, "parking_space_id", ["stored"], "left")
        .select(
            "seq",
            "parking_space_id",
            finding.alias("finding"),
            "updated_at",
            prior_updated_at.alias("newest_before"),
        )
        .dropna(subset=["finding"])
    )


def dropped_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that are never applied to a parking space, by sensor and reason."""
    data = DataDir(spark, data_dir)
    reading_stats = (
        decode_readings(data.read("sensor_messages"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    sensors = data.read("sensors").withColumn(
        "active", F.col("is_active").eqNullSafe(True)
    )
    reason = (
        F.when(F.col("sensor_id").isNull(), "no_id")
        .when(F.col("active").isNull(), "unknown")
        .when(~F.col("active"), "inactive")
        .when(F.col("parking_space_id").isNull(), "no_space")
    )
    return (
        lookup_join(
            reading_stats, sensors, "sensor_id", ["active", "parking_space_id"], "left"
        )
        .select(
            "sensor_id",
            reason.alias("reason"),
            "messages",
            "first_arrival",
            "last_arrival",
        )
        .dropna(subset=["reason"])
    )


def unknown_vehicle_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged vehicles that are missing from the vehicles table, and whether they were ever registered."""
    data = DataDir(spark, data_dir)
    registered_ids = data.read("vehicles").select(F.col("id").alias("vehicle_id"))
    unknown_vehicles = (
        data.read("activity_logs")
        .dropna(subset=["vehicle_id"])
        .join(registered_ids, "vehicle_id", "left_anti")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("movements"),
            F.count_distinct("parking_lot_id").alias("distinct_lots"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    topic_ids = decode_vehicles(data.read("vehicle_messages")).select(
        "id", F.lit(True).alias("was_registered")
    )
    return lookup_join(
        unknown_vehicles, topic_ids.distinct(), "vehicle_id", ["was_registered"], "left"
    ).fillna({"was_registered": False})
