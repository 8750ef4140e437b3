"""Parking space occupancy derived from sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import MICROS_PER_SECOND, dates_in_range, micros_between
from kerbflow.operators.joins import as_of_join
from kerbflow.operators.timeline import Timeline, lead_struct
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import gate_rows, is_entry
from kerbflow.records.sensors import (
    lookup_lots,
    get_valid_space_readings,
    build_state_periods,
)
from kerbflow.schemas import OCCUPIED
from kerbflow.session import materialize


def space_occupancy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each space's readings into alternating occupied and free periods."""
    data = DataDir(spark, data_dir)
    readings = get_valid_space_readings(
        data.read("sensor_messages"), data.read("sensors")
    )
    return build_state_periods(materialize(readings.drop("sensor_id")))


def lot_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily utilisation per lot: occupied time as a share of the time with a known state."""
    readings = materialize(
        _read_lot_readings(DataDir(spark, data_dir)).drop("sensor_id", "vehicle_id")
    )
    intervals = (
        Timeline.of(readings, ["parking_space_id"], ["created_at", "seq"])
        .add(then=lead_struct("created_at"))
        .rows
    )
    day = F.col("usage_date")
    start = F.greatest("created_at", day.cast("timestamp"))
    end = F.least("then.created_at", F.date_add(day, 1).cast("timestamp"))
    # Use a decimal because a large lot's daily sum of microseconds overflows 64 bits.
    duration = micros_between(start, end).cast("decimal(20,0)")
    occupied_duration = F.when(F.col("state") == OCCUPIED, duration).otherwise(0)
    return (
        intervals.where(F.col("then.created_at") > F.col("created_at"))
        .withColumn(
            "usage_date", F.explode(dates_in_range("created_at", "then.created_at"))
        )
        .groupBy("parking_lot_id", "usage_date")
        .agg(
            (F.sum(duration).cast("double") / MICROS_PER_SECOND).alias("known_seconds"),
            (F.sum(occupied_duration).cast("double") / MICROS_PER_SECOND).alias(
                "occupied_seconds"
            ),
        )
        .withColumn("utilisation", F.col("occupied_seconds") / F.col("known_seconds"))
    )


def gate_sensor_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that detect a vehicle in a lot when its preceding gate event does not place it there."""
    data = DataDir(spark, data_dir)
    detections = (
        _read_lot_readings(data)
        .where(F.col("state") == OCCUPIED)
        .dropna(subset=["vehicle_id"])
    )
    detections = materialize(
        detections.select(
            "seq", "vehicle_id", "parking_space_id", "parking_lot_id", "created_at"
        )
    )
    gate_events = (
        gate_rows(data.read("activity_logs"))
        .withColumn("entering", is_entry())
        .drop("activity_type")
    )
    matched = as_of_join(
        detections,
        gate_events,
        ["vehicle_id"],
        ("created_at", "logged_at"),
        ("seq", "id"),
        "gate",
    )
    gate = F.col("gate")
    mismatch_type = (
        F.when(gate.isNull(), "never_entered")
        .when(~gate["entering"], "already_left")
        .when(gate["parking_lot_id"] != F.col("parking_lot_id"), "other_lot")
    )
    classified = matched.select(
        *detections.columns,
        mismatch_type.alias("finding"),
        gate["id"].alias("activity_log_id"),
    )
    return classified.dropna(subset=["finding"])


def _read_lot_readings(data: DataDir) -> DataFrame:
    readings = get_valid_space_readings(
        data.read("sensor_messages"), data.read("sensors")
    )
    return lookup_lots(readings, data.read("parking_spaces"))
