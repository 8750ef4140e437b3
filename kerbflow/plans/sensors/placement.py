"""Location inference for sensors that the reference tables do not map to a lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.joins import as_of_join
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import gate_rows, is_entry
from kerbflow.records.sensors import lookup_lots, decode_timed_readings
from kerbflow.schemas import OCCUPIED
from kerbflow.session import materialize


def locate_unplaced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the lot of each unregistered or unassigned sensor from the gate events of vehicles it detected.

    Each detected vehicle counts as one vote for every lot it was inside at the time of a detection.
    The lot with the most ``votes`` is chosen, with ties broken by lowest id. With no votes, the lot is null.
    """
    data = DataDir(spark, data_dir)
    mapped_sensors = lookup_lots(
        data.read("sensors"), data.read("parking_spaces")
    ).select(F.col("id").alias("sensor_id"))
    occupied = decode_timed_readings(data.read("sensor_messages")).where(
        F.col("state") == OCCUPIED
    )
    detections = materialize(
        occupied.select("seq", "sensor_id", "vehicle_id", "created_at")
        .dropna()
        .join(mapped_sensors, "sensor_id", "left_anti")
    )
    # Unmapped sensors detect few vehicles, so semi-join first and sort only those vehicles' gate events.
    gate_events = materialize(
        gate_rows(data.read("activity_logs"))
        .join(detections.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
        .select(
            "id",
            "vehicle_id",
            "logged_at",
            F.when(is_entry(), F.col("parking_lot_id")).alias("inside"),
        )
    )
    matched = as_of_join(
        detections,
        gate_events,
        ["vehicle_id"],
        ("created_at", "logged_at"),
        ("seq", "id"),
        "last",
    )
    lot = F.col("parking_lot_id")
    votes = F.col("votes")
    top_lots = (
        matched.where(F.col("last.inside").isNotNull())
        .groupBy("sensor_id", F.col("last.inside").alias("parking_lot_id"))
        .agg(F.count_distinct("vehicle_id").alias("votes"))
        .groupBy("sensor_id")
        .agg(
            F.min_by(lot, F.struct(-votes, lot)).alias("parking_lot_id"),
            F.max(votes).alias("votes"),
        )
    )
    vehicle_counts = detections.groupBy("sensor_id").agg(
        F.count_distinct("vehicle_id").alias("sighted_vehicles")
    )
    located = vehicle_counts.join(top_lots, "sensor_id", "left").fillna({"votes": 0})
    return located.select("sensor_id", lot, votes, "sighted_vehicles")
