"""Missed and redundant alerts under the 30-day alert rule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import expiry_time, truncate_to_seconds
from kerbflow.operators.timeline import Timeline, last_known, running_sum
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import timed_activities
from kerbflow.records.vehicles import (
    VERSION_LOOKBACK,
    VersionRule,
    lookup_vehicles,
    filter_tracked,
)
from kerbflow.session import materialize

# Sort order for events within the same second: edits, then movements, then version expirations.
_EDIT, _MOVEMENT, _LAPSE = range(3)


def missed_tracked_activities(
    spark: SparkSession, data_dir: str, horizon: timedelta = VERSION_LOOKBACK
) -> DataFrame:
    """Count each tracked vehicle's movements that miss an alert because its current record expired or was never updated."""
    data = DataDir(spark, data_dir)
    activities = data.read("activity_logs").dropna(subset=["logged_at"])
    tracked_activities = lookup_vehicles(
        activities,
        filter_tracked(data.read("vehicles")),
        ["license_plate", "updated_at"],
    )
    is_expired = truncate_to_seconds("logged_at") > expiry_time(
        truncate_to_seconds("updated_at"), horizon
    )
    reason = F.when(F.col("updated_at").isNull(), "never_updated").when(
        is_expired, "expired"
    )
    return (
        tracked_activities.withColumn("reason", reason)
        .dropna(subset=["reason"])
        .groupBy("vehicle_id", "license_plate", "reason")
        .agg(
            F.count("*").alias("missed"),
            F.min("logged_at").alias("first_missed"),
            F.max("logged_at").alias("last_missed"),
        )
    )


def redundant_alerts(
    spark: SparkSession, data_dir: str, horizon: timedelta = VERSION_LOOKBACK
) -> DataFrame:
    """Count each vehicle's alerts that are duplicates or were raised after it was untracked.

    Every tracked version within ``horizon`` raises an alert, so each edit multiplies a vehicle's alerts.
    ``alerts`` is ``needed + repeated + after_untracking``, and ``alerts_latest_version`` would send
    only ``needed``. A running count of unexpired tracked versions avoids joining every movement to them.
    """
    data = DataDir(spark, data_dir)
    versions = materialize(
        VersionRule()
        .versions(data.read("vehicle_messages"))
        .withColumnRenamed("id", "vehicle_id")
    )
    is_tracked = F.col("is_tracked").eqNullSafe(True)
    edits = versions.select(
        "vehicle_id",
        F.col("updated_at").alias("event_time"),
        F.lit(_EDIT).alias("step"),
        F.col("version_seq").alias("seq"),
        is_tracked.alias("tracked"),
        is_tracked.cast("long").alias("change"),
    )
    expirations = edits.where("tracked").select(
        "vehicle_id",
        expiry_time("event_time", horizon).alias("event_time"),
        F.lit(_LAPSE).alias("step"),
        "seq",
        (-F.col("change")).alias("change"),
    )
    movements = (
        timed_activities(data.read("activity_messages"))
        .join(expirations.select("vehicle_id"), "vehicle_id", "left_semi")
        .select("vehicle_id", "event_time", F.lit(_MOVEMENT).alias("step"), "seq")
    )
    events = edits.unionByName(expirations, allowMissingColumns=True).unionByName(
        materialize(movements), allowMissingColumns=True
    )
    timeline = Timeline.of(events, ["vehicle_id"], ["event_time", "step", "seq"]).add(
        in_reach=running_sum("change"), still_tracked=last_known("tracked")
    )
    active_versions = F.col("in_reach")
    still_tracked = F.col("still_tracked")
    return (
        timeline.rows.where((F.col("step") == _MOVEMENT) & (active_versions > 0))
        .groupBy("vehicle_id")
        .agg(
            F.sum(active_versions).alias("alerts"),
            F.count_if(still_tracked).alias("needed"),
            F.sum(F.when(still_tracked, active_versions - 1).otherwise(0)).alias(
                "repeated"
            ),
            F.sum(F.when(still_tracked, 0).otherwise(active_versions)).alias(
                "after_untracking"
            ),
        )
        .where(F.col("alerts") > F.col("needed"))
    )
