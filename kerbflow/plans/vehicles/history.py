"""Vehicle history and point-in-time lookups, built from the vehicle CDC stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import cast_to_string
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.operators.joins import as_of_join
from kerbflow.operators.timeline import Timeline, lead_struct, lag_struct, running_sum
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import closed_stays
from kerbflow.records.vehicles import VEHICLE_FIELDS, vehicle_versions
from kerbflow.session import materialize


def vehicle_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each vehicle. No-op updates extend the current validity period."""
    periods = _build_edit_timeline(DataDir(spark, data_dir)).add(
        number=running_sum(F.lit(1)), then=lead_struct("changed_at")
    )
    history = periods.rows.select(
        "id",
        F.col("number").cast("int").alias("version_number"),
        *VEHICLE_FIELDS,
        F.col("changed_at").alias("valid_from"),
        F.col("then.changed_at").alias("valid_to"),
    )
    return WorkDir(spark, work_dir).write("vehicle_history", history)


def vehicle_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle field change, with its timestamp and the old and new values."""
    field_diffs = [
        F.struct(
            F.lit(name).alias("field_name"),
            cast_to_string(f"before.{name}").alias("old_value"),
            cast_to_string(name).alias("new_value"),
        )
        for name in VEHICLE_FIELDS
    ]
    updates = _build_edit_timeline(DataDir(spark, data_dir)).rows.dropna(
        subset=["before"]
    )
    unpivoted = updates.select("id", "changed_at", F.inline(F.array(*field_diffs)))
    return unpivoted.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def activities_with_vehicle_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity to the vehicle version that was valid when it was logged."""
    data = DataDir(spark, data_dir)
    activities = data.read("activity_logs").select("id", "vehicle_id", "logged_at")
    enriched = with_version_at(
        activities, data.read("vehicle_messages"), "logged_at", "id"
    )
    return enriched.select(
        *activities.columns,
        *[f"version.{name}" for name in ("changed_at", *VEHICLE_FIELDS)],
    )


def owner_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate closed stays by exit month and by the vehicle's owner as of entry time."""
    data = DataDir(spark, data_dir)
    stays = materialize(closed_stays(data.read("activity_logs")).drop("exit_id"))
    return (
        with_version_at(stays, data.read("vehicle_messages"), "entered_at", "entry_id")
        .groupBy(
            F.col("version.owner_id").alias("owner_id"),
            F.trunc("left_at", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("stays"),
            F.sum("dwell_seconds").alias("parked_seconds"),
            F.count_distinct("vehicle_id").alias("distinct_vehicles"),
            F.count_distinct("parking_lot_id").alias("distinct_lots"),
        )
    )


def with_version_at(
    df: DataFrame, vehicle_messages: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    """Add a ``version`` struct with the vehicle record as of ``time_col``, or null if there is none."""
    versions = materialize(
        vehicle_versions(vehicle_messages).withColumnRenamed("id", "vehicle_id")
    )
    return as_of_join(
        df,
        versions,
        ["vehicle_id"],
        (time_col, "changed_at"),
        (id_col, "seq"),
        "version",
    )


def _build_edit_timeline(data: DataDir) -> Timeline:
    """Return each vehicle's first version and every version that differs from the previous one (``before``)."""
    versions = latest_per_key(
        vehicle_versions(data.read("vehicle_messages")), ["id", "changed_at"], ["seq"]
    )
    timeline = Timeline.of(materialize(versions), ["id"], ["changed_at"]).add(
        before=lag_struct(*VEHICLE_FIELDS)
    )
    return timeline.where(~F.col("before").eqNullSafe(F.struct(*VEHICLE_FIELDS)))
