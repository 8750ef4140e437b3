"""Streaming jobs over vehicle gate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.streaming import gates


def stream_dedup_activities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered activities, keeping the first arrival of each."""
    work = WorkDir(spark, work_dir)
    output = work.batches("unique_activities", gates.UNIQUE_ACTIVITY_SCHEMA)
    gates.start_dedup(
        work.runner, DataDir(spark, data_dir).log("activity_messages"), output
    ).awaitTermination()
    return output.read()


def enriched_activities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each activity of a registered vehicle with the current vehicle record."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    output = work.batches("enriched_activities", gates.ENRICHED_ACTIVITY_SCHEMA)
    query = gates.start_enrichment(
        work.runner, data.log("activity_messages"), data.table("vehicles"), output
    )
    query.awaitTermination()
    return output.read()


def stream_vehicles_inside(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a register of the vehicles currently inside each lot, flagging tracked vehicles."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    register = gates.OccupancyRegister(spark, work.path("register"))
    gates.start_register(
        work.runner, data.log("activity_messages"), register
    ).awaitTermination()
    return register.read(data.read("vehicles"))


def stream_gate_violations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect invalid gate event sequences, which indicate missed reads or shared passes."""
    work = WorkDir(spark, work_dir)
    output = work.batches("violations", gates.VIOLATION_SCHEMA)
    gates.start_violations(
        work.runner, DataDir(spark, data_dir).log("activity_messages"), output
    ).awaitTermination()
    return output.read()


def stream_overstay_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a vehicle has no further movement within 24 hours of its entry."""
    work = WorkDir(spark, work_dir)
    output = work.batches("overstays", gates.OVERSTAY_SCHEMA)
    query, finalizer = gates.start_overstays(
        work.runner, DataDir(spark, data_dir).log("activity_messages"), output
    )
    query.awaitTermination()
    return finalizer.all_results()


def stream_entry_to_space(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each entry to the sensor reading within 15 minutes that shows where the vehicle parked."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    query, finalizer = gates.start_searches(
        work.runner,
        data.log("activity_messages"),
        data.log("sensor_messages"),
        data.table("sensors"),
        data.table("parking_spaces"),
        work.batches("searches", gates.SPACE_SEARCH_SCHEMA),
    )
    query.awaitTermination()
    return finalizer.all_results()
