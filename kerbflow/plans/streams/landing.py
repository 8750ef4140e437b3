"""Ingestion of raw topics into typed, date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.schemas import ACTIVITY_TOPIC, MESSAGE_SCHEMA
from kerbflow.streaming.landing import ACTIVITY_LANDING, READING_LANDING, LandingJob
from kerbflow.streaming.recovery import RECOVERY_SCHEMA, start_recovery


def land_activity_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write activity messages with all five fields to a date-partitioned table, and quarantine the rest."""
    return _run_landing(
        ACTIVITY_LANDING,
        DataDir(spark, data_dir),
        WorkDir(spark, work_dir),
        "activity_messages",
    )


def land_sensor_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write readings with a sensor, state and timestamp to a date-partitioned table, and quarantine the rest."""
    return _run_landing(
        READING_LANDING,
        DataDir(spark, data_dir),
        WorkDir(spark, work_dir),
        "sensor_messages",
    )


def _run_landing(
    job: LandingJob, data: DataDir, work: WorkDir, log_name: str
) -> DataFrame:
    # Preserve log order so that each task touches few date partitions and writes few files.
    job.start(
        work.runner, data.log(log_name, spread=False), work.path(log_name)
    ).awaitTermination()
    return job.table(data.spark, work.path(log_name))


def recover_activity_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay activities with an alternative vehicle or timestamp format, quarantine the rest, and report both."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    replay_topic = work.topic(f"{ACTIVITY_TOPIC}_replay")
    quarantine = work.batches("unrecovered", MESSAGE_SCHEMA)
    report = work.batches("recoveries", RECOVERY_SCHEMA)
    activities = data.log("activity_messages")
    vehicles = data.table("vehicles")
    start_recovery(
        work.runner, activities, vehicles, replay_topic, quarantine, report
    ).awaitTermination()
    return report.read()
