"""Retention and rollup for the sensor topic archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.sensors import decode_readings
from kerbflow.schemas import FREE, OCCUPIED
from kerbflow.sinks.retention import DATE_COLUMN, ExpiringArchive

SUMMARY_SCHEMA = (
    f"last_seq long, {DATE_COLUMN} date, sensor_id string, messages long, in_messages long, out_messages long,"
    " last_msg_value string"
)
RETENTION_DATES = (date(2025, 3, 17), date(2025, 3, 31))
_COUNT_COLUMNS = ("messages", "in_messages", "out_messages")


def expire_sensor_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: Sequence[date] = RETENTION_DATES,
    keep_days: int = 30,
) -> DataFrame:
    """Archive the sensor topic, roll up each expired day to one row per sensor, and return the archive.

    Retention is applied for each ``as_of`` date in order. A row's ``tier`` is ``summary`` or ``raw``, and
    ``messages`` sums to the log's total message count, including malformed and duplicate messages.
    """
    archive = sensor_archive(spark, WorkDir(spark, work_dir).path("sensor_archive"))
    archive.add(DataDir(spark, data_dir).log("sensor_messages", spread=False).read())
    for day in as_of:
        archive.expire(day, keep_days)
    summaries = _merge_summaries(archive.summaries()).withColumn(
        "tier", F.lit("summary")
    )
    tiers = summaries.unionByName(
        _to_summary_rows(archive.messages()).withColumn("tier", F.lit("raw"))
    )
    return tiers.select(
        "last_seq", DATE_COLUMN, "tier", "sensor_id", *_COUNT_COLUMNS, "last_msg_value"
    )


def sensor_archive(spark: SparkSession, path: str) -> ExpiringArchive:
    return ExpiringArchive(
        spark,
        path,
        lambda messages: _merge_summaries(_to_summary_rows(messages)),
        SUMMARY_SCHEMA,
    )


def _to_summary_rows(messages: DataFrame) -> DataFrame:
    """Convert each message to one row in the summary schema."""
    return decode_readings(messages).select(
        F.col("seq").alias("last_seq"),
        DATE_COLUMN,
        "sensor_id",
        F.lit(1).cast("long").alias("messages"),
        F.col("state").eqNullSafe(OCCUPIED).cast("long").alias("in_messages"),
        F.col("state").eqNullSafe(FREE).cast("long").alias("out_messages"),
        F.col("msg_value").alias("last_msg_value"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(DATE_COLUMN, "sensor_id").agg(
        F.max("last_seq").alias("last_seq"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max_by("last_msg_value", "last_seq").alias("last_msg_value"),
    )
