"""A date-partitioned activity archive, backfilled from the database after change capture has stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import truncate_to_seconds
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import ACTIVITY_CAPTURE, decode_activities
from kerbflow.sinks.archive import DailyArchive
from kerbflow.sources.capture import Cursor

_FIELDS = ("id", "activity_type", "vehicle_id", "parking_lot_id", "event_time")
_SCHEMA = (
    "id long, activity_type string, vehicle_id long, parking_lot_id long, event_time timestamp,"
    " origin string, event_date date"
)


def activity_archive_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create the archive from the activity topic if it does not exist, then backfill the days that capture missed."""
    data = DataDir(spark, data_dir)
    archive = DailyArchive(
        spark, WorkDir(spark, work_dir).path("activity_archive"), _SCHEMA, "event_date"
    )
    if not archive.exists():
        archive.create(get_first_messages(data.read("activity_messages")))
    backfill(archive, data.read("activity_logs"), data.cursor("activity_logs"))
    archive.retire()
    return archive.read().select("event_date", *_FIELDS, "origin")


def get_first_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by activity id, keeping the first message that has an event time, and return archive rows."""
    activities = decode_activities(messages).withColumnRenamed("activity_log_id", "id")
    ranked = activities.dropna(subset=["id", "event_time"]).select(
        *_FIELDS, F.bitwise_not("seq").alias("rank")
    )
    return _to_archive_rows(latest_per_key(ranked, ["id"], ["rank"]), "topic")


def backfill(archive: DailyArchive, activity_logs: DataFrame, cursor: Cursor) -> None:
    """Overwrite each date partition that has a row past ``cursor`` with all of the table's rows for that date."""
    activities = activity_logs.dropna(subset=["logged_at"]).withColumn(
        "event_time", truncate_to_seconds("logged_at")
    )
    archive_rows = _to_archive_rows(activities, "database")
    # Safe to collect: at most one row per calendar day, regardless of table size.
    affected_dates = (
        archive_rows.where(ACTIVITY_CAPTURE.beyond(cursor))
        .select("event_date")
        .distinct()
        .collect()
    )
    archive.replace_days(archive_rows, sorted(row.event_date for row in affected_dates))


def _to_archive_rows(df: DataFrame, origin: str) -> DataFrame:
    return df.select(
        *_FIELDS,
        F.lit(origin).alias("origin"),
        F.to_date("event_time").alias("event_date"),
    )
