"""Reports for tuning application settings: capture lag, heartbeats, and alert lateness and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    floor_div,
    duration_micros,
    micros_between,
    expiry_time,
)
from kerbflow.operators.joins import as_of_join
from kerbflow.operators.timeline import Timeline, lead_struct
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import decode_activities, timed_activities
from kerbflow.records.vehicles import VERSION_LOOKBACK, VersionRule, decode_vehicles
from kerbflow.session import materialize
from kerbflow.sources.gaps import fill_gaps, create_gap
from kerbflow.streaming.alerts import join_with_versions
from kerbflow.streaming.runner import ALLOWED_LATENESS


def skipped_activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id gaps in the activity topic, with the number of table rows that now fall in each gap.

    These rows were committed after the capture cursor passed them, or were lost. Tune ``settle_seconds`` to address this.
    """
    data = DataDir(spark, data_dir)
    ids = decode_activities(data.read("activity_messages")).select(
        F.col("activity_log_id").alias("id")
    )
    topic_ids = materialize(ids.dropna().distinct())
    min_id, max_id = topic_ids.agg(F.min("id"), F.max("id")).first()
    _, gaps = fill_gaps(
        (
            create_gap(spark, 1, 0)
            if min_id is None
            else create_gap(spark, min_id, max_id)
        ),
        topic_ids,
        "id",
    )
    gaps = materialize(gaps.select("low", "high"))
    missing_ids = materialize(
        data.read("activity_logs").select("id").join(topic_ids, "id", "left_anti")
    )
    ids_in_gaps = as_of_join(
        missing_ids, gaps, [], ("id", "low"), ("id", "low"), "gap"
    ).where(F.col("id") <= F.col("gap.high"))
    gap_counts = gaps.join(
        ids_in_gaps.groupBy("gap.low").agg(F.count("*").alias("missed_rows")),
        "low",
        "left",
    ).fillna(0)
    return gap_counts.toDF("first_id", "last_id", "missed_rows")


def vehicle_topic_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(hours=1)
) -> DataFrame:
    """List the idle periods of the vehicle topic during which activities arrived, with the activity count.

    Without heartbeats, the alert stream buffers that many rows by the end of the period.
    ``silent_until`` is null if the topic is still idle.
    """
    data = DataDir(spark, data_dir)
    edits = decode_vehicles(data.read("vehicle_messages")).dropna(subset=["updated_at"])
    arrivals = materialize(
        edits.select(F.col("arrived_at").alias("silent_from"), "seq")
    )
    intervals = (
        Timeline.of(arrivals, [], ["silent_from", "seq"])
        .add(then=lead_struct("silent_from"))
        .rows
    )
    next_arrival = F.col("then.silent_from")
    idle_periods = intervals.where(
        next_arrival.isNull() | (next_arrival > expiry_time("silent_from", longer_than))
    )
    idle_periods = materialize(
        idle_periods.select("silent_from", next_arrival.alias("silent_until"), "seq")
    )
    activities = (
        data.log("activity_messages", spread=False).read().select("seq", "arrived_at")
    )
    matched = as_of_join(
        activities,
        idle_periods,
        [],
        ("arrived_at", "silent_from"),
        ("seq", "seq"),
        "silence",
    )
    in_idle_period = F.coalesce(
        F.col("arrived_at") < F.col("silence.silent_until"),
        F.col("silence").isNotNull(),
    )
    by_idle_period = matched.where(in_idle_period).groupBy(
        "silence.silent_from", "silence.silent_until"
    )
    return by_idle_period.agg(F.count("*").alias("waiting_activities"))


def alerts_at_risk(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count daily alerts and those that a stream with this ``lateness`` may drop, split by which message was late.

    A message is late if it arrived more than ``lateness`` after its event time. A late version puts all
    of its alerts at risk. An alert with both messages late counts once in ``at_risk``.
    """
    alert_pairs = _build_alert_pairs(DataDir(spark, data_dir))
    is_activity_late = F.col("arrived_at") > expiry_time("event_time", lateness)
    is_version_late = F.col("version_arrived_at") > expiry_time("updated_at", lateness)
    return alert_pairs.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count("*").alias("alerts"),
        F.count_if(is_activity_late).alias("by_late_activity"),
        F.count_if(is_version_late).alias("by_late_version"),
        F.count_if(is_activity_late | is_version_late).alias("at_risk"),
    )


def alert_history_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by the whole days of retention they require, for tuning ``alert_history_days``.

    An alert is raised when its second message arrives, so the first must still be retained. An activity's
    age is measured from its event time, and a version's from the end of its horizon. ``at_risk`` counts
    the alerts that require more than the row's ``history_days``.
    """
    activity_arrived_first = F.col("arrived_at") <= F.col("version_arrived_at")
    age_micros = F.when(
        activity_arrived_first, micros_between("event_time", "version_arrived_at")
    ).otherwise(
        micros_between("updated_at", "arrived_at") - duration_micros(VERSION_LOOKBACK)
    )
    history_days = F.greatest(
        -floor_div(-age_micros, duration_micros(timedelta(days=1))), F.lit(0)
    ).alias("history_days")
    alert_counts = (
        _build_alert_pairs(DataDir(spark, data_dir))
        .groupBy(history_days)
        .agg(F.count("*").alias("alerts"))
    )
    return alert_counts.withColumn(
        "at_risk",
        F.sum("alerts").over(Window.orderBy(F.desc("history_days"))) - F.col("alerts"),
    )


def _build_alert_pairs(data: DataDir) -> DataFrame:
    versions = VersionRule(only_tracked=True).versions(data.read("vehicle_messages"))
    return join_with_versions(
        timed_activities(data.read("activity_messages")), versions, "inner"
    )
