"""Dwell time and lot occupancy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import dates_in_range, seconds_between
from kerbflow.operators.aggregates import exact_distribution
from kerbflow.operators.timeline import last_known
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import closed_stays, pair_stays
from kerbflow.records.lots import hourly_occupancy, lot_levels, lot_sizes
from kerbflow.records.vehicles import lookup_vehicles


def parking_stays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one stay per entry, with status ``closed`` (matched to an exit), ``open`` or ``broken`` (missed read)."""
    return WorkDir(spark, work_dir).write(
        "parking_stays", pair_stays(DataDir(spark, data_dir).read("activity_logs"))
    )


def dwell_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics for closed stays by lot and vehicle type, with exact percentiles."""
    data = DataDir(spark, data_dir)
    stays = lookup_vehicles(
        closed_stays(data.read("activity_logs")),
        data.read("vehicles"),
        ["vehicle_type"],
        "left",
    )
    keys = ["parking_lot_id", "vehicle_type"]
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    return exact_distribution(stays, keys, "dwell_seconds", percentiles).select(
        *keys,
        F.col("count").alias("stays"),
        F.col("mean").alias("mean_seconds"),
        *percentiles,
        F.col("max").alias("max_seconds"),
    )


def lot_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series of occupancy, arrivals and departures for each lot."""
    return hourly_occupancy(
        closed_stays(DataDir(spark, data_dir).read("activity_logs"))
    )


def lot_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's daily peak occupancy and the time it was first reached."""
    data = DataDir(spark, data_dir)
    occupancy = lot_levels(closed_stays(data.read("activity_logs"))).rows
    peaks = (
        occupancy.where(F.col("inside") > 0)
        .withColumn("stay_date", F.explode(dates_in_range("since", "then.since")))
        .withColumn("since", F.greatest("since", F.col("stay_date").cast("timestamp")))
        .groupBy("parking_lot_id", "stay_date")
        .agg(
            F.max("inside").alias("peak"),
            F.min_by("since", F.struct(-F.col("inside"), "since")).alias("peak_at"),
        )
    )
    return peaks.join(
        lot_sizes(data.read("parking_spaces")), "parking_lot_id", "left"
    ).fillna({"spaces": 0})


def lot_full_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a lot was at or above capacity."""
    data = DataDir(spark, data_dir)
    occupancy = lot_levels(
        closed_stays(data.read("activity_logs")), lot_sizes(data.read("parking_spaces"))
    )
    is_full = F.col("inside") >= F.col("spaces")
    was_full = F.col("inside") - F.col("change") >= F.col("spaces")
    periods = occupancy.where(is_full).add(
        full_from=last_known(F.when(~was_full, F.col("since")))
    )
    return (
        periods.rows.groupBy("parking_lot_id", "full_from", "spaces")
        .agg(F.max("then.since").alias("full_until"), F.max("inside").alias("peak"))
        .withColumn("full_seconds", seconds_between("full_from", "full_until"))
        .select(
            "parking_lot_id",
            "full_from",
            "full_until",
            "full_seconds",
            "peak",
            "spaces",
        )
    )
