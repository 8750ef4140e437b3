"""Fault detection for parking space sensors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import MICROS_PER_SECOND, duration_micros, micros_between
from kerbflow.operators.joins import lookup_join
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.operators.timeline import Timeline, lag_struct
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import lot_entries
from kerbflow.records.lots import lot_sizes
from kerbflow.records.sensors import decode_timed_readings
from kerbflow.schemas import FREE, OCCUPIED
from kerbflow.session import materialize

# State changes within this interval are too fast to be a vehicle parking and leaving.
FLAPPING_INTERVAL = timedelta(seconds=60)

# Metric values at which each fault score reaches 0.5.
_FLAPPING_CHANGES_THRESHOLD = 8
_CLOCK_SKEW_SECONDS = 30
_SURPRISAL_THRESHOLD = 6

# Vehicles rarely stay parked for longer than this many days.
_LONG_STAY_DAYS = 2


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sensor from 0 to 1 for stuck state, flapping and clock skew.

    ``fault_score`` is the maximum of the three, and ``likely_fault`` names that fault if it is at least 0.5.
    A sensor without readings scores 0, since missing readings are reported by ``sensor_outages``.
    """
    data = DataDir(spark, data_dir)
    sensors = data.read("sensors")
    valid_readings = decode_timed_readings(data.read("sensor_messages")).where(
        F.col("state").isin(OCCUPIED, FREE)
    )
    readings = materialize(
        valid_readings.select("seq", "arrived_at", "sensor_id", "state", "created_at")
    )
    sensor_days = materialize(
        _aggregate_sensor_days(readings, sensors, data.read("parking_spaces"))
    )

    skew_seconds = micros_between("arrived_at", "created_at") / MICROS_PER_SECOND
    sensor_skews = materialize(
        readings.groupBy("sensor_id").agg(
            F.percentile_approx(skew_seconds, 0.5, 100).alias("lead")
        )
    )
    # Every message has some delivery latency, so measure clock offsets relative to the median across sensors.
    median_skew = sensor_skews.agg(F.percentile_approx("lead", 0.5)).first()[0]
    clock_offsets = sensor_skews.select(
        "sensor_id", (F.col("lead") - F.lit(median_skew)).alias("clock_offset_seconds")
    )

    metrics = _summarize_sensor_behaviour(
        sensor_days, _compute_daily_demand(data)
    ).join(clock_offsets, "sensor_id")
    scores = {
        "stuck": _score("surprise", F.lit(_SURPRISAL_THRESHOLD)),
        # A busy space has a few legitimate quick changes, when one vehicle parks right after another leaves.
        "flapping": _score(
            "quick_changes", _FLAPPING_CHANGES_THRESHOLD + 0.05 * F.col("changes")
        ),
        "clock": _score("clock_offset_seconds", F.lit(_CLOCK_SKEW_SECONDS)),
    }
    top_fault = F.greatest(
        *[
            F.struct(score.alias("score"), F.lit(name).alias("fault"))
            for name, score in scores.items()
        ]
    )
    count_cols = ["readings", "changes", "quick_changes", "unchanged_days"]
    return (
        sensors.withColumnRenamed("id", "sensor_id")
        .join(metrics, "sensor_id", "left")
        .fillna(0, count_cols)
        .select(
            "sensor_id",
            "parking_space_id",
            "is_active",
            *count_cols,
            "clock_offset_seconds",
            *[score.alias(f"{name}_score") for name, score in scores.items()],
            top_fault["score"].alias("fault_score"),
            F.when(top_fault["score"] >= 0.5, top_fault["fault"]).alias("likely_fault"),
        )
    )


def _aggregate_sensor_days(
    readings: DataFrame, sensors: DataFrame, parking_spaces: DataFrame
) -> DataFrame:
    """Aggregate readings per registered sensor and day. Days without readings are omitted."""
    timeline = Timeline.of(readings, ["sensor_id"], ["created_at", "seq"]).add(
        before=lag_struct("state", "created_at")
    )
    state_changed = F.col("before.state") != F.col("state")
    within_flapping_interval = micros_between(
        "before.created_at", "created_at"
    ) < duration_micros(FLAPPING_INTERVAL)
    sensor_days = timeline.rows.groupBy(
        "sensor_id", F.to_date("created_at").alias("day")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(state_changed).alias("changes"),
        F.count_if(state_changed & within_flapping_interval).alias("quick_changes"),
        F.bool_and(F.col("state") == OCCUPIED).alias("occupied"),
    )
    with_space_id = lookup_join(sensor_days, sensors, "sensor_id", ["parking_space_id"])
    return lookup_join(
        with_space_id, parking_spaces, "parking_space_id", ["parking_lot_id"], "left"
    )


def _compute_daily_demand(data: DataDir) -> DataFrame:
    """Return each lot's daily gate entries per parking space."""
    entries = lot_entries(data.read("activity_logs")).withColumn(
        "day", F.to_date("logged_at")
    )
    daily_counts = entries.groupBy("parking_lot_id", "day").count()
    with_lot_size = daily_counts.join(
        lot_sizes(data.read("parking_spaces")), "parking_lot_id"
    )
    return with_lot_size.select(
        "parking_lot_id", "day", (F.col("count") / F.col("spaces")).alias("demand")
    )


def _summarize_sensor_behaviour(sensor_days: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each sensor's totals and the maximum surprisal over its streaks of days without a state change.

    A streak is anomalous if another sensor on the same space recorded changes, if it implies an unusually
    long stay, or if gate entries were high enough that, at the sensor's usual share of them, arrivals
    were expected. The last signal is the negative log-probability of zero arrivals under a Poisson model
    with an uncertain rate, so that rarely used spaces are not flagged.
    """
    has_changes = F.col("changes") > 0
    active_space_days = (
        sensor_days.where(has_changes)
        .select("parking_space_id", "day")
        .dropna()
        .distinct()
        .withColumn("used", F.lit(True))
    )
    # There is one row per sensor and day, so the ordering has no ties.
    running_window = Window.partitionBy("sensor_id").orderBy("day")
    streaks = (
        sensor_days.join(
            prepare_for_skew_join(demand), ["parking_lot_id", "day"], "left"
        )
        .join(
            prepare_for_skew_join(active_space_days),
            ["parking_space_id", "day"],
            "left",
        )
        .withColumn(
            "spell", F.when(~has_changes, F.count_if(has_changes).over(running_window))
        )
        .groupBy("sensor_id", "spell")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("readings", "changes", "quick_changes")
            ],
            F.count("*").alias("days"),
            F.count_if(has_changes).alias("busy_days"),
            F.count_if("occupied").alias("occupied_days"),
            F.count("used").alias("contradicted_days"),
            F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id")
    busy_days = F.sum("busy_days").over(sensor_window)
    demand_outside_streak = F.sum("demand").over(sensor_window) - F.col("demand")
    # The last term corrects for multiple comparisons: among many streaks, one is likely to be long by chance.
    no_arrival_surprisal = (busy_days + 0.5) * F.log1p(
        F.col("demand") / (demand_outside_streak + 1)
    ) - F.log1p(busy_days)
    surprisal = F.greatest(
        no_arrival_surprisal,
        2 * F.col("contradicted_days"),
        F.col("occupied_days") - _LONG_STAY_DAYS,
    )
    is_unchanged = F.col("spell").isNotNull()
    return (
        streaks.withColumn("surprise", F.when(is_unchanged, surprisal))
        .groupBy("sensor_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("readings", "changes", "quick_changes")
            ],
            F.max(F.when(is_unchanged, F.col("days"))).alias("unchanged_days"),
            F.max("surprise").alias("surprise"),
        )
    )


def _score(metric_col: str, threshold: Column) -> Column:
    squared = F.pow(metric_col, 2)
    return F.coalesce(squared / (squared + F.pow(threshold, 2)), F.lit(0.0))
