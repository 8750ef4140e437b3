"""Week-ahead forecasts of demand per lot and occupancy per space.

Both forecasts are seasonal means with hierarchical smoothing. A mean based on few observations is
shrunk towards that of a broader group: one weekday towards all weekdays, one hour towards the whole day.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    floor_div,
    is_weekend,
    duration_micros,
    micros_between,
)
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import lot_entries
from kerbflow.records.sensors import get_valid_space_readings
from kerbflow.schemas import OCCUPIED
from kerbflow.session import materialize

FORECAST_START = datetime(2025, 3, 24, tzinfo=UTC)

_HOUR = timedelta(hours=1)
_WEEK = timedelta(weeks=1)
_WEEK_HOURS = _WEEK // _HOUR

# Demand history has full weight up to this age, then decays exponentially with a four-week half-life.
_FULL_WEIGHT_WEEKS = 26
_WEEKLY_DECAY = 0.5 ** (1 / 4)
# A lot's opening date is the day its cumulative weighted entries reach this fraction of the total.
_OPENING_SHARE = 0.005

# Decay time constant: the weight of a space's last known state falls to 1/e after this long.
_PERSISTENCE = timedelta(hours=5)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each lot's entries for the 168 hours from ``start``, alongside the actuals so far.

    Uses the full history weighted by age, including weeks with no entries since the lot opened. An
    outlier with a wrong year has too little weight to shift the opening date, so it adds no empty years.
    """
    hour = floor_div(micros_between(F.lit(start), "logged_at"), duration_micros(_HOUR))
    hourly_counts = materialize(
        lot_entries(DataDir(spark, data_dir).read("activity_logs"))
        .where(hour < _WEEK_HOURS)
        .groupBy("parking_lot_id", hour.alias("hour"))
        .count()
    )
    hour = F.col("hour")
    slot = F.col("slot")
    count = F.col("count")
    weighted_count = count * _week_weight(-floor_div(hour, _WEEK_HOURS))
    lot_window = Window.partitionBy("parking_lot_id")
    history_sum = F.sum(F.when(hour < 0, weighted_count).otherwise(0))
    actual_sum = F.sum(F.when(hour >= 0, count).otherwise(0))
    opening_dates = (
        hourly_counts.where(hour < 0)
        .withColumn(
            "is_open",
            F.sum(weighted_count).over(lot_window.orderBy(hour))
            >= _OPENING_SHARE * F.sum(weighted_count).over(lot_window),
        )
        .where("is_open")
        .groupBy("parking_lot_id")
        .agg(F.min(hour - F.pmod(hour, 24)).alias("opening"))
    )
    counts_by_lot = (
        hourly_counts.groupBy("parking_lot_id", F.pmod(hour, _WEEK_HOURS).alias("slot"))
        .agg(
            F.struct(history_sum.alias("seen"), actual_sum.alias("actual")).alias(
                "counts"
            )
        )
        .groupBy("parking_lot_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias(
                "by_slot"
            )
        )
    )
    slot_counts = F.try_element_at("by_slot", slot)
    slot_stats = (
        counts_by_lot.join(opening_dates, "parking_lot_id")
        .withColumn(
            "slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_WEEK_HOURS - 1)))
        )
        .select(
            "parking_lot_id",
            _offset_timestamp(start, slot, _HOUR).alias("hour_start"),
            F.coalesce(slot_counts["seen"], F.lit(0)).alias("seen"),
            _cumulative_week_weight(
                floor_div(slot - F.col("opening"), _WEEK_HOURS)
            ).alias("times"),
            F.coalesce(slot_counts["actual"], F.lit(0)).alias("actual"),
        )
    )
    time_of_day_keys = ["parking_lot_id", F.hour("hour_start")]
    time_of_day_mean = _pooled_mean(
        _pooled_mean(F.lit(0.0), 1, lot_window),
        1,
        Window.partitionBy(*time_of_day_keys),
    )
    day_type_mean = _pooled_mean(
        time_of_day_mean,
        2,
        Window.partitionBy(*time_of_day_keys, is_weekend("hour_start")),
    )
    forecast = _smoothed_mean(F.col("seen"), F.col("times"), day_type_mean, 16)
    return slot_stats.select(
        "parking_lot_id", "hour_start", forecast.alias("forecast"), "actual"
    )


def space_occupancy_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    step: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Forecast the probability that each space is occupied at every ``step`` of the week from ``start``.

    Uses the full history. Each reading is forward-filled until the next one, with no limit on the gap.
    """
    data = DataDir(spark, data_dir)
    steps_per_week = _WEEK // step
    reading = F.struct(
        "created_at", "seq", (F.col("state") == OCCUPIED).alias("occupied")
    )
    # Round each reading up to the next grid point and keep only the latest reading per point.
    grid_index = -floor_div(
        micros_between("created_at", F.lit(start)), duration_micros(step)
    )
    resampled = (
        get_valid_space_readings(data.read("sensor_messages"), data.read("sensors"))
        .where(grid_index < steps_per_week)
        .groupBy("parking_space_id", grid_index.alias("since"))
        .agg(
            F.max(reading)["occupied"].alias("occupied"),
            F.max(F.when(F.col("created_at") < F.lit(start), reading)).alias("known"),
        )
    )
    # After resampling, each space has at most one row per step of the history and the forecast week.
    space_window = Window.partitionBy("parking_space_id")
    until = F.lead("since", 1, steps_per_week).over(space_window.orderBy("since"))
    is_history = F.col("number") < 0
    occupied = F.col("occupied")
    since = F.col("since")
    # Explode only the first week of each reading's interval, weighting each step by the number of weeks it recurs.
    history_end = F.least("until", F.lit(0))
    history_steps = _range_array(since, F.least(history_end, since + steps_per_week))
    num_weeks = F.when(
        is_history, -floor_div(F.col("number") - history_end, steps_per_week)
    ).otherwise(0)
    forecast_steps = _range_array(F.greatest(since, F.lit(0)), F.col("until"))
    slot_stats = (
        resampled.withColumns(
            {
                "until": until,
                "last_known": F.max("known").over(space_window)["occupied"],
            }
        )
        .dropna(subset=["last_known"])
        .withColumn("number", F.explode(F.concat(history_steps, forecast_steps)))
        .groupBy(
            "parking_space_id",
            "last_known",
            F.pmod("number", steps_per_week).alias("slot"),
        )
        .agg(
            F.sum(num_weeks * occupied.cast("int")).alias("seen"),
            F.sum(num_weeks).alias("times"),
            F.bool_or(~is_history & occupied).alias("occupied"),
        )
        .withColumn("forecast_at", _offset_timestamp(start, F.col("slot"), step))
    )
    time_of_day_keys = [
        "parking_space_id",
        F.hour("forecast_at"),
        F.minute("forecast_at"),
    ]
    overall_mean = _pooled_mean(F.lit(0.5), 2, space_window)
    time_of_day_mean = _pooled_mean(
        overall_mean, 4, Window.partitionBy(*time_of_day_keys)
    )
    day_type_mean = _pooled_mean(
        time_of_day_mean,
        16,
        Window.partitionBy(*time_of_day_keys, is_weekend("forecast_at")),
    )
    persistence_weight = F.exp(-F.col("slot") * (step / _PERSISTENCE))
    probability = (
        persistence_weight * F.col("last_known").cast("double")
        + (1 - persistence_weight) * day_type_mean
    )
    return slot_stats.select(
        "parking_space_id", "forecast_at", probability.alias("probability"), "occupied"
    )


def _week_weight(weeks_ago: Column) -> Column:
    return F.pow(_WEEKLY_DECAY, F.greatest(weeks_ago - _FULL_WEIGHT_WEEKS, F.lit(0)))


def _cumulative_week_weight(weeks: Column) -> Column:
    """Return the sum of :func:`_week_weight` from 1 to ``weeks``."""
    return F.least(weeks, F.lit(_FULL_WEIGHT_WEEKS)) + (
        1 - _week_weight(weeks)
    ) * _WEEKLY_DECAY / (1 - _WEEKLY_DECAY)


def _range_array(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def _offset_timestamp(start: datetime, num_steps: Column, step: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(F.lit(start)) + num_steps * duration_micros(step)
    )


def _smoothed_mean(
    total: Column, num_observations: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the mean shrunk towards ``prior`` by adding ``prior_weight`` pseudo-observations."""
    return (total + prior_weight * prior) / (num_observations + prior_weight)


def _pooled_mean(prior: Column, prior_weight: float, window: WindowSpec) -> Column:
    return _smoothed_mean(
        F.sum("seen").over(window), F.sum("times").over(window), prior, prior_weight
    )
