"""Traffic volume reports by lot, time and vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import floor_div
from kerbflow.operators.aggregates import top_n_per_key
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import is_entry, is_exit, lot_entries, vehicle_entries
from kerbflow.records.vehicles import lookup_vehicles

_GRAINS = {
    "lot_day_type": ("parking_lot_id", "activity_date", "vehicle_type"),
    "lot_day": ("parking_lot_id", "activity_date"),
    "lot": ("parking_lot_id",),
    "day": ("activity_date",),
    "total": (),
}

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 KB per sketch.
_SKETCH_BITS = 14


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements by lot, day and vehicle type, with subtotals labelled by the ``grain`` column."""
    data = DataDir(spark, data_dir)
    dimensions = _GRAINS["lot_day_type"]
    per_vehicle = (
        data.read("activity_logs")
        .groupBy(
            "parking_lot_id",
            F.to_date("logged_at").alias("activity_date"),
            "vehicle_id",
        )
        .agg(
            F.count("*").alias("movements"),
            F.count_if(is_entry()).alias("entries"),
            F.count_if(is_exit()).alias("exits"),
        )
    )
    grain = F.coalesce(
        *[
            F.when(F.grouping_id() == _grouping_id(dimensions, keys), name)
            for name, keys in _GRAINS.items()
        ]
    )
    measures = ["movements", "entries", "exits"]
    return (
        lookup_vehicles(per_vehicle, data.read("vehicles"), ["vehicle_type"], "left")
        .groupingSets([list(keys) for keys in _GRAINS.values()], *dimensions)
        .agg(
            grain.alias("grain"),
            *[F.sum(name).alias(name) for name in measures],
            F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        )
        .select("grain", *dimensions, *measures, "distinct_vehicles")
    )


def _grouping_id(dimensions: tuple[str, ...], grouping_set: tuple[str, ...]) -> int:
    return int("".join("0" if name in grouping_set else "1" for name in dimensions), 2)


def top_vehicles_per_lot(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` registered vehicles per lot, ranked by distinct visit days, then by entry count."""
    data = DataDir(spark, data_dir)
    visits = (
        vehicle_entries(data.read("activity_logs"))
        .groupBy("parking_lot_id", "vehicle_id")
        .agg(
            F.count_distinct(F.to_date("logged_at")).alias("visit_days"),
            F.count("*").alias("entries"),
        )
    )
    registered_visits = lookup_vehicles(
        visits, data.read("vehicles"), ["license_plate", "owner_id"]
    )
    order_by = [F.desc("visit_days"), F.desc("entries"), F.asc("vehicle_id")]
    return top_n_per_key(registered_visits, ["parking_lot_id"], order_by, count).select(
        "parking_lot_id",
        "place",
        "vehicle_id",
        "license_plate",
        "owner_id",
        "visit_days",
        "entries",
    )


def lot_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's entry count, mean per date and share of entries for all 168 hours of the week."""
    entries = lot_entries(DataDir(spark, data_dir).read("activity_logs"))
    first_day, last_day = _get_day_range(entries)
    hour_of_week = F.col("slot")
    weekday = floor_div(hour_of_week, 24).cast("int")
    num_dates = F.size(_count_weekday_occurrences(weekday, first_day, last_day))
    entry_count = F.coalesce(F.try_element_at("by_slot", hour_of_week), F.lit(0))
    return (
        entries.groupBy(
            "parking_lot_id",
            (F.weekday("logged_at") * 24 + F.hour("logged_at")).alias("slot"),
        )
        .count()
        .groupBy("parking_lot_id")
        .agg(_count_map("slot").alias("by_slot"), F.sum("count").alias("total"))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167))))
        .select(
            "parking_lot_id",
            (weekday + 1).alias("iso_weekday"),
            (hour_of_week % 24).alias("hour_of_day"),
            entry_count.alias("entries"),
            F.try_divide(entry_count, num_dates).alias("mean_entries"),
            (entry_count / F.col("total")).alias("share"),
        )
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Flag hours in which a lot's entry count deviates from the mean for the same hour in other weeks.

    An hour of the week in which a lot has no entries always scores 0, so no rows are generated for it.
    """
    entries = lot_entries(DataDir(spark, data_dir).read("activity_logs"))
    first_day, last_day = _get_day_range(entries)
    slot_keys = ["parking_lot_id", "weekday", "hour"]
    entry_count = F.coalesce(F.try_element_at("by_day", "day"), F.lit(0))
    expected = (F.col("total") - entry_count) / (F.size("days") - 1)
    return (
        entries.withColumns(
            {
                "weekday": F.weekday("logged_at"),
                "hour": F.hour("logged_at"),
                "day": _epoch_day(),
            }
        )
        .groupBy(*slot_keys, "day")
        .count()
        .groupBy(*slot_keys)
        .agg(_count_map("day").alias("by_day"), F.sum("count").alias("total"))
        .withColumn(
            "days", _count_weekday_occurrences(F.col("weekday"), first_day, last_day)
        )
        .where(F.size("days") > 1)
        .withColumn("day", F.explode("days"))
        .select(
            "parking_lot_id",
            F.timestamp_seconds(
                (F.col("day").cast("long") * 24 + F.col("hour")) * 3600
            ).alias("hour_start"),
            entry_count.alias("entries"),
            expected.alias("expected"),
            ((entry_count - expected) / F.sqrt(expected + 1)).alias("score"),
        )
        .where(F.abs("score") >= threshold)
    )


def vehicle_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per lot, with vehicles grouped into cohorts by the week of their first entry."""
    entries = vehicle_entries(DataDir(spark, data_dir).read("activity_logs"))
    _, last_day = _get_day_range(entries)
    retained_count = F.coalesce(F.try_element_at("by_week", "weeks_later"), F.lit(0))
    cohort_size = F.try_element_at("by_week", F.lit(0))
    return (
        entries.groupBy("parking_lot_id", "vehicle_id")
        .agg(F.collect_set(_epoch_week(_epoch_day())).alias("weeks"))
        .select(
            "parking_lot_id",
            F.array_min("weeks").alias("cohort"),
            F.explode("weeks").alias("week"),
        )
        .groupBy(
            "parking_lot_id",
            "cohort",
            (F.col("week") - F.col("cohort")).alias("weeks_later"),
        )
        .count()
        .groupBy("parking_lot_id", "cohort")
        .agg(_count_map("weeks_later").alias("by_week"))
        .withColumn(
            "weeks_later",
            F.explode(
                F.sequence(F.lit(0), _epoch_week(F.lit(last_day)) - F.col("cohort"))
            ),
        )
        .select(
            "parking_lot_id",
            F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"),
            "weeks_later",
            cohort_size.alias("cohort_size"),
            retained_count.alias("returned"),
            (retained_count / cohort_size).alias("retention"),
        )
    )


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate each lot's distinct vehicles per day and trailing week."""
    events = (
        DataDir(spark, data_dir)
        .read("activity_logs")
        .dropna(subset=["vehicle_id", "parking_lot_id", "logged_at"])
    )
    sketches = events.groupBy(
        "parking_lot_id", F.to_date("logged_at").alias("day")
    ).agg(F.hll_sketch_agg("vehicle_id", _SKETCH_BITS).alias("sketch"))
    return estimate_trailing_distinct(
        WorkDir(spark, work_dir).write("daily_vehicle_sketches", sketches)
    )


def estimate_trailing_distinct(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct vehicles for each day that has a sketch, and for the ``days``-day window ending on it."""
    is_same_day = F.col("day") == F.col("activity_date")
    return (
        sketches.withColumn(
            "activity_date", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("parking_lot_id", "activity_date")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_vehicles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_vehicles"),
        )
        .dropna(subset=["day_vehicles"])
    )


def _epoch_day() -> Column:
    """Return ``logged_at`` as days since 1970-01-01 (a Thursday)."""
    return F.unix_date(F.to_date("logged_at"))


def _epoch_week(day: Column) -> Column:
    """Convert an epoch day to a week index. Weeks start on Monday, and week 0 contains day 0."""
    return floor_div(day + 3, 7).cast("int")


def _get_day_range(entries: DataFrame) -> tuple[int, int]:
    first_day, last_day = entries.agg(F.min(_epoch_day()), F.max(_epoch_day())).first()
    return first_day or 0, last_day or 0


def _count_weekday_occurrences(
    weekday: Column, first_day: int, last_day: int
) -> Column:
    """Return an array of the epoch days in the inclusive range that fall on ``weekday`` (Monday is 0)."""
    start = first_day + F.pmod(weekday - (first_day + 3), 7)
    return F.when(
        start <= last_day, F.sequence(start, F.lit(last_day), F.lit(7))
    ).otherwise(F.array())


def _count_map(key: str) -> Column:
    """Aggregate rows into a map from ``key`` to ``count``. Keys are low-cardinality time indexes, so it stays small."""
    return F.map_from_entries(F.collect_list(F.struct(key, "count")))
