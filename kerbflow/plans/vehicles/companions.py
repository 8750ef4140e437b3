"""Detect companions: vehicles whose entries repeatedly co-occur with those of a tracked vehicle."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import time_bucket, expiry_time
from kerbflow.operators.joins import as_of_join
from kerbflow.operators.skew import get_min_rows_per_split, prepare_for_skew_join
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import vehicle_entries
from kerbflow.records.vehicles import lookup_vehicles, filter_tracked
from kerbflow.session import materialize

_PAIR_KEYS = ["tracked_vehicle_id", "companion_id"]
_CELL_KEYS = ["parking_lot_id", "stretch"]
_TRACKED_DAY_KEYS = ["tracked_vehicle_id", "day"]

# Vehicles in at most this many dense (lot, time bucket) cells are matched by joining on pairs of those cells.
_FEW_CROWDS = 32


def tracked_vehicle_companions(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Find vehicles that enter the same lot at most ``within`` apart from a tracked vehicle on two or more days."""
    data = DataDir(spark, data_dir)
    entries = vehicle_entries(data.read("activity_logs"))
    tracked = filter_tracked(data.read("vehicles"))
    co_occurrences = _find_co_occurrences(
        materialize(_build_entry_spans(entries, within)), tracked, within
    )
    recurring_pairs = (
        co_occurrences.groupBy(*_PAIR_KEYS)
        .agg(
            F.count_distinct("day").alias("meeting_days"),
            F.count_distinct("parking_lot_id").alias("distinct_lots"),
        )
        .where(F.col("meeting_days") > 1)
    )
    # `latest` is only an upper bound. The exact time is the tracked vehicle's last entry at or before it.
    matched = as_of_join(
        materialize(co_occurrences.join(recurring_pairs, _PAIR_KEYS)),
        lookup_vehicles(entries, tracked, []).withColumnRenamed(
            "vehicle_id", "tracked_vehicle_id"
        ),
        ["tracked_vehicle_id", "parking_lot_id"],
        ("latest", "logged_at"),
        ("companion_id", "id"),
        "entry",
    )
    return matched.groupBy(*_PAIR_KEYS, "meeting_days", "distinct_lots").agg(
        F.max("entry.logged_at").alias("last_met")
    )


def _build_entry_spans(entries: DataFrame, within: timedelta) -> DataFrame:
    """Return each vehicle's first and last entry time per lot, day and time bucket of width ``within``.

    Spans can only co-occur in the same or adjacent buckets, and they do if and only if their
    endpoints are close enough, so duplicate reads add no join work.
    """
    bucket = time_bucket("logged_at", within).alias("stretch")
    day = F.to_date("logged_at").alias("day")
    grouped = entries.groupBy("parking_lot_id", bucket, day, "vehicle_id")
    return grouped.agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )


def _find_co_occurrences(
    spans: DataFrame, tracked: DataFrame, within: timedelta
) -> DataFrame:
    """Return one row per co-occurring pair, lot and day, covering at least all pairs seen on two or more days.

    A dense (lot, time bucket) cell, such as a burst of rows with one timestamp, would cause a quadratic
    join. To avoid that, candidate pairs are generated first and then looked up in the dense cells.
    Vehicles that appear in few dense cells are candidates if they share two of them or co-occur
    elsewhere. Vehicles that appear in many are joined directly, except on the tracked vehicle's densest
    day, since a qualifying pair also co-occurs on another day. Vehicles whose match windows cover only
    one day cannot be companions and are dropped before cell sizes are counted.
    """
    first_day = F.to_date(expiry_time(F.min("first"), -within))
    last_day = F.to_date(expiry_time(F.max("last"), within))
    multi_day_vehicles = (
        spans.groupBy("vehicle_id")
        .agg((first_day < last_day).alias("returns"))
        .where("returns")
    )
    spans = materialize(
        spans.join(prepare_for_skew_join(multi_day_vehicles), "vehicle_id", "left_semi")
    )
    companion_spans = spans.select(
        *_CELL_KEYS,
        F.col("vehicle_id").alias("companion_id"),
        expiry_time("first", -within).alias("reach_from"),
        expiry_time("last", within).alias("reach_to"),
    )
    cell_sizes = spans.groupBy(*_CELL_KEYS).agg(F.count("*").alias("crowd"))
    tracked_spans = materialize(
        lookup_vehicles(spans, tracked, [])
        .withColumnRenamed("vehicle_id", "tracked_vehicle_id")
        .withColumn(
            "stretch", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1))
        )
        .join(prepare_for_skew_join(cell_sizes), _CELL_KEYS)
    )
    # Up to this size, all pairs of a cell fit in a single split, so a direct join is cheap.
    is_dense = F.col("crowd") > math.isqrt(get_min_rows_per_split(spans.sparkSession))
    dense_tracked = tracked_spans.where(is_dense)
    matches = _met(tracked_spans.where(~is_dense).join(companion_spans, _CELL_KEYS))
    if dense_tracked.isEmpty():
        return materialize(matches)

    dense_companions = materialize(
        companion_spans.join(
            prepare_for_skew_join(dense_tracked.select(_CELL_KEYS).distinct()),
            _CELL_KEYS,
        )
    )
    rare_tracked, frequent_tracked = _split_by_frequency(
        dense_tracked, "tracked_vehicle_id"
    )
    rare_companions, frequent_companions = _split_by_frequency(
        dense_companions, "companion_id"
    )
    densest_days = prepare_for_skew_join(_find_densest_days(dense_tracked))
    for tracked_df, companion_df in (
        (frequent_tracked, dense_companions),
        (rare_tracked, frequent_companions),
    ):
        matches = matches.union(
            _met(
                tracked_df.join(densest_days, _TRACKED_DAY_KEYS, "left_anti").join(
                    companion_df, _CELL_KEYS
                )
            )
        )
    matches = materialize(matches)

    cross_day_cells = _pair_dense_cells(
        rare_tracked, "tracked_vehicle_id", "day"
    ).where(F.col("day") != F.col("second_day"))
    shared_cells = cross_day_cells.join(
        _pair_dense_cells(rare_companions, "companion_id"), ["cell", "second_cell"]
    )
    candidate_pairs = prepare_for_skew_join(
        matches.select(*_PAIR_KEYS).union(shared_cells.select(*_PAIR_KEYS)).distinct()
    )
    lookups = rare_tracked.unionByName(
        frequent_tracked.join(densest_days, _TRACKED_DAY_KEYS, "left_semi")
    ).join(candidate_pairs, "tracked_vehicle_id")
    return matches.union(
        materialize(_met(lookups.join(dense_companions, [*_CELL_KEYS, "companion_id"])))
    )


def _split_by_frequency(df: DataFrame, vehicle: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(rare, frequent)`` by the number of dense cells their vehicle appears in."""
    frequent_vehicles = materialize(
        df.groupBy(vehicle).count().where(F.col("count") > _FEW_CROWDS)
    )
    return df.join(frequent_vehicles, vehicle, "left_anti"), df.join(
        frequent_vehicles, vehicle, "left_semi"
    )


def _pair_dense_cells(df: DataFrame, vehicle: str, *columns: str) -> DataFrame:
    """Self-join each vehicle's dense cells into sorted pairs.

    A cell is also paired with itself, because one cell around midnight can cover two days.
    """
    left = df.select(vehicle, F.struct(*_CELL_KEYS).alias("cell"), *columns)
    right = left.withColumnsRenamed(
        {name: f"second_{name}" for name in ("cell", *columns)}
    )
    return left.join(right, vehicle).where(F.col("cell") <= F.col("second_cell"))


def _find_densest_days(tracked_spans: DataFrame) -> DataFrame:
    """Return each tracked vehicle's densest day, if candidate lookups on that day cost less than a direct join."""
    daily_counts = tracked_spans.groupBy(*_TRACKED_DAY_KEYS).agg(
        F.sum("crowd").alias("pairs"), F.count("*").alias("cells")
    )
    densest_days = daily_counts.groupBy("tracked_vehicle_id").agg(
        F.max(F.struct("pairs", "cells", "day")).alias("worst"),
        F.sum("pairs").alias("all_pairs"),
    )
    lookup_cost = (F.col("all_pairs") - F.col("worst.pairs")).cast("double") * F.col(
        "worst.cells"
    )
    return densest_days.where(lookup_cost < F.col("worst.pairs")).select(
        "tracked_vehicle_id", "worst.day"
    )


def _met(candidates: DataFrame) -> DataFrame:
    return (
        candidates.where(F.col("tracked_vehicle_id") != F.col("companion_id"))
        .where(
            (F.col("reach_from") <= F.col("last"))
            & (F.col("first") <= F.col("reach_to"))
        )
        .groupBy(*_PAIR_KEYS, "parking_lot_id", "day")
        .agg(F.max(F.least("last", "reach_to")).alias("latest"))
    )
