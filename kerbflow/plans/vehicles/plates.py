"""Detect shared, cloned and misread license plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.plates import normal_plate
from kerbflow.operators.graphs import connected_components
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.operators.timeline import Timeline, running_sum
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import closed_stays
from kerbflow.records.vehicles import decode_vehicles
from kerbflow.session import materialize


def near_duplicate_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registered plates with a Levenshtein distance of 1.

    Each plate is expanded into patterns with one wildcard, either substituted for a character or
    inserted. Two different plates are one edit apart if and only if a substitution pattern of one equals
    any pattern of the other, so using the pattern as the join key yields only true matches.
    """
    plate_counts = (
        _normalize_plates(DataDir(spark, data_dir).read("vehicles"))
        .dropna()
        .groupBy("plate")
        .count()
    )
    plates = materialize(plate_counts.withColumn("plate_key", F.xxhash64("plate")))

    plate, pos = F.col("plate"), F.col("at")
    positions = plates.select(
        "plate",
        "plate_key",
        F.explode(F.sequence(F.lit(0), F.length(plate))).alias("at"),
    )

    def build_patterns(mask_len: int) -> DataFrame:
        """Build wildcard patterns, hashed to avoid shuffling a long plate once per character."""
        pattern = F.xxhash64(
            pos, F.left(plate, pos), F.substr(plate, pos + mask_len + 1)
        )
        return positions.where(pos + mask_len <= F.length(plate)).select(
            "plate_key", pattern.alias("pattern")
        )

    all_patterns = (
        build_patterns(1)
        .union(build_patterns(0))
        .withColumnRenamed("plate_key", "other_key")
    )
    pairs = (
        build_patterns(1)
        .join(all_patterns, "pattern")
        .select(
            F.least("plate_key", "other_key").alias("one"),
            F.greatest("plate_key", "other_key").alias("two"),
        )
        .distinct()
    )
    for side in ("one", "two"):
        plate_lookup = plates.select(
            F.col("plate_key").alias(side),
            F.struct("plate", "count").alias(f"{side}_plate"),
        )
        pairs = pairs.join(plate_lookup, side)
    first = F.least("one_plate", "two_plate")
    second = F.greatest("one_plate", "two_plate")
    # The distance check filters out self-matches and hash collisions.
    return (
        pairs.where(F.levenshtein(first["plate"], second["plate"], 1) == 1)
        .select(
            first["plate"].alias("plate_a"),
            second["plate"].alias("plate_b"),
            first["count"].alias("vehicles_a"),
            second["count"].alias("vehicles_b"),
        )
        .distinct()
    )


def cloned_plate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stays that began while another vehicle with the same plate was parked.

    A vehicle's stays never overlap, so the running count of stays in progress for a plate equals the
    number of parked vehicles with that plate. This avoids comparing stays pairwise.
    """
    data = DataDir(spark, data_dir)
    plates = _normalize_plates(data.read("vehicles"))
    shared_plates = materialize(
        plates.join(_find_duplicate_plates(plates), "plate", "left_semi")
    )
    events = materialize(
        data.read("activity_logs").join(shared_plates, "vehicle_id", "left_semi")
    )
    stays = materialize(closed_stays(events).join(shared_plates, "vehicle_id"))

    has_duration = F.col("left_at") > F.col("entered_at")
    endpoints = F.array(
        F.struct(
            F.col("entered_at").alias("instant"),
            has_duration.cast("long").alias("change"),
        ),
        F.struct(
            F.col("left_at").alias("instant"),
            (-has_duration.cast("long")).alias("change"),
        ),
    )
    deltas = (
        stays.select("plate", F.inline(endpoints))
        .groupBy("plate", "instant")
        .agg(F.sum("change").alias("change"))
    )
    parked_counts = (
        Timeline.of(deltas, ["plate"], ["instant"])
        .add(inside=running_sum("change"))
        .rows
    )
    # A zero-duration stay is not counted as parked, but its vehicle may start another stay at the same timestamp.
    self_counts = stays.where(has_duration).select(
        "vehicle_id", "entered_at", F.lit(1).alias("itself")
    )
    other_count = F.col("inside") - F.coalesce("itself", F.lit(0))
    return (
        stays.join(
            parked_counts.withColumnRenamed("instant", "entered_at"),
            ["plate", "entered_at"],
        )
        .join(self_counts, ["vehicle_id", "entered_at"], "left")
        .select(
            "entry_id",
            "vehicle_id",
            "plate",
            "parking_lot_id",
            "entered_at",
            other_count.alias("other_vehicles"),
        )
        .where(F.col("other_vehicles") > 0)
    )


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicle ids into connected components, linking vehicles that have ever had the same plate."""
    data = DataDir(spark, data_dir)
    cdc_records = decode_vehicles(data.read("vehicle_messages")).dropna(subset=["id"])
    all_plates = materialize(
        _normalize_plates(data.read("vehicles"))
        .union(_normalize_plates(cdc_records))
        .distinct()
    )
    # Link each vehicle to the lowest vehicle id for its plate, which takes one edge per vehicle instead of per pair.
    edges = all_plates.join(_find_duplicate_plates(all_plates), "plate").select(
        F.col("vehicle_id").alias("src"), F.col("first_vehicle").alias("dst")
    )
    labels = connected_components(edges)
    groups = prepare_for_skew_join(
        labels.groupBy("label").agg(
            F.min("node").alias("least"), F.count("*").alias("size")
        )
    )
    members = labels.join(groups, "label").withColumnRenamed("node", "vehicle_id")
    return (
        all_plates.select("vehicle_id")
        .distinct()
        .join(members, "vehicle_id", "left")
        .select(
            "vehicle_id",
            F.coalesce("least", "vehicle_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _normalize_plates(vehicles: DataFrame) -> DataFrame:
    return vehicles.select(
        F.col("id").alias("vehicle_id"), normal_plate("license_plate").alias("plate")
    )


def _find_duplicate_plates(plates: DataFrame) -> DataFrame:
    """Return the plates shared by multiple vehicles, each with its lowest vehicle id."""
    counts = (
        plates.dropna()
        .groupBy("plate")
        .agg(F.min("vehicle_id").alias("first_vehicle"), F.count("*").alias("n"))
    )
    return prepare_for_skew_join(counts.where(F.col("n") > 1).drop("n"))
