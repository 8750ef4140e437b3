"""Vehicle type classification from parking behaviour."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import is_entry, pair_stays
from kerbflow.records.vehicles import lookup_vehicles
from kerbflow.schemas import VEHICLE_TYPES
from kerbflow.session import materialize

# Vehicles whose id is a multiple of this form the holdout set: their labels are used only for evaluation.
HOLD_OUT_EVERY = 5

# Features are integer indices: 0 to 23 encode the entry hour, and the rest encode bins of log dwell time.
_HOURS = 24
_DURATION_BIN_WIDTH = 0.25
_DURATION_BINS = 20
_NUM_FEATURES = _HOURS + 2 * _DURATION_BINS + 1


def vehicle_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each logged vehicle outside the training set, using naive Bayes.

    Each stay yields two features, entry hour and dwell time, both relative to the lot's mean.
    The more observations a vehicle has, the more they outweigh the class priors.
    """
    data = DataDir(spark, data_dir)
    activity_logs = data.read("activity_logs")
    labelled = data.read("vehicles").where(F.col("vehicle_type").isin(*VEHICLE_TYPES))
    training_set = labelled.where(F.col("id") % HOLD_OUT_EVERY != 0)
    feature_counts = materialize(_count_features(pair_stays(activity_logs)))

    by_vehicle = activity_logs.dropna(subset=["vehicle_id"]).groupBy("vehicle_id")
    return (
        lookup_vehicles(
            by_vehicle.agg(F.count_if(is_entry()).alias("entries")),
            labelled,
            ["vehicle_type"],
            "left",
        )
        .where(
            F.col("vehicle_type").isNull() | (F.col("vehicle_id") % HOLD_OUT_EVERY == 0)
        )
        .join(
            _compute_log_likelihoods(feature_counts, training_set), "vehicle_id", "left"
        )
        .select(
            "vehicle_id",
            "entries",
            F.col("vehicle_type").alias("known_type"),
            _predict_type(training_set).alias("predicted_type"),
        )
    )


def _count_features(stays: DataFrame) -> DataFrame:
    """Count the occurrences of each feature per vehicle."""
    # Use a circular mean for time of day, so that 23:00 and 01:00 average to midnight.
    angle = (F.hour("entered_at") + F.minute("entered_at") / 60) * (math.tau / _HOURS)
    observations = materialize(
        stays.select(
            "vehicle_id",
            "parking_lot_id",
            angle.alias("angle"),
            F.log1p("dwell_seconds").alias("length"),
        )
    )
    lot_means = observations.groupBy("parking_lot_id").agg(
        F.atan2(F.avg(F.sin("angle")), F.avg(F.cos("angle"))).alias("usual_angle"),
        F.avg("length").alias("usual_length"),
    )
    hour_feature = F.pmod(
        F.floor((F.col("angle") - F.col("usual_angle")) * (_HOURS / math.tau)), _HOURS
    )
    duration_bin = F.round(
        (F.col("length") - F.col("usual_length")) / _DURATION_BIN_WIDTH
    )
    clipped_bin = F.least(
        F.greatest(duration_bin, F.lit(-_DURATION_BINS)), F.lit(_DURATION_BINS)
    )
    duration_feature = F.when(
        duration_bin.isNotNull(), _HOURS + _DURATION_BINS + clipped_bin
    )
    return (
        observations.join(prepare_for_skew_join(lot_means), "parking_lot_id")
        .select(
            "vehicle_id",
            F.explode(
                F.array(hour_feature.cast("int"), duration_feature.cast("int"))
            ).alias("clue"),
        )
        .dropna()
        .groupBy("vehicle_id", "clue")
        .count()
    )


def _compute_log_likelihoods(
    feature_counts: DataFrame, training_set: DataFrame
) -> DataFrame:
    """Return the Laplace-smoothed log-likelihood of each vehicle's features, with one column per vehicle type."""
    class_counts = (
        lookup_vehicles(feature_counts, training_set, ["vehicle_type"])
        .groupBy("vehicle_type", "clue")
        .sum("count")
    )
    # Safe to collect: one row per type and feature, a few hundred in total.
    count_lookup = {
        (label, feature): count for label, feature, count in class_counts.collect()
    }

    def log_likelihood(label: str) -> Column:
        smoothed_counts = [
            count_lookup.get((label, feature), 0) + 1
            for feature in range(_NUM_FEATURES)
        ]
        log_probs = F.lit(
            [math.log(count / sum(smoothed_counts)) for count in smoothed_counts]
        )
        return F.sum(log_probs[F.col("clue")] * F.col("count"))

    return feature_counts.groupBy("vehicle_id").agg(
        *[log_likelihood(label).alias(label) for label in VEHICLE_TYPES]
    )


def _predict_type(training_set: DataFrame) -> Column:
    class_sizes = dict(training_set.groupBy("vehicle_type").count().collect()) or {
        VEHICLE_TYPES[0]: 1
    }
    scores = [
        F.struct(
            (F.coalesce(label, F.lit(0.0)) + math.log(size)).alias("score"),
            F.lit(label).alias("kind"),
        )
        for label, size in class_sizes.items()
    ]
    return F.array_max(F.array(*scores))["kind"]
