"""Customer segmentation by arrival time, e.g. into commuters, shoppers and residents."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import vehicle_entries
from kerbflow.session import materialize

# Number of time-of-day buckets, and also the number of clusters.
SEGMENTS = 6

# K-means has converged once another iteration would reassign at most this fraction of the vehicles.
_CONVERGENCE_TOLERANCE = 0.01

Centroids = Sequence[Sequence[float]]


def vehicle_usage_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster vehicles by arrival time of day and write the segment centroids to the work directory."""
    profiles = materialize(
        build_arrival_profiles(DataDir(spark, data_dir).read("activity_logs"))
    )
    centroids = spark.range(0, 1, 1, 1).select(
        F.posexplode(_literal(fit_centroids(profiles))).alias("segment", "centre")
    )
    return assign_segments(
        profiles, WorkDir(spark, work_dir).write("segment_centres", centroids)
    )


def build_arrival_profiles(activity_logs: DataFrame) -> DataFrame:
    """Return each vehicle's ``entries`` count and ``profile``, the fraction of entries per time-of-day bucket."""
    hour_bucket = F.floor(F.hour("logged_at") / (24 // SEGMENTS))
    profile = F.array(
        *[
            F.count_if(hour_bucket == bucket) / F.count("*")
            for bucket in range(SEGMENTS)
        ]
    )
    by_vehicle = vehicle_entries(activity_logs).groupBy("vehicle_id")
    return by_vehicle.agg(F.count("*").alias("entries"), profile.alias("profile"))


def assign_segments(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each profile to the segment of the nearest stored centroid. Also works for unseen vehicles."""
    sorted_centroids = [centroid for _, centroid in sorted(centroids.collect())]
    return profiles.select(
        "vehicle_id", "entries", _nearest_centroid(sorted_centroids).alias("segment")
    )


def fit_centroids(profiles: DataFrame) -> Centroids:
    """Fit centroids with Lloyd's k-means, using one aggregation over the distinct profiles per iteration.

    Centroids are initialized to one-hot vectors, so the first assignment groups vehicles by their
    peak bucket. Later iterations never increase the cost, and the result is deterministic.
    """
    distinct_profiles = materialize(profiles.groupBy("profile").count())
    weight = F.col("count")
    mean = F.array(
        *[
            F.sum(F.col("profile")[bucket] * weight) / F.sum(weight)
            for bucket in range(SEGMENTS)
        ]
    )
    prev_centroids, centroids = None, [
        [float(bucket == segment) for bucket in range(SEGMENTS)]
        for segment in range(SEGMENTS)
    ]
    while True:
        is_unchanged = (
            F.lit(False)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids) == F.col("segment")
        )
        reassigned_count = F.sum(F.when(is_unchanged, 0).otherwise(weight))
        segment_stats = (
            distinct_profiles.withColumn("segment", _nearest_centroid(centroids))
            .groupBy("segment")
            .agg(
                F.sum(weight).alias("size"),
                reassigned_count.alias("moved"),
                mean.alias("mean"),
            )
            .collect()
        )
        if sum(row.moved for row in segment_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in segment_stats
        ):
            return prev_centroids or centroids
        means = {row.segment: row.mean for row in segment_stats}
        prev_centroids, centroids = centroids, [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index.

    The profile's squared norm is the same for every centroid, so it is omitted from the distance.
    """

    def compute_distance(centroid: Column, segment: Column) -> Column:
        terms = F.zip_with(centroid, "profile", lambda c, x: c * (c - 2 * x))
        return F.struct(
            F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x),
            segment.alias("segment"),
        )

    return F.array_min(F.transform(_literal(centroids), compute_distance))["segment"]


def _literal(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
