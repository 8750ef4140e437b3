"""Graph analysis of parking lots: trips between lots and overlap in their visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.graphs import symmetrize_edges, detect_communities, page_rank
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import trips, vehicle_entries
from kerbflow.session import materialize, get_shuffle_partitions

# Two lots are a candidate pair if both MinHash values match in at least two bands. At Jaccard similarity 0.2,
# the false negative rate is under 1%. At 0.01, 2% of pairs match in one band, but only about 0.1% in two.
_LSH_BANDS = 224
_MINHASH_BINS = 512
# Each lot's theta sketch keeps up to 2^12 hashes: exact below that size, and within about 0.01 above it.
_SKETCH_BITS = 12


def lot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips from each lot to the next one that the same vehicle entered."""
    trip_counts = (
        trips(DataDir(spark, data_dir).read("activity_logs"))
        .groupBy(F.col("src").alias("from_lot_id"), F.col("dst").alias("to_lot_id"))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        )
    )
    # Window partitions stay small: at most one row per destination lot.
    outbound_trips = F.sum("trips").over(Window.partitionBy("from_lot_id"))
    return trip_counts.withColumn("share", F.col("trips") / outbound_trips)


def lot_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lots by PageRank on the graph of trips between them, weighted by trip count."""
    activity_logs = DataDir(spark, data_dir).read("activity_logs")
    edges = _build_flow_edges(activity_logs)
    lots = (
        vehicle_entries(activity_logs)
        .select(F.col("parking_lot_id").alias("node"))
        .distinct()
    )
    ranked = page_rank(lots, edges)
    for endpoint_col, total_col in (("dst", "trips_in"), ("src", "trips_out")):
        totals = edges.groupBy(F.col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(total_col)
        )
        ranked = ranked.join(totals, "node", "left").fillna({total_col: 0})
    return ranked.withColumnRenamed("node", "parking_lot_id")


def lot_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lots into connected districts using community detection on the trip graph."""
    edges = _build_flow_edges(DataDir(spark, data_dir).read("activity_logs"))
    undirected_edges = (
        symmetrize_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    members = detect_communities(undirected_edges)
    districts = prepare_for_skew_join(
        members.groupBy("label").agg(F.min("node").alias("district_id"))
    )
    return members.join(districts, "label").select(
        F.col("node").alias("parking_lot_id"), "district_id", "strength"
    )


def approx_lot_overlap(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.125
) -> DataFrame:
    """Find pairs of lots whose vehicle sets have an estimated Jaccard similarity of at least ``min_overlap``.

    To avoid a cross join, MinHash LSH generates candidate pairs and theta sketches of each lot's vehicles
    estimate their similarity. The default threshold is well below 0.2, the level considered actionable.
    """
    entries = vehicle_entries(DataDir(spark, data_dir).read("activity_logs"))
    visits = entries.select(F.col("parking_lot_id").alias("lot"), "vehicle_id")
    buckets = materialize(_compute_lsh_buckets(visits))
    candidates = (
        buckets.withColumnRenamed("lot", "lot_a")
        .join(buckets.withColumnRenamed("lot", "lot_b"), "bucket")
        .where(F.col("lot_a") < F.col("lot_b"))
        .groupBy("lot_a", "lot_b")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    sketches = visits.groupBy("lot").agg(
        F.theta_sketch_agg("vehicle_id", _SKETCH_BITS).alias("sketch")
    )
    for side in ("a", "b"):
        candidates = candidates.join(
            sketches.toDF(f"lot_{side}", f"sketch_{side}"), f"lot_{side}"
        )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = (
        F.theta_sketch_estimate("sketch_a")
        + F.theta_sketch_estimate("sketch_b")
        - intersection_size
    )
    scored = candidates.select(
        "lot_a",
        "lot_b",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap"),
    )
    return scored.where(F.col("overlap") >= min_overlap)


def _compute_lsh_buckets(visits: DataFrame) -> DataFrame:
    """Return ``(lot, bucket)`` for each LSH band, using one-permutation hashing (Li, Owen and Zhang, 2012).

    Each visit is hashed once, and each lot keeps the minimum hash per bin. The bands then sample from
    the non-empty bins, so their cost does not grow with the number of vehicles.
    """
    vehicle_hash = F.xxhash64("vehicle_id")
    bins = visits.groupBy("lot", F.pmod(vehicle_hash, _MINHASH_BINS).alias("bin")).agg(
        F.min(vehicle_hash).alias("least")
    )
    min_hashes = [
        F.min_by("least", F.xxhash64("bin", "band", F.lit(seed))) for seed in range(2)
    ]
    return (
        bins.repartition(get_shuffle_partitions(visits.sparkSession), "lot")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(_LSH_BANDS))))
        .groupBy("lot", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )


def _build_flow_edges(activity_logs: DataFrame) -> DataFrame:
    return materialize(
        trips(activity_logs).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
