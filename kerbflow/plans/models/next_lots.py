"""Prediction of each vehicle's next parking lot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.aggregates import top_n_per_key
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.plans.folders import DataDir
from kerbflow.plans.models.dwell import TRAINING_END
from kerbflow.records.activities import vehicle_entries
from kerbflow.session import materialize

# Weight of a lot used by all of a vehicle's peers, in units of the vehicle's own visits.
_PEER_WEIGHT = 4.0
# Small enough that the popularity fallback only breaks ties and fills empty top-N slots.
_FALLBACK_WEIGHT = 1e-6


def next_lot_prediction(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    places: int = 3,
) -> DataFrame:
    """Predict the top ``places`` lots each vehicle will enter next, using entries before ``training_end``.

    A lot's score combines the vehicle's own visit count with the share of its peers that use the lot.
    Peers are vehicles with the same most-visited lot. The most popular lots fill any remaining slots.
    """
    entries = vehicle_entries(DataDir(spark, data_dir).read("activity_logs"))
    visits = materialize(
        entries.where(F.col("logged_at") < F.lit(training_end))
        .groupBy("vehicle_id", "parking_lot_id")
        .agg(F.count("*").cast("double").alias("score"))
    )
    favourite_lot = F.max_by("parking_lot_id", F.struct("score", "parking_lot_id"))
    favourites = materialize(
        visits.groupBy("vehicle_id").agg(favourite_lot.alias("favourite"))
    )
    fallback_scores = _compute_fallback_scores(visits, favourites, places)
    total_scores = (
        visits.unionByName(
            _compute_peer_scores(visits, favourites, fallback_scores, places)
        )
        .unionByName(fallback_scores.drop("favourite"))
        .groupBy("vehicle_id", "parking_lot_id")
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )
    top_lots = top_n_per_key(
        total_scores, ["vehicle_id"], [F.desc("score"), F.asc("parking_lot_id")], places
    )
    return top_lots.select("vehicle_id", "place", "parking_lot_id")


def _compute_peer_scores(
    visits: DataFrame, favourites: DataFrame, fallback_scores: DataFrame, places: int
) -> DataFrame:
    """Score each vehicle's candidate lots by the share of its peers that use them.

    Each vehicle counts once per lot, so a single high-volume vehicle cannot dominate its peer group.
    Candidates are the vehicle's visited lots, the fallback lots and its peer group's top lots.
    No other lot can outrank these, so the pruning does not affect the top N.
    """
    visited_lots = visits.join(favourites, "vehicle_id").select(
        "vehicle_id", "favourite", "parking_lot_id"
    )
    peer_counts = visited_lots.groupBy("favourite", "parking_lot_id").count()
    group_sizes = favourites.groupBy("favourite").agg(F.count("*").alias("voters"))
    score = _PEER_WEIGHT * F.col("count") / (F.col("voters") + 1)
    scores = materialize(
        peer_counts.join(group_sizes, "favourite").select(
            "favourite", "parking_lot_id", score.alias("score")
        )
    )
    top_peer_lots = top_n_per_key(
        scores, ["favourite"], [F.desc("score"), F.asc("parking_lot_id")], places
    )
    peer_candidates = favourites.join(
        prepare_for_skew_join(top_peer_lots), "favourite"
    ).select(visited_lots.columns)
    candidates = visited_lots.union(peer_candidates).union(
        fallback_scores.select(visited_lots.columns)
    )
    return (
        candidates.distinct()
        .join(scores, ["favourite", "parking_lot_id"])
        .drop("favourite")
    )


def _compute_fallback_scores(
    visits: DataFrame, vehicles: DataFrame, places: int
) -> DataFrame:
    lot_totals = visits.groupBy("parking_lot_id").agg(F.sum("score").alias("visits"))
    top_lot_ids = [
        row.parking_lot_id
        for row in lot_totals.orderBy(F.desc("visits"), "parking_lot_id").take(places)
    ]
    ranked_lots = F.posexplode(F.lit(top_lot_ids).cast("array<long>")).alias(
        "rank", "parking_lot_id"
    )
    score = _FALLBACK_WEIGHT * (places - F.col("rank"))
    return vehicles.select("*", ranked_lots).select(
        *vehicles.columns, "parking_lot_id", score.alias("score")
    )
