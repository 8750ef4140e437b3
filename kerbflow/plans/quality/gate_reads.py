"""Gate read quality metrics for identifying gates that need maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir
from kerbflow.records.activities import (
    with_adjacent_movements,
    is_entry,
    is_exit,
    is_opposite_movement,
    is_duplicate_read,
)
from kerbflow.schemas import UNREAD_VEHICLE_ID

_FINDINGS = (
    "unusable",
    "unread_plate",
    "double_read",
    "exit_without_entry",
    "entry_without_exit",
)


def gate_read_quality(
    spark: SparkSession, data_dir: str, unread_vehicle: int = UNREAD_VEHICLE_ID
) -> DataFrame:
    """Count invalid rows, unread plates, duplicate reads and unmatched entries or exits per lot and day.

    Each row has at most one finding. An entry is unmatched only if the vehicle was seen again, and
    an exit only if it was seen before. Rows without a lot or timestamp are grouped under null keys.
    """
    activity_logs = DataDir(spark, data_dir).read("activity_logs")
    group_cols = ["parking_lot_id", F.to_date("logged_at").alias("activity_date")]
    is_complete = (
        F.col("vehicle_id").isNotNull()
        & F.col("parking_lot_id").isNotNull()
        & F.col("logged_at").isNotNull()
    )
    is_valid = is_complete & (is_entry() | is_exit()).eqNullSafe(True)
    unpairable_reads = activity_logs.where(
        ~is_valid | (F.col("vehicle_id") == unread_vehicle)
    ).select(
        *group_cols,
        F.when(is_valid, "unread_plate").otherwise("unusable").alias("finding"),
    )
    classified_reads = (
        with_adjacent_movements(activity_logs, unread_vehicle)
        .select(*group_cols, _classify_gate_read().alias("finding"))
        .union(unpairable_reads)
    )
    return classified_reads.groupBy("parking_lot_id", "activity_date").agg(
        F.count("*").alias("gate_rows"),
        *[F.count_if(F.col("finding") == name).alias(name) for name in _FINDINGS],
        F.avg(F.col("finding").isNull().cast("double")).alias("sound_share"),
    )


def _classify_gate_read() -> Column:
    """Classify an entry against the next movement, and an exit against the previous one.

    In a double read, the earlier entry or the later exit is flagged as the duplicate.
    """
    is_entering = F.col("entering")
    adjacent_movement = F.when(is_entering, F.col("then")).otherwise(F.col("before"))
    return (
        F.when(
            adjacent_movement.isNull() | is_opposite_movement(adjacent_movement), None
        )
        .when(is_duplicate_read(adjacent_movement), "double_read")
        .when(is_entering, "entry_without_exit")
        .otherwise("exit_without_entry")
    )
