"""Predict a vehicle's dwell time when it enters a parking lot."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import closed_stays
from kerbflow.records.vehicles import lookup_vehicles
from kerbflow.session import materialize, write_table
from kerbflow.storage import StoragePath

TRAINING_END = datetime(2025, 3, 17, tzinfo=UTC)

# Each effect's grouping keys and prior weight: the number of stays at which the effect is shrunk by half.
_EFFECT_SPECS = {
    "lot": (["parking_lot_id"], 2),
    "kind": (["kind", "part_of_day"], 10),
    "vehicle": (["vehicle_id"], 8),
}


@dataclass(frozen=True)
class DwellModel:
    """Additive model of ``ln(1 + seconds)``: an intercept plus lot, vehicle type by time of day, and vehicle effects.

    The model is stored as a directory with one table per effect. Keys not seen in training have zero effect.
    """

    spark: SparkSession
    path: str

    def fit(self, stays: DataFrame, vehicles: DataFrame) -> DwellModel:
        """Fit each effect in turn to the residuals of the previous ones."""
        keys = [key for effect_keys, _ in _EFFECT_SPECS.values() for key in effect_keys]
        group_stats = materialize(
            _with_features(stays, vehicles)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("stays"),
                F.avg(F.log1p("dwell_seconds")).alias("observed"),
            )
        )
        intercept = (
            group_stats.agg(
                F.try_divide(F.sum(F.col("observed") * F.col("stays")), F.sum("stays"))
            ).first()[0]
            or 0.0
        )
        group_stats = group_stats.withColumn("predicted", F.lit(intercept))
        residual_sum = F.sum((F.col("observed") - F.col("predicted")) * F.col("stays"))
        for name, (effect_keys, prior_weight) in _EFFECT_SPECS.items():
            effect_df = group_stats.groupBy(*effect_keys).agg(
                (residual_sum / (F.sum("stays") + prior_weight)).alias("effect")
            )
            group_stats = _add_effect(
                group_stats, write_table(effect_df, f"{self.path}/{name}"), effect_keys
            )
        StoragePath(self.spark, self.path).write_json("base.json", intercept)
        return self

    def predict(self, entries: DataFrame, vehicles: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with ``vehicle_id``, ``parking_lot_id`` and ``entered_at``."""
        intercept = (StoragePath(self.spark, self.path) / "base.json").read_json()
        df = _with_features(entries, vehicles).withColumn("predicted", F.lit(intercept))
        for name, (effect_keys, _) in _EFFECT_SPECS.items():
            df = _add_effect(
                df, self.spark.read.parquet(f"{self.path}/{name}"), effect_keys
            )
        return df.select(
            *entries.columns,
            F.greatest(F.expm1("predicted"), F.lit(0.0)).alias("predicted_seconds"),
        )


def dwell_time_prediction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on stays that ended before ``training_end`` and predict dwell times for those starting at or after it."""
    data = DataDir(spark, data_dir)
    stays = materialize(closed_stays(data.read("activity_logs")))
    vehicles = data.read("vehicles")
    model = DwellModel(spark, WorkDir(spark, work_dir).path("dwell_model"))
    model.fit(stays.where(F.col("left_at") < F.lit(training_end)), vehicles)
    return model.predict(
        stays.where(F.col("entered_at") >= F.lit(training_end)), vehicles
    ).select(
        "entry_id",
        "vehicle_id",
        "parking_lot_id",
        "predicted_seconds",
        F.col("dwell_seconds").alias("actual_seconds"),
    )


def _with_features(entries: DataFrame, vehicles: DataFrame) -> DataFrame:
    enriched = lookup_vehicles(entries, vehicles, ["vehicle_type"], "left")
    normalized_type = F.coalesce(F.lower(F.trim("vehicle_type")), F.lit(""))
    return enriched.withColumns(
        {"kind": normalized_type, "part_of_day": F.floor(F.hour("entered_at") / 4)}
    )


def _add_effect(df: DataFrame, effect_df: DataFrame, keys: list[str]) -> DataFrame:
    joined = df.join(effect_df, keys, "left")
    return joined.withColumn(
        "predicted", F.col("predicted") + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")
