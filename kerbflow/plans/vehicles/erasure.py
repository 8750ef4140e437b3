"""Erase deleted vehicles. CDC emits no deletes, so their plates and movements would otherwise be kept indefinitely."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import with_column_once, decode_id, peek_id
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.storage import StoragePath

# Vehicle id extractor for each message log. Erasure drops matching messages, but only nulls vehicle_id in table rows.
_VEHICLE_ID_EXTRACTORS = {
    "vehicle_messages": partial(peek_id, name="id"),
    **dict.fromkeys(
        [
            "activity_messages",
            "sensor_messages",
            "device_messages",
            "space_state_messages",
        ],
        partial(peek_id, name="vehicle_id"),
    ),
    "space_envelopes": partial(decode_id, name="vehicle_id", inside="payload"),
}
ERASURE_TABLES = ("activity_logs", "parking_spaces", *_VEHICLE_ID_EXTRACTORS)


def erase_deleted_vehicles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write copies of all tables and logs with deleted vehicles erased, and list the remaining rows.

    A vehicle is deleted if it appears in the CDC topic but not in ``vehicles``. The deleted ids are
    persisted first. Each copy is then committed atomically to ``erased/<name>.parquet``, after its audit
    record is written to ``receipts/<name>``. The job is therefore idempotent: an interrupted run resumes
    with the same ids, and rerunning a completed one is a no-op.
    """
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    deleted_store = work.batches("deleted_vehicles", "vehicle long")
    cdc_ids = (
        _with_vehicle_id(data.read("vehicle_messages"), "vehicle_messages")
        .select("vehicle")
        .dropna()
        .distinct()
    )
    deleted_ids = cdc_ids.join(
        data.read("vehicles"), F.col("vehicle") == F.col("id"), "left_anti"
    )
    work.runner.once(
        "erasure", "deleted", lambda token: deleted_store.append(deleted_ids, token)
    )

    output_dir = StoragePath(spark, work.path("erased"))
    audit_dir = StoragePath(spark, work.path("receipts"))
    remaining_dfs = []
    for name in ERASURE_TABLES:
        source_df = spark.read.parquet(data.path(name))
        output_path = output_dir / f"{name}.parquet"
        if not output_path.exists():
            staging_dir = output_dir.draft()
            audit_dir.write_json(
                name,
                _write_erased_copy(
                    source_df, name, deleted_store.read(), staging_dir.path
                ),
            )
            output_dir.commit(staging_dir, f"{name}.parquet")
        output_df = _with_vehicle_id(
            spark.read.schema(source_df.schema).parquet(output_path.path), name
        )
        row_id = (
            F.col("id" if name in TABLE_SCHEMAS else "seq").cast("long").alias("row_id")
        )
        remaining_dfs.append(
            output_df.select(
                F.lit(name).alias("source_table"),
                row_id,
                F.col("vehicle").alias("vehicle_id"),
            )
        )
    return reduce(DataFrame.union, remaining_dfs)


def _with_vehicle_id(df: DataFrame, name: str) -> DataFrame:
    if name in TABLE_SCHEMAS:
        return df.withColumn("vehicle", F.col("vehicle_id").cast("long"))
    return with_column_once(df, "vehicle", _VEHICLE_ID_EXTRACTORS[name]("msg_value"))


def _write_erased_copy(
    df: DataFrame, name: str, deleted_ids: DataFrame, path: str
) -> dict[str, int]:
    """Write the erased copy and return an audit record with the affected row count, observed in the same pass."""
    observation = Observation()
    is_deleted = F.col("_deleted").isNotNull()
    flagged_df = _with_vehicle_id(df, name).join(
        deleted_ids.withColumn("_deleted", F.lit(True)), "vehicle", "left"
    )
    flagged_df = flagged_df.observe(observation, F.count("_deleted").alias("rows"))
    if name in TABLE_SCHEMAS:
        output_df = flagged_df.withColumn(
            "vehicle_id", F.when(~is_deleted, F.col("vehicle_id"))
        )
    else:
        output_df = flagged_df.where(~is_deleted)
    output_df.select(df.columns).write.parquet(path)
    return {
        "changed" if name in TABLE_SCHEMAS else "removed": observation.get.get(
            "rows", 0
        )
    }
