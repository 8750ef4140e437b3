"""Spark session configuration and scratch tables on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbflow.storage import StoragePath

# Required for correct results, so these are always set.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# These only affect speed and memory, so cluster configuration takes precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The commit log retains its last 100 batches regardless, and readers list it on every trigger.
    "spark.sql.streaming.fileSink.log.cleanupDelay": "0",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Capturing the Python call site costs several JVM calls per column expression, in every batch.
STARTUP_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Applied unless the cluster configures a state store: keep state off-heap, checkpoint only the
# changelog, and use one store per join partition instead of four.
ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Scratch tables written so far by the current stage.
_stage_tables: ContextVar[list[StoragePath]] = ContextVar("stage_tables")


def new_session(
    name: str = "kerbflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's settings to an existing session. Idempotent."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(PREFERRED_SETTINGS)
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        defaults.update(ROCKSDB_SETTINGS)
    if _is_local(spark):
        defaults.update(LOCAL_SETTINGS)
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/kerbflow/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a scan of it. Fails if the path exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table that is deleted when the application exits.

    Unlike caching, this truncates the lineage, survives executor loss, allows downstream column
    pruning, and gives the planner accurate size statistics.
    """
    table = StoragePath(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "scratch")
    )
    materialized_df = write_table(rows, table.path)
    table.remove_at_exit()
    _stage_tables.get([]).append(table)
    return materialized_df


def run_in_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing the output of each.

    Upstream scratch tables are deleted once an output is written, so at most two outputs are stored at a time.
    """
    previous_tables: list[StoragePath] = []
    for stage in stages:
        current_tables: list[StoragePath] = []
        reset_token = _stage_tables.set(current_tables)
        try:
            rows = materialize(stage(rows))
        finally:
            _stage_tables.reset(reset_token)
        for table in previous_tables + current_tables[:-1]:
            table.remove()
        previous_tables = current_tables[-1:]
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
