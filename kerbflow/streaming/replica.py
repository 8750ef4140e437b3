"""Maintain a replica of the vehicles table from its change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.records.vehicles import vehicle_versions
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sources.topics import Source
from kerbflow.streaming.runner import StreamRunner

REPLICA_SCHEMA = (
    "id long, license_plate string, vehicle_type string, is_tracked boolean, owner_id long,"
    " changed_at timestamp, seq long"
)


def open_vehicle_replica(spark: SparkSession, path: str) -> KeyedTable:
    """Open the replica table, which keeps each vehicle's latest version regardless of arrival order."""
    return KeyedTable(spark, path, REPLICA_SCHEMA, ["id"], order=["changed_at", "seq"])


def start_replica(
    runner: StreamRunner, changes: Source, replica: KeyedTable
) -> StreamingQuery:
    """Upsert vehicle changes into the replica. The CDC stream carries no deletes, so none are applied."""
    return runner.consume("replica", changes, vehicle_versions, replica.upsert)
