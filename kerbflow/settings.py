"""Streaming application settings, loaded from a TOML file and environment variables."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from kerbflow.records.sensors import SPACE_FIELDS
from kerbflow.schemas import DEVICE_TOPIC, TABLE_SCHEMAS
from kerbflow.sinks.hashes import HashStore, RedisHashes, open_folder_hash_store
from kerbflow.sinks.jdbc import JdbcUpdateTarget
from kerbflow.sinks.keyed import UpdateTarget
from kerbflow.sinks.logged import CommitLogFolder, FailOnRejectSink
from kerbflow.sources.capture import Cursor, read_stored_cursor
from kerbflow.sources.kafka import KafkaTopic
from kerbflow.sources.tables import Database, JdbcTable, ParquetTable, PolledTable
from kerbflow.sources.topics import ArchivedLog, FolderTopic, Source, Topic
from kerbflow.streaming.spaces import REJECT_SCHEMA, open_space_table

DEFAULT_JOBS = ("alerts", "hourly_counts", "space_states", "space_envelopes")

# Environment variables and the settings they override, so secrets can stay out of config files.
ENV_VAR_FIELDS = {
    "KAFKA_BROKERS": "brokers",
    "DB_URL": "database_url",
    "DB_USER": "database_user",
    "DB_PASSWORD": "database_password",
    "REDIS_URL": "redis_url",
}


@dataclass(frozen=True)
class Settings:
    """Connection and job settings for the streaming application.

    ``folder`` stores each job's checkpoints and rejected records, plus any data with no external service.

    Topics use Kafka if ``brokers`` is set; those listed in ``archives`` are read from an exported
    log instead. Without brokers, topics are folders, whose readers see the last
    ``topic_retention_days`` (everything if unset). Tables use the database if ``database_url`` is set,
    otherwise Parquet files in ``table_folder``. Hashes use Redis if ``redis_url`` is set.

    ``close_hours`` bounds the state of the hourly counts, at the cost of dropping late messages.
    ``spaces_by_event_time`` prevents an out-of-order update from overwriting a newer one.

    By default, alerts accept arbitrarily late messages and retain the full history to do so, or only
    the last ``alert_history_days``. With ``alert_lateness_seconds`` instead, they drop messages past
    that threshold and retain no history. Only this mode uses ``hot_vehicles``,
    ``backfill_alerts_until`` and the heartbeats that the vehicle capture sends every ``heartbeat_seconds``.

    To migrate from an earlier deployment, set ``cursor_table`` to its capture cursor table; those
    cursors apply until this deployment has stored its own. Each poll publishes at most ``poll_rows``
    new rows, and never misses a row whose transaction commits within ``settle_seconds``.
    """

    folder: str
    jobs: Sequence[str] = DEFAULT_JOBS
    interval: str = "0 seconds"
    close_hours: bool = False
    spaces_by_event_time: bool = False
    fail_on_rejects: bool = False
    alert_history_days: float | None = None
    alert_lateness_seconds: float | None = None
    heartbeat_seconds: float | None = None
    hot_vehicles: Sequence[int] = ()
    backfill_alerts_until: datetime | None = None
    cursor_table: str | None = None
    poll_rows: int | None = None
    settle_seconds: float = 0
    topic_retention_days: float | None = None
    brokers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    archives: Mapping[str, str] = field(default_factory=dict)
    database_url: str | None = field(default=None, repr=False)
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)
    database_connections: int = 16
    column_renames: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    table_folder: str | None = None
    redis_url: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.alert_lateness_seconds is None and (
            self.hot_vehicles or self.backfill_alerts_until
        ):
            raise ValueError(
                "hot_vehicles and backfill_alerts_until apply only with alert_lateness_seconds"
            )
        if (
            self.alert_history_days is not None
            and self.alert_lateness_seconds is not None
        ):
            raise ValueError(
                "alerts with alert_lateness_seconds store no history for alert_history_days to bound"
            )
        if (self.alert_history_days or 0) < 0:
            raise ValueError("alert_history_days must not be negative")

    @classmethod
    def load(cls, path: str, environment: Mapping[str, str] = os.environ) -> Settings:
        with open(path, "rb") as file:
            config = tomllib.load(file)
        config.update(
            {
                name: environment[key]
                for key, name in ENV_VAR_FIELDS.items()
                if key in environment
            }
        )
        return cls(**config)

    @property
    def settle(self) -> timedelta | None:
        return timedelta(seconds=self.settle_seconds) or None

    @property
    def heartbeat(self) -> timedelta | None:
        return (
            None
            if self.heartbeat_seconds is None
            else timedelta(seconds=self.heartbeat_seconds)
        )

    @property
    def alert_history(self) -> timedelta | None:
        return (
            None
            if self.alert_history_days is None
            else timedelta(days=self.alert_history_days)
        )

    def start_cursor(self, spark: SparkSession, source_table: str) -> Cursor:
        if self.cursor_table is None:
            return Cursor()
        if self.database_url:
            return read_stored_cursor(
                JdbcTable(spark, self._database(), self.cursor_table).read(),
                source_table,
            )
        cursors = ParquetTable(
            spark,
            f"{self.table_folder}/{self.cursor_table}.parquet",
            TABLE_SCHEMAS["capture_cursors"],
        )
        return read_stored_cursor(cursors.read(), source_table)

    def topic(self, spark: SparkSession, name: str) -> Topic:
        if self.brokers:
            return KafkaTopic(spark, self.brokers, name, self.kafka_options)
        retention = timedelta(days=self.topic_retention_days or 0) or None
        return FolderTopic(spark, f"{self.folder}/topics/{name}", retention=retention)

    def source(self, spark: SparkSession, name: str) -> Source:
        if name in self.archives:
            return ArchivedLog(
                spark,
                self.archives[name],
                "device_topic" if name == DEVICE_TOPIC else "msg_key",
            )
        return self.topic(spark, name)

    def table(self, spark: SparkSession, name: str) -> PolledTable:
        if self.database_url:
            partition_column = "parking_space_id" if name == "sensors" else "id"
            renames = self.column_renames.get(name, {})
            return JdbcTable(
                spark,
                self._database(),
                name,
                partition_column,
                self.database_connections,
                renames,
            )
        if self.table_folder is None:
            raise ValueError(f"to read {name}, set database_url or table_folder")
        return ParquetTable(
            spark, f"{self.table_folder}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def spaces(self, spark: SparkSession) -> UpdateTarget:
        if not self.database_url:
            return open_space_table(
                spark, f"{self.folder}/parking_spaces", self.spaces_by_event_time
            )
        event_time_column = "updated_at" if self.spaces_by_event_time else None
        return JdbcUpdateTarget(
            spark,
            self._database(),
            "parking_spaces",
            ["id"],
            SPACE_FIELDS,
            event_time_column,
            self.database_connections,
        )

    def rejects(self, spark: SparkSession, job: str) -> CommitLogFolder:
        sink_class = FailOnRejectSink if self.fail_on_rejects else CommitLogFolder
        return sink_class(spark, f"{self.folder}/rejects/{job}", REJECT_SCHEMA)

    def hashes(self, spark: SparkSession, keyspace: str) -> HashStore:
        if self.redis_url:
            return RedisHashes.at(self.redis_url)
        return open_folder_hash_store(spark, f"{self.folder}/hashes/{keyspace}")

    def _database(self) -> Database:
        credentials = {"user": self.database_user, "password": self.database_password}
        return Database(
            self.database_url,
            {key: value for key, value in credentials.items() if value is not None},
        )
