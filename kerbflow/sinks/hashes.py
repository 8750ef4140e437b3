"""Key-value hash stores for dashboard lookups, backed by Redis or a keyed Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import with_column_once, json_to_fields
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.sinks.keyed import KeyedTable

HASH_FIELD_SCHEMA = "hash_key string, field_name string, field_value string, seq long"
_FIELD_KEY = ["hash_key", "field_name"]


class HashStore(Protocol):
    def upsert(self, fields_df: DataFrame, token: str) -> None:
        """Upsert each hash field, keeping the value with the highest ``seq``."""


def extract_hash_fields(messages: DataFrame, keyspace: str) -> DataFrame:
    """Explode each message into one row per non-null top-level field, for the hash ``<keyspace>:<key>``.

    Messages with a null key, or whose value is not a JSON object, produce no rows.
    """
    keyed_df = messages.where(F.col("msg_key").isNotNull())
    fields_df = with_column_once(
        keyed_df, "fields", json_to_fields("msg_value")
    ).select(
        F.concat(F.lit(f"{keyspace}:"), "msg_key").alias("hash_key"),
        F.explode("fields").alias("field_name", "field_value"),
        "seq",
    )
    return fields_df.where(F.col("field_value").isNotNull())


def write_hashes(
    messages: DataFrame, keyspace: str, store: HashStore, token: str
) -> None:
    store.upsert(extract_hash_fields(messages, keyspace), token)


def open_folder_hash_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open a hash store on shared storage, with one row per hash key and field."""
    return KeyedTable(spark, path, HASH_FIELD_SCHEMA, _FIELD_KEY, order=["seq"])


@dataclass(frozen=True)
class RedisHashes:
    """Redis hash store. ``connect`` runs on the executors and returns a ``redis.Redis``-compatible client."""

    connect: Callable[[], Any]
    commands_per_trip: int = 1000

    @classmethod
    def at(cls, url: str) -> RedisHashes:
        return cls(partial(_connect, url))

    def upsert(self, fields_df: DataFrame, token: str) -> None:
        connect = self.connect
        batch_size = self.commands_per_trip

        def write_partition(rows: Iterable[Row]) -> None:
            with connect() as client:
                pipeline = client.pipeline(transaction=False)
                for row_count, row in enumerate(rows, start=1):
                    pipeline.hset(row.hash_key, row.field_name, row.field_value)
                    if row_count % batch_size == 0:
                        pipeline.execute()
                pipeline.execute()

        latest_per_key(fields_df, _FIELD_KEY, ["seq"]).foreachPartition(write_partition)


def _connect(url: str) -> Any:
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "serving hashes from Redis needs the redis package on every executor"
        ) from error
    return redis.Redis.from_url(url)
