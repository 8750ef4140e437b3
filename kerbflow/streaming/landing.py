"""Ingest a topic into a typed, date-partitioned table and quarantine invalid messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.records.activities import decode_activities
from kerbflow.records.sensors import decode_readings
from kerbflow.sources.topics import Source
from kerbflow.streaming.runner import StreamRunner

_QUARANTINE_SCHEMA = "msg_value string, reason string, bad_fields string"


@dataclass(frozen=True)
class LandingJob:
    """Writes ``<path>/outcome=landed/<date>=...`` and ``<path>/outcome=quarantined/<date>=...``.

    Both go through one file sink and so one commit: whatever fails, a message is in exactly one
    of them. Quarantined messages are stored by the day they arrived.
    """

    job: str
    decode: Callable[[DataFrame], DataFrame]
    columns: str
    time: str
    date: str

    def start(self, runner: StreamRunner, source: Source, path: str) -> StreamingQuery:
        is_valid = F.col("fault").isNull()
        output_df = self.decode(source.stream()).select(
            *StructType.fromDDL(self.columns).names,
            F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
            "fault.*",
            F.when(is_valid, "landed").otherwise("quarantined").alias("outcome"),
            F.to_date(
                F.when(is_valid, F.col(self.time)).otherwise(F.col("arrived_at"))
            ).alias(self.date),
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            "outcome", self.date
        )
        return runner.resume(self.job, writer).start(path)

    def table(self, spark: SparkSession, path: str) -> DataFrame:
        return self._read(spark, path, "landed").select(
            *StructType.fromDDL(self.columns).names, self.date
        )

    def quarantine(self, spark: SparkSession, path: str) -> DataFrame:
        return self._read(spark, path, "quarantined").select(
            "seq", *StructType.fromDDL(_QUARANTINE_SCHEMA).names
        )

    def _read(self, spark: SparkSession, path: str, outcome: str) -> DataFrame:
        schema = (
            f"{self.columns}, {_QUARANTINE_SCHEMA}, outcome string, {self.date} date"
        )
        return (
            spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)
        )


ACTIVITY_LANDING = LandingJob(
    job="land_activities",
    decode=decode_activities,
    columns=(
        "seq long, activity_log_id long, activity_type string, vehicle_id long, parking_lot_id long,"
        " event_time timestamp"
    ),
    time="event_time",
    date="event_date",
)
READING_LANDING = LandingJob(
    job="land_readings",
    decode=decode_readings,
    columns="seq long, arrived_at timestamp, sensor_id string, vehicle_id long, state string, created_at timestamp",
    time="created_at",
    date="reading_date",
)
