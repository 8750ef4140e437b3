"""End-to-end runs of the streaming application."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import schemas
from kerbflow.functions.json import decode_json
from kerbflow.functions.times import hour_start
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.settings import Settings
from kerbflow.streaming.app import CAPTURES, run_app
from kerbflow.streaming.counts import HOURLY_KEYSPACE

_OUTPUT_TOPICS = (
    schemas.ALERT_TOPIC,
    schemas.HOURLY_COUNT_TOPIC,
    schemas.RAW_SPACE_TOPIC,
    schemas.SPACE_TOPIC,
)


def run_streaming_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the alert, hourly count, space state and envelope jobs together; return message counts per topic.

    Every hour's counts are republished after each batch, so that topic is counted as one message per key.
    """
    data = DataDir(spark, data_dir)
    settings = Settings(
        folder=WorkDir(spark, work_dir).folder,
        table_folder=data.folder,
        archives={
            schemas.ACTIVITY_TOPIC: data.path("activity_messages"),
            schemas.VEHICLE_TOPIC: data.path("vehicle_messages"),
            schemas.SENSOR_TOPIC: data.path("sensor_messages"),
        },
    )
    run_app(spark, settings, drain=True)

    def count_messages(topic: str) -> DataFrame:
        key_count = F.count_distinct("msg_key")
        message_count = (
            key_count if topic == schemas.HOURLY_COUNT_TOPIC else F.count("*")
        )
        stats = (
            settings.topic(spark, topic)
            .read()
            .agg(message_count.alias("messages"), key_count.alias("distinct_keys"))
        )
        return stats.select(F.lit(topic).alias("topic"), "*")

    return reduce(DataFrame.union, map(count_messages, _OUTPUT_TOPICS))


def take_over_deployment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_rows: int | None = None,
) -> DataFrame:
    """Resume from a previous deployment's topics and capture cursors; return counts and alerts by hour.

    The exported topics are imported once. Change capture then publishes only rows past the previous
    cursors, which avoids double counting. Later runs resume from the cursors stored by this run.
    """
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    settings = Settings(
        folder=work.folder,
        jobs=(*CAPTURES, "alerts", "hourly_counts", "hourly_hashes"),
        table_folder=data.folder,
        cursor_table="capture_cursors",
        poll_rows=poll_rows,
    )
    for topic, export in (
        (schemas.ACTIVITY_TOPIC, "activity_messages"),
        (schemas.VEHICLE_TOPIC, "vehicle_messages"),
    ):
        work.runner.once(
            "import",
            topic,
            partial(work.topic(topic).batches.append, data.read(export)),
        )
    run_app(spark, settings, drain=True)

    vehicle_counts = (
        settings.hashes(spark, HOURLY_KEYSPACE)
        .read()
        .select(
            F.substring("hash_key", len(HOURLY_KEYSPACE) + 2, 19)
            .cast("timestamp")
            .alias("hour_start"),
            F.col("field_name").alias("measure"),
            F.col("field_value").cast("long").alias("value"),
        )
    )
    alerts = decode_json(
        work.topic(schemas.ALERT_TOPIC).read(),
        "msg_value",
        schemas.ALERT_MESSAGE,
        "alert",
    )
    alert_counts = alerts.select(
        hour_start(F.col("alert.timestamp").cast("timestamp")),
        F.lit("alerts"),
        F.lit(1),
    )
    by_hour = (
        vehicle_counts.union(alert_counts)
        .groupBy("hour_start")
        .pivot("measure", [*schemas.MOTOR_TYPES, "alerts"])
    )
    return by_hour.sum("value").fillna(0)
