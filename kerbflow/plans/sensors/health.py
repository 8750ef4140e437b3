"""Sensor health checks: outages, excessive message volume and conflicting readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    duration_micros,
    micros_between,
    seconds_between,
    time_bucket,
)
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.operators.timeline import (
    Timeline,
    lead_struct,
    last_known,
    lag_struct,
    running_sum,
)
from kerbflow.plans.folders import DataDir
from kerbflow.records.sensors import (
    filter_active,
    decode_readings,
    lookup_sensors,
    get_valid_space_readings,
)
from kerbflow.schemas import FREE, OCCUPIED
from kerbflow.session import materialize

# Tracking this many sensors in the sketch keeps each count's error within 0.1% of the day's messages.
_TRACKED_SENSORS = 4096


def sensor_outages(
    spark: SparkSession, data_dir: str, silence: timedelta = timedelta(hours=36)
) -> DataFrame:
    """Find gaps longer than ``silence`` in which no message arrived from an active sensor.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    message are needed. This pre-aggregation also removes the skew caused by high-volume sensors.
    """
    data = DataDir(spark, data_dir)
    sensors = data.read("sensors")
    bucket_spans = (
        decode_readings(data.read("sensor_messages"))
        .groupBy("sensor_id", time_bucket("arrived_at", silence))
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        .select("sensor_id", F.lit(0).alias("part"), "first", "last")
    )
    arrival = F.unix_micros("arrived_at")
    log_range = (
        data.log("sensor_messages", spread=False)
        .read()
        .agg(F.min(arrival), F.max(arrival))
        .first()
    )
    sentinels = [
        F.struct(
            F.lit(part).alias("part"),
            F.timestamp_micros(F.lit(micros).cast("long")).alias("first"),
        )
        for part, micros in zip((-1, 1), log_range)
    ]
    bounds = filter_active(sensors).select(
        F.col("id").alias("sensor_id"),
        "parking_space_id",
        F.inline(F.array(*sentinels)),
    )
    spans = lookup_sensors(bucket_spans, sensors).unionByName(
        bounds.withColumn("last", F.col("first"))
    )

    silent_from = F.lag("last").over(
        Window.partitionBy("sensor_id").orderBy("part", "first")
    )
    return (
        spans.withColumn("silent_from", silent_from)
        .where(micros_between("silent_from", "first") > duration_micros(silence))
        .select(
            "sensor_id",
            "silent_from",
            F.col("first").alias("silent_until"),
            seconds_between("silent_from", "first").alias("silent_seconds"),
            (F.col("part") == 1).alias("ongoing"),
            "parking_space_id",
        )
    )


def sensor_disagreements(
    spark: SparkSession, data_dir: str, tolerated: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Measure how long each space's sensors disagreed, counting only conflicts longer than ``tolerated``.

    To avoid pairwise comparison, this keeps running counts of the sensors reporting occupied
    and those reporting free. The space is in conflict while both counts are above zero.
    """
    data = DataDir(spark, data_dir)
    sensors = filter_active(data.read("sensors"))
    multi_sensor_spaces = (
        sensors.groupBy("parking_space_id").count().where(F.col("count") > 1)
    )
    colocated_sensors = sensors.join(
        prepare_for_skew_join(multi_sensor_spaces), "parking_space_id", "left_semi"
    )
    readings = materialize(
        get_valid_space_readings(data.read("sensor_messages"), colocated_sensors).drop(
            "vehicle_id"
        )
    )

    with_previous = (
        Timeline.of(readings, ["sensor_id"], ["created_at", "seq"])
        .add(before=lag_struct("state"))
        .rows
    )

    def count_delta(state: str) -> Column:
        return F.count_if(F.col("state") == state) - F.count_if(
            F.col("before.state") == state
        )

    deltas = with_previous.groupBy("parking_space_id", "created_at").agg(
        count_delta(OCCUPIED).alias("more_in"), count_delta(FREE).alias("more_out")
    )
    occupied_count = F.col("saying_in")
    free_count = F.col("saying_out")
    event_time = F.col("created_at")
    is_conflict = (occupied_count > 0) & (free_count > 0)
    was_conflict = (occupied_count > F.col("more_in")) & (
        free_count > F.col("more_out")
    )
    timeline = (
        Timeline.of(materialize(deltas), ["parking_space_id"], ["created_at"])
        .add(
            saying_in=running_sum("more_in"),
            saying_out=running_sum("more_out"),
            then=lead_struct("created_at"),
        )
        .add(began=last_known(F.when(is_conflict & ~was_conflict, event_time)))
    )
    is_conflict_end = was_conflict & (~is_conflict | F.col("then").isNull())
    duration = F.when(
        is_conflict_end
        & (micros_between("began", event_time) > duration_micros(tolerated)),
        micros_between("began", event_time),
    )
    return (
        timeline.rows.groupBy("parking_space_id")
        .agg(
            F.max(occupied_count + free_count).alias("sensor_count"),
            F.count(duration).alias("conflicts"),
            floor_div(F.coalesce(F.sum(duration), F.lit(0)), MICROS_PER_SECOND).alias(
                "conflict_seconds"
            ),
        )
        .where(F.col("sensor_count") > 1)
    )


def approx_chatty_sensors(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find sensors that send at least ``min_share`` of a day's messages, using one top-k sketch per day."""
    readings = decode_readings(DataDir(spark, data_dir).read("sensor_messages")).dropna(
        subset=["sensor_id"]
    )
    k = F.lit(int(1 / min_share) + 1)
    top_sensors = F.call_function(
        "approx_top_k", F.col("sensor_id"), k, F.lit(_TRACKED_SENSORS)
    )
    return (
        readings.groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(top_sensors.alias("chattiest"), F.count("*").alias("day_messages"))
        .select(
            "arrival_date",
            F.inline("chattiest").alias("sensor_id", "messages"),
            "day_messages",
        )
        .where(F.col("messages") >= min_share * F.col("day_messages"))
    )
