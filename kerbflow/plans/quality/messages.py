"""Message quality plans for the topics: rejected messages, schema drift, arrival delays and log compaction."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.json import (
    with_column_once,
    json_fields,
    json_items,
    json_text,
    json_type,
    parse_object,
)
from kerbflow.functions.times import (
    floor_div,
    duration_micros,
    micros_between,
    seconds_between,
)
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.operators.timeline import Timeline, max_before
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.records.activities import decode_activities
from kerbflow.records.sensors import decode_readings
from kerbflow.records.vehicles import decode_vehicles
from kerbflow.session import materialize
from kerbflow.streaming.runner import ALLOWED_LATENESS

_DECODERS = {
    "activity_messages": decode_activities,
    "vehicle_messages": decode_vehicles,
    "sensor_messages": decode_readings,
}

# Maps each type that an envelope schema can declare to the JSON type expected in the payload.
_DECLARED_TYPES = {"string": "string", "int64": "integer", "boolean": "boolean"}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write input messages that lack a required field to a dead-letter table for replay, with the rejection reason."""
    data = DataDir(spark, data_dir)
    rejected_dfs = [
        decode(data.read(table))
        .where(F.col("fault").isNotNull())
        .select(F.lit(table).alias("source_table"), "seq", "fault.*", "msg_value")
        for table, decode in _DECODERS.items()
    ]
    return WorkDir(spark, work_dir).write(
        "rejected_messages", reduce(DataFrame.union, rejected_dfs)
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's top-level fields by JSON type, to detect schema drift in producers."""
    data = DataDir(spark, data_dir)
    message_dfs = [
        data.read(table).withColumn("source_table", F.lit(table)) for table in _DECODERS
    ]
    parsed = with_column_once(
        reduce(DataFrame.union, message_dfs), "fields", parse_object("msg_value")
    )
    # An empty object yields no rows. Anything that is not a JSON object yields one row with a null name.
    fields = parsed.where(F.col("fields").isNull() | (F.size("fields") > 0)).select(
        "source_table", "arrived_at", F.explode_outer("fields").alias("name", "value")
    )
    value_type = F.when(F.col("name").isNull(), "unreadable").otherwise(
        _normalized_json_type(F.col("value"))
    )
    return (
        fields.withColumns(
            {"field_name": F.coalesce("name", F.lit("")), "json_kind": value_type}
        )
        .groupBy("source_table", "field_name", "json_kind")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def _normalized_json_type(value: Column) -> Column:
    return F.replace(json_type(value), F.lit("integer"), F.lit("number"))


def unwrap_envelope_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each envelope's payload against its embedded schema, returning one row per declared field.

    A message that is not an envelope yields a single row with ``field_number`` 0.
    """
    messages = with_column_once(
        DataDir(spark, data_dir).read("space_envelopes"),
        "parts",
        parse_object("msg_value"),
    )
    envelope = F.col("parts")
    unwrapped = with_column_once(messages, "payload", json_fields(envelope["payload"]))
    schema_fields = F.when(
        F.col("payload").isNotNull(),
        json_items(json_fields(envelope["schema"])["fields"]),
    )
    field_schema = F.col("declared")
    fields = unwrapped.select(
        "seq",
        "payload",
        F.posexplode_outer(F.transform(schema_fields, json_fields)).alias(
            "at", "declared"
        ),
    ).withColumns(
        {
            "field_name": json_text(field_schema["field"]),
            "field_type": json_text(field_schema["type"]),
        }
    )

    value = F.try_element_at("payload", "field_name")
    actual_type = json_type(value)
    is_optional = field_schema["optional"] == "true"
    type_matches = reduce(
        Column.__or__,
        [
            (F.col("field_type") == declared) & (actual_type == expected)
            for declared, expected in _DECLARED_TYPES.items()
        ],
    )
    status = (
        F.when(F.col("at").isNull(), "no_envelope")
        .when((actual_type == "null") & is_optional, "absent")
        .when(actual_type == "null", "missing")
        .when(type_matches, "ok")
        .otherwise("mistyped")
    )
    return fields.withColumn("status", status).select(
        "seq",
        F.coalesce(F.col("at") + 1, F.lit(0)).alias("field_number"),
        "field_name",
        "field_type",
        "status",
        F.when(F.col("status") == "ok", json_text(value)).alias("field_value"),
    )


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message per key, dropping keys whose latest message is a tombstone (null value)."""
    keyed_messages = messages.dropna(subset=["msg_key"]).select(
        "msg_key", "seq", "arrived_at", "msg_value"
    )
    return latest_per_key(keyed_messages, ["msg_key"], ["seq"]).dropna(
        subset=["msg_value"]
    )


def compact_space_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the raw space-state log to the latest message per key, for bootstrapping new consumers."""
    messages = DataDir(spark, data_dir).log("space_state_messages", spread=False).read()
    return WorkDir(spark, work_dir).write("space_state_messages", compact(messages))


def late_activities(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """List the activity messages more than ``lateness`` behind the maximum event time seen before they arrived."""
    activities = decode_activities(
        DataDir(spark, data_dir).read("activity_messages")
    ).dropna(subset=["event_time"])
    events = materialize(
        activities.select("seq", "activity_log_id", "parking_lot_id", "event_time")
    )
    with_high_watermark = (
        Timeline.of(events, [], ["seq"]).add(high_mark=max_before("event_time")).rows
    )
    late_events = with_high_watermark.where(
        micros_between("event_time", "high_mark") > duration_micros(lateness)
    )
    return late_events.withColumn(
        "seconds_behind", seconds_between("event_time", "high_mark")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per topic and day, for tuning the allowed lateness."""
    data = DataDir(spark, data_dir)
    delay_dfs = [
        _DECODERS[table](data.read(table)).select(
            F.lit(table).alias("source_table"),
            F.to_date("arrived_at").alias("arrival_date"),
            floor_div(micros_between(event_time_col, "arrived_at"), 1000).alias(
                "delay_ms"
            ),
        )
        for table, event_time_col in {
            "activity_messages": "logged_at",
            "sensor_messages": "created_at",
        }.items()
    ]
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        "delay_ms", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        reduce(DataFrame.union, delay_dfs)
        .dropna(subset=["delay_ms"])
        .groupBy("source_table", "arrival_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("delay_ms") > 60_000).alias("over_one_minute"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )
