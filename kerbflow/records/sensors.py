"""Decode and enrich sensor readings and the parking space updates derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.envelopes import unwrap_envelope
from kerbflow.functions.json import with_column_once, decode_json, extract_string_field
from kerbflow.functions.times import parse_time, clamp_to_arrival
from kerbflow.operators.joins import lookup_join
from kerbflow.operators.skew import HotKeys
from kerbflow.operators.timeline import Timeline, lead_struct, lag_struct, running_sum
from kerbflow.records.faults import fault
from kerbflow.schemas import FREE, OCCUPIED, SENSOR_MESSAGE, SPACE_KEY, SPACE_VALUE

# The columns of parking_spaces that an update sets.
SPACE_FIELDS = ("state", "vehicle_id", "updated_at")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Parse sensor messages into columns, setting ``fault`` if a required field is missing or invalid.

    ``created_text`` is the sensor's raw timestamp string; ``created_at`` is null if it cannot be parsed.
    """
    body = F.col("body")
    created_at = parse_time(body["created_at"])
    required_fields = {
        "id": body["id"],
        "state": body["state"],
        "created_at": created_at,
    }
    return decode_json(messages, "msg_value", SENSOR_MESSAGE, "body").select(
        *messages.columns,
        body["id"].alias("sensor_id"),
        body["vehicle_id"].alias("vehicle_id"),
        body["state"].alias("state"),
        body["created_at"].alias("created_text"),
        created_at.alias("created_at"),
        fault(body, required_fields).alias("fault"),
    )


def decode_timed_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a sensor id and a valid timestamp."""
    readings = with_column_once(
        decode_readings(messages), "created_at", F.col("created_at")
    )
    return readings.dropna(subset=["sensor_id", "created_at"])


def peek_reading_time() -> Column:
    """Extract a raw message's event time without a full parse, clamped to its arrival time; null if missing."""
    return clamp_to_arrival(parse_time(extract_string_field("msg_value", "created_at")))


def filter_active(sensors: DataFrame) -> DataFrame:
    """Keep sensors whose ``is_active`` is true; null is treated as inactive."""
    return sensors.where(F.col("is_active") == F.lit(True))


def lookup_sensors(
    readings: DataFrame, sensors: DataFrame, hot_keys: HotKeys = HotKeys()
) -> DataFrame:
    """Inner join readings to active sensors to add ``parking_space_id``, which is null for unassigned sensors."""
    return lookup_join(
        readings,
        filter_active(sensors),
        "sensor_id",
        ["parking_space_id"],
        hot=hot_keys,
    )


def lookup_lots(df: DataFrame, parking_spaces: DataFrame) -> DataFrame:
    """Add ``parking_lot_id``, dropping rows whose space does not belong to a lot."""
    assigned_spaces = parking_spaces.dropna(subset=["parking_lot_id"])
    return lookup_join(df, assigned_spaces, "parking_space_id", ["parking_lot_id"])


def get_valid_space_readings(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return occupied or free readings with a valid timestamp, from active sensors assigned to a space."""
    readings = decode_timed_readings(messages).select(
        "seq", "sensor_id", "vehicle_id", "state", "created_at"
    )
    valid_readings = readings.where(F.col("state").isin(OCCUPIED, FREE))
    return lookup_sensors(valid_readings, sensors.dropna(subset=["parking_space_id"]))


def build_state_periods(readings: DataFrame) -> DataFrame:
    """Collapse each space's consecutive same-state readings into periods. The last has a null ``ended_at``."""
    state = F.col("state")
    timeline = (
        Timeline.of(readings, ["parking_space_id"], ["created_at", "seq"])
        .add(before=lag_struct("state"), then=lead_struct("state", "created_at"))
        .add(
            period_number=running_sum(
                (~F.col("before.state").eqNullSafe(state)).cast("long")
            )
        )
    )
    vehicle_sort_key = F.when(
        F.col("vehicle_id").isNotNull(), F.struct("created_at", "seq")
    )
    return timeline.rows.groupBy("parking_space_id", "period_number", "state").agg(
        F.min("created_at").alias("started_at"),
        F.max(F.when(F.col("then.state") != state, F.col("then.created_at"))).alias(
            "ended_at"
        ),
        F.count("*").alias("readings"),
        F.min_by("vehicle_id", vehicle_sort_key).alias("vehicle_id"),
    )


def to_update_rows(envelopes: DataFrame) -> DataFrame:
    """Unwrap envelopes into space updates, taking ``id`` from the message key and the other fields from the value.

    ``reason`` holds the validation error, and is null for valid updates.
    """
    with_key = unwrap_envelope(envelopes, "msg_key", SPACE_KEY, "key")
    updates = unwrap_envelope(with_key, "msg_value", SPACE_VALUE, "value").select(
        *envelopes.columns,
        "key.id",
        "value.state",
        "value.vehicle_id",
        parse_time("value.updated_at").alias("updated_at"),
    )
    reason = (
        F.when(F.col("id").isNull(), "no_space_id")
        .when(F.col("state").isNull(), "no_state")
        .when(F.col("updated_at").isNull(), "unreadable_time")
    )
    return updates.withColumn("reason", reason)
