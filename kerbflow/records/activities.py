"""Decode and filter gate activity, and derive stays and trips from it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.json import decode_json, extract_integer_field
from kerbflow.functions.times import (
    epoch_to_event_time,
    epoch_ms_to_timestamp,
    duration_micros,
    micros_between,
    seconds_between,
    clamp_to_arrival,
)
from kerbflow.operators.timeline import Timeline, lead_struct, lag_struct
from kerbflow.records.faults import fault
from kerbflow.schemas import ACTIVITY_MESSAGE, ENTRY, EXITS, UNREAD_VEHICLE_ID
from kerbflow.sources.capture import capture_inserts

# Two reads in the same direction at the same lot within this window are duplicates of one movement.
DOUBLE_READ_WINDOW = timedelta(minutes=2)

ACTIVITY_CAPTURE = capture_inserts(
    {
        "id": "id",
        "activity_type": "activity_type",
        "vehicle_id": "vehicle_id",
        "timestamp": "logged_at",
        "parking_lot_id": "parking_lot_id",
    }
)


def is_entry() -> Column:
    return F.col("activity_type") == ENTRY


def is_exit() -> Column:
    return F.col("activity_type").isin(*EXITS)


def decode_activities(messages: DataFrame, before_1970: bool = False) -> DataFrame:
    """Parse activity messages into columns, setting ``fault`` if any field is missing or invalid.

    ``logged_at`` keeps millisecond precision; ``event_time`` is truncated to whole seconds.
    """
    body = F.col("body")
    fields = {name: body[name] for name in ACTIVITY_MESSAGE.names}
    logged_at = epoch_ms_to_timestamp(fields["timestamp"], before_1970)
    return decode_json(messages, "msg_value", ACTIVITY_MESSAGE, "body").select(
        *messages.columns,
        fields["id"].alias("activity_log_id"),
        *[
            fields[name].alias(name)
            for name in ("activity_type", "vehicle_id", "parking_lot_id")
        ],
        logged_at.alias("logged_at"),
        epoch_to_event_time(fields["timestamp"], before_1970).alias("event_time"),
        fault(body, {**fields, "timestamp": logged_at}).alias("fault"),
    )


def timed_activities(messages: DataFrame, before_1970: bool = False) -> DataFrame:
    """Decode messages and keep those with a non-null event time, regardless of activity type."""
    activities = decode_activities(messages, before_1970).dropna(subset=["event_time"])
    return activities.select(
        "seq",
        "arrived_at",
        "activity_log_id",
        "activity_type",
        "vehicle_id",
        "parking_lot_id",
        "event_time",
    )


def activity_clock() -> Column:
    """Extract a raw message's event time without a full parse, clamped to its arrival time; null if missing."""
    return clamp_to_arrival(
        epoch_to_event_time(extract_integer_field("msg_value", "timestamp"))
    )


def movements(activities: DataFrame) -> DataFrame:
    """Filter decoded activities to entries and exits with a non-null vehicle, lot and event time."""
    complete_df = activities.dropna(
        subset=["vehicle_id", "parking_lot_id", "event_time"]
    )
    return complete_df.where(is_entry() | is_exit()).select(
        "seq",
        "arrived_at",
        "vehicle_id",
        "parking_lot_id",
        "event_time",
        is_entry().alias("entering"),
    )


def gate_rows(activity_logs: DataFrame) -> DataFrame:
    """Return entry and exit rows with no null columns."""
    return activity_logs.dropna().where(is_entry() | is_exit())


def vehicle_entries(activity_logs: DataFrame) -> DataFrame:
    """Return entry rows with no null columns."""
    return activity_logs.dropna().where(is_entry()).drop("activity_type")


def lot_entries(activity_logs: DataFrame) -> DataFrame:
    """Return entry rows with a non-null lot and timestamp, including those with no identified vehicle."""
    return activity_logs.where(is_entry()).dropna(
        subset=["parking_lot_id", "logged_at"]
    )


def with_adjacent_movements(
    activity_logs: DataFrame, unread_vehicle_id: int = UNREAD_VEHICLE_ID
) -> DataFrame:
    """Add the vehicle's previous (``before``) and next (``then``) movement to each entry or exit.

    The sentinel id for unread plates is excluded because it represents many different vehicles.
    """
    events = (
        gate_rows(activity_logs)
        .where(F.col("vehicle_id") != unread_vehicle_id)
        .withColumn("entering", is_entry())
    )
    fields = ["id", "logged_at", "parking_lot_id", "entering"]
    timeline = Timeline.of(
        events.drop("activity_type"), ["vehicle_id"], ["logged_at", "id"]
    )
    return timeline.add(before=lag_struct(*fields), then=lead_struct(*fields)).rows


def is_opposite_movement(adjacent: Column) -> Column:
    """Check whether a struct from :func:`with_adjacent_movements` has the same lot and the opposite direction."""
    return (adjacent["parking_lot_id"] == F.col("parking_lot_id")) & (
        adjacent["entering"] != F.col("entering")
    )


def is_duplicate_read(adjacent: Column) -> Column:
    """Check whether a struct from :func:`with_adjacent_movements` is a duplicate read of the current movement."""
    same_gate = (adjacent["parking_lot_id"] == F.col("parking_lot_id")) & (
        adjacent["entering"] == F.col("entering")
    )
    return same_gate & (
        F.abs(micros_between("logged_at", adjacent["logged_at"]))
        <= duration_micros(DOUBLE_READ_WINDOW)
    )


def pair_stays(activity_logs: DataFrame) -> DataFrame:
    """Return one row per entry, paired with its matching exit, if any.

    A stay is ``closed`` if the vehicle's next movement is an exit at the same lot, ``open`` if there
    is no next movement, and ``broken`` otherwise.
    """
    timeline = Timeline.of(
        gate_rows(activity_logs), ["vehicle_id"], ["logged_at", "id"]
    )
    paired = timeline.add(
        then=lead_struct(
            "id", "logged_at", "parking_lot_id", is_exit().alias("leaving")
        )
    )
    next_event = F.col("then")
    is_closed = next_event["leaving"] & (
        next_event["parking_lot_id"] == F.col("parking_lot_id")
    )
    return paired.rows.where(is_entry()).select(
        F.col("id").alias("entry_id"),
        "vehicle_id",
        "parking_lot_id",
        F.col("logged_at").alias("entered_at"),
        F.when(next_event.isNull(), "open")
        .when(is_closed, "closed")
        .otherwise("broken")
        .alias("status"),
        F.when(is_closed, next_event["id"]).alias("exit_id"),
        F.when(is_closed, next_event["logged_at"]).alias("left_at"),
        F.when(is_closed, seconds_between("logged_at", next_event["logged_at"])).alias(
            "dwell_seconds"
        ),
    )


def closed_stays(activity_logs: DataFrame) -> DataFrame:
    return pair_stays(activity_logs).where(F.col("status") == "closed").drop("status")


def trips(activity_logs: DataFrame) -> DataFrame:
    """Return ``(vehicle_id, src, dst)`` for each pair of consecutive entries by a vehicle at different lots."""
    entries = Timeline.of(
        vehicle_entries(activity_logs), ["vehicle_id"], ["logged_at", "id"]
    )
    transitions = entries.add(before=lag_struct("parking_lot_id")).rows.select(
        "vehicle_id",
        F.col("before.parking_lot_id").alias("src"),
        F.col("parking_lot_id").alias("dst"),
    )
    return transitions.where(F.col("src") != F.col("dst"))
