"""Vehicle change messages and the record versions derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.json import decode_json, extract_integer_field
from kerbflow.functions.times import (
    epoch_ms_to_timestamp,
    clamp_to_arrival,
    truncate_to_seconds,
)
from kerbflow.operators.joins import lookup_join
from kerbflow.records.faults import fault
from kerbflow.schemas import VEHICLE_MESSAGE
from kerbflow.sources.capture import capture_changes

# Mutable fields of a vehicle record.
VEHICLE_FIELDS = ("license_plate", "vehicle_type", "is_tracked", "owner_id")

# How long after an update a vehicle version can still match activity events.
VERSION_LOOKBACK = timedelta(days=30)

EDITED_VERSION_SCHEMA = (
    "version_seq long, version_arrived_at timestamp, id long, updated_at timestamp,"
    " license_plate string, is_tracked boolean, owner_id long"
)

VEHICLE_CAPTURE = capture_changes(
    {name: name for name in VEHICLE_MESSAGE.names},
    time_columns=("updated_at", "created_at"),
)


def decode_vehicles(messages: DataFrame, before_1970: bool = False) -> DataFrame:
    """Parse vehicle messages into columns, setting ``fault`` when a required field is missing."""
    body = F.col("body")
    fields = {name: body[name] for name in VEHICLE_MESSAGE.names}
    fields.update(
        {
            name: epoch_ms_to_timestamp(fields[name], before_1970)
            for name in ("created_at", "updated_at")
        }
    )
    required_fields = {
        field.name: fields[field.name]
        for field in VEHICLE_MESSAGE
        if not field.nullable
    }
    return decode_json(messages, "msg_value", VEHICLE_MESSAGE, "body").select(
        *messages.columns,
        *[value.alias(name) for name, value in fields.items()],
        fault(body, required_fields).alias("fault"),
    )


def vehicle_versions(messages: DataFrame) -> DataFrame:
    """Return versions with a non-null id and ``changed_at`` (``updated_at``, falling back to ``created_at``)."""
    changed_at = F.coalesce("updated_at", "created_at").alias("changed_at")
    versions_df = decode_vehicles(messages).select(
        "id", *VEHICLE_FIELDS, changed_at, "seq"
    )
    return versions_df.dropna(subset=["id", "changed_at"])


@dataclass(frozen=True)
class VersionRule:
    """Matches an activity event to vehicle versions whose ``time`` is at most ``horizon`` before it.

    A vehicle that was never updated has no versions, unless ``time`` falls back to ``created_at``.
    """

    horizon: timedelta = VERSION_LOOKBACK
    time: Column | str = "updated_at"
    only_tracked: bool = False
    before_1970: bool = False

    def decoded(self, messages: DataFrame) -> DataFrame:
        """Decode messages, set ``updated_at`` to ``time`` and drop nulls in it. Heartbeats have no other fields."""
        decoded_df = decode_vehicles(messages, self.before_1970).withColumn(
            "updated_at", truncate_to_seconds(self.time)
        )
        return decoded_df.dropna(subset=["updated_at"])

    def versions(self, messages: DataFrame) -> DataFrame:
        """Return the vehicle versions that can match an activity event, in ``EDITED_VERSION_SCHEMA``."""
        decoded_df = self.decoded(messages)
        return (
            (filter_tracked(decoded_df) if self.only_tracked else decoded_df)
            .dropna(subset=["id"])
            .select(
                F.col("seq").alias("version_seq"),
                F.col("arrived_at").alias("version_arrived_at"),
                "id",
                "updated_at",
                "license_plate",
                "is_tracked",
                "owner_id",
            )
        )

    def with_clock(self, messages: DataFrame) -> DataFrame:
        """Add ``clock``, the topic's event-time progress at each message, including untracked versions and heartbeats."""
        if isinstance(self.time, str):
            parsed_df = messages.withColumn(
                self.time,
                epoch_ms_to_timestamp(extract_integer_field("msg_value", self.time)),
            )
        else:
            parsed_df = decode_vehicles(messages)
        return parsed_df.withColumn(
            "clock", clamp_to_arrival(truncate_to_seconds(self.time))
        )


def filter_tracked(df: DataFrame) -> DataFrame:
    """Keep rows where ``is_tracked`` is true. Null is treated as untracked."""
    return df.where(F.col("is_tracked"))


def lookup_vehicles(
    df: DataFrame,
    vehicles_df: DataFrame,
    columns: Sequence[str] = VEHICLE_FIELDS,
    how: str = "inner",
) -> DataFrame:
    """Enrich each row with vehicle columns by ``vehicle_id``. An inner join drops unknown vehicles."""
    return lookup_join(df, vehicles_df, "vehicle_id", columns, how)
