"""Recover movements from messages that do not match the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from kerbflow.functions.json import decode_json, parse_numeric_id
from kerbflow.functions.times import parse_time
from kerbflow.operators.messages import rows_to_change_json
from kerbflow.operators.skew import prepare_for_skew_join
from kerbflow.records.activities import decode_activities
from kerbflow.session import cached
from kerbflow.sinks.batches import BatchFolder
from kerbflow.sources.tables import Table
from kerbflow.sources.topics import Source, Topic
from kerbflow.streaming.runner import StreamRunner

RECOVERY_SCHEMA = (
    "seq long, activity_log_id long, activity_type string, vehicle_id long, event_time timestamp,"
    " parking_lot_id long, recovered boolean"
)

# Smaller values are treated as epoch seconds, since as milliseconds they would predate March 1973.
EPOCH_SECONDS_THRESHOLD = 100_000_000_000

_LENIENT_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("vehicle_id", "timestamp", "license_plate", "created_at")
    ]
)
_REPLAYED_FIELDS = {
    "id": "activity_log_id",
    "activity_type": "activity_type",
    "vehicle_id": "vehicle_id",
    "timestamp": "event_time",
    "parking_lot_id": "parking_lot_id",
}


def recover_messages(messages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return messages that lack a valid vehicle id or timestamp, repaired where lenient parsing allows.

    The vehicle may be given as a quoted id or as a license plate that matches exactly one registered
    vehicle. The time may be epoch seconds, or a string in ``timestamp`` or ``created_at``.
    ``recovered`` is true when all required fields are present after the repair.
    """
    epoch_millis = F.unix_millis("logged_at")
    lenient_fields = F.col("loose")
    malformed_df = decode_activities(messages).where(
        F.col("vehicle_id").isNull()
        | epoch_millis.isNull()
        | (epoch_millis < EPOCH_SECONDS_THRESHOLD)
    )
    plate_lookup_df = vehicles.groupBy("license_plate").agg(
        F.when(F.count("*") == 1, F.max("id")).alias("holder")
    )
    parsed_df = decode_json(
        malformed_df, "msg_value", _LENIENT_SCHEMA, "loose"
    ).withColumn("license_plate", lenient_fields["license_plate"])
    normalized_time = F.when(
        epoch_millis < EPOCH_SECONDS_THRESHOLD, F.timestamp_seconds(epoch_millis)
    ).otherwise(F.col("logged_at"))
    repaired_df = parsed_df.join(
        prepare_for_skew_join(plate_lookup_df), "license_plate", "left"
    ).withColumns(
        {
            "vehicle_id": F.coalesce(
                "vehicle_id", parse_numeric_id(lenient_fields["vehicle_id"]), "holder"
            ),
            "event_time": F.coalesce(
                normalized_time,
                parse_time(lenient_fields["timestamp"]),
                parse_time(lenient_fields["created_at"]),
            ),
        }
    )
    required_cols = ["activity_type", "vehicle_id", "event_time", "parking_lot_id"]
    is_complete = ~F.array_contains(
        F.array(*[F.col(name).isNull() for name in required_cols]), True
    )
    return repaired_df.select(
        *messages.columns,
        "activity_log_id",
        *required_cols,
        is_complete.alias("recovered"),
    )


def start_recovery(
    runner: StreamRunner,
    activities: Source,
    vehicles: Table,
    replay: Topic,
    quarantine: BatchFolder,
    report: BatchFolder,
) -> StreamingQuery:
    """Republish recovered movements in the declared schema, quarantine the rest unchanged, and report on both."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(recover_messages(batch_df, vehicles.read())) as results_df:
            replay.publish(
                rows_to_change_json(
                    results_df.where("recovered"), _REPLAYED_FIELDS, F.col("seq")
                ),
                token,
            )
            quarantine.append(results_df.where(~F.col("recovered")), token)
            report.append(results_df, token)

    return runner.start("recovery", activities.stream(), process_batch)
