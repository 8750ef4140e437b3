"""Notifications for tracked vehicles, throttled per vehicle to avoid flooding operators."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import hour_start, duration_micros
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.operators.timeline import Timeline, max_before, running_sum
from kerbflow.records.activities import timed_activities
from kerbflow.records.vehicles import lookup_vehicles, filter_tracked
from kerbflow.session import cached
from kerbflow.sinks.batches import BatchFolder
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sources.tables import Table
from kerbflow.sources.topics import Source
from kerbflow.streaming.runner import StreamRunner

COOLDOWN = timedelta(hours=6)

NOTIFICATION_SCHEMA = (
    "seq long, activity_log_id long, vehicle_id long, parking_lot_id long, event_time timestamp,"
    " suppressed_before long"
)
# Per-vehicle state: the last notification time and the number of activities suppressed since then.
_COOLDOWN_STATE_SCHEMA = "vehicle_id long, event_time timestamp, suppressed long"


def start_cooldown(
    runner: StreamRunner,
    activities: Source,
    vehicles: Table,
    output: BatchFolder,
    cooldown: timedelta = COOLDOWN,
) -> StreamingQuery:
    """Emit a notification for each tracked vehicle's activity, unless its last one was within ``cooldown``."""
    job = "cooldown"
    state_table = KeyedTable(
        runner.spark,
        runner.folder(job, "waits"),
        _COOLDOWN_STATE_SCHEMA,
        ["vehicle_id"],
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with (
            cached(
                lookup_vehicles(batch_df, filter_tracked(vehicles.read()), [])
            ) as candidate_df,
            cached(
                apply_cooldown(
                    candidate_df, state_table.read(among=candidate_df), cooldown
                )
            ) as sent_df,
        ):
            # Window partitions stay small: a vehicle has at most one sent row per cooldown period.
            prev_position = F.lag("position", 1, 0).over(
                Window.partitionBy("vehicle_id").orderBy("position")
            )
            notification_df = sent_df.withColumn(
                "suppressed_before", F.col("position") - prev_position - 1
            )
            output.append(notification_df.dropna(subset=["seq"]), token)

            last_sent_df = latest_per_key(sent_df, ["vehicle_id"], ["position"])
            totals_df = last_sent_df.join(
                candidate_df.groupBy("vehicle_id").count(), "vehicle_id"
            )
            state_table.upsert(
                totals_df.withColumn("suppressed", F.col("count") - F.col("position")),
                token,
            )

    return runner.consume(
        job,
        activities,
        lambda messages: timed_activities(messages).drop("arrived_at", "activity_type"),
        process_batch,
    )


def apply_cooldown(
    candidate_df: DataFrame, state_df: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Return the candidates to send, each with its ``position`` among its vehicle's candidates.

    ``state_df`` holds each vehicle's last notification from earlier batches. These rows are also
    returned, with a null ``seq`` and a position offset by the number of activities suppressed since.
    """
    timeline = Timeline.of(candidate_df, ["vehicle_id"], ["seq"]).add(
        position=running_sum(F.lit(1)), newest=max_before("event_time")
    )
    # Only a candidate later than all preceding ones can be sent, so the remaining event times are unique per vehicle.
    eligible_df = timeline.rows.where(
        F.col("newest").isNull() | (F.col("event_time") > F.col("newest"))
    ).drop("newest")
    sent_df = eligible_df.join(
        _compute_notification_times(eligible_df, state_df, cooldown),
        ["vehicle_id", "event_time"],
        "left_semi",
    )
    previous_df = state_df.select(
        "vehicle_id", "event_time", (-F.col("suppressed")).alias("position")
    )
    return sent_df.unionByName(previous_df, allowMissingColumns=True)


def _compute_notification_times(
    eligible_df: DataFrame, state_df: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Greedily select each vehicle's event times that are at least ``cooldown`` after its previous notification.

    Each selection depends on the previous one, so this requires a sequential scan. The scan reads one row
    per vehicle and hour, each holding at most 3600 timestamps regardless of the vehicle's message volume.
    """
    cooldown_micros = duration_micros(cooldown)
    event_micros = F.unix_micros("event_time")
    by_hour = eligible_df.groupBy("vehicle_id", hour_start("event_time").alias("hour"))
    hourly_df = by_hour.agg(F.sort_array(F.collect_list(event_micros)).alias("times"))
    # State rows have a null hour, so they sort first. Use a union rather than a join: after a join, Spark
    # could drop the repartition as redundant and then split a skewed vehicle across partitions.
    cooldown_end_df = state_df.select(
        "vehicle_id",
        F.array().alias("times"),
        (event_micros + cooldown_micros).alias("free_from"),
    )
    sorted_df = (
        hourly_df.unionByName(cooldown_end_df, allowMissingColumns=True)
        .repartition("vehicle_id")
        .sortWithinPartitions("vehicle_id", "hour")
        .select("vehicle_id", "times", "free_from")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_vehicle_id = cooldown_end = None
        for batch in batches:
            vehicle_ids, selected_times = [], []
            for vehicle_id, times, stored_cooldown_end in zip(
                *batch.to_pydict().values()
            ):
                if vehicle_id != current_vehicle_id:
                    current_vehicle_id = vehicle_id
                    cooldown_end = (
                        times[0] if stored_cooldown_end is None else stored_cooldown_end
                    )
                idx = 0
                while (idx := bisect_left(times, cooldown_end, idx)) < len(times):
                    vehicle_ids.append(vehicle_id)
                    selected_times.append(times[idx])
                    cooldown_end = times[idx] + cooldown_micros
                    idx = idx + 1
            yield pa.record_batch(
                [
                    pa.array(values, pa.int64())
                    for values in (vehicle_ids, selected_times)
                ],
                ["vehicle_id", "time"],
            )

    selected_df = sorted_df.mapInArrow(scan_partition, "vehicle_id long, time long")
    return selected_df.select(
        "vehicle_id", F.timestamp_micros("time").alias("event_time")
    )
