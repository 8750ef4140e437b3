"""Streaming jobs that derive the state of each parking space from device messages."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.envelopes import wrap_key, wrap_value
from kerbflow.functions.times import duration_micros, time_bucket, expiry_time
from kerbflow.operators.aggregates import latest_per_key
from kerbflow.operators.joins import lookup_join
from kerbflow.operators.messages import route_messages, to_messages
from kerbflow.operators.skew import HotKeys, find_hot_keys
from kerbflow.operators.timeline import Timeline, last_known, max_before, lag_struct
from kerbflow.records.sensors import (
    SPACE_FIELDS,
    decode_readings,
    lookup_sensors,
    peek_reading_time,
    decode_timed_readings,
    to_update_rows,
)
from kerbflow.schemas import FREE, MESSAGE_SCHEMA, OCCUPIED, SENSOR_TOPIC, TABLE_SCHEMAS
from kerbflow.session import cached
from kerbflow.sinks.batches import BatchFolder
from kerbflow.sinks.keyed import KeyedTable, UpdateTarget
from kerbflow.sources.tables import Table
from kerbflow.sources.topics import Source, Topic
from kerbflow.streaming.runner import ALLOWED_LATENESS, StreamRunner, with_watermark

# (pattern, target topic) pairs. A pattern must match the entire device topic name.
ROUTES = (("sensors*", SENSOR_TOPIC),)

REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"
STATE_CHANGE_SCHEMA = "seq long, parking_space_id long, state string, vehicle_id long, updated_at string, previous_state string"
AVAILABILITY_SCHEMA = "parking_lot_id long, spaces long, occupied_spaces long, free_spaces long, unclear_spaces long"
BURST_KEYS = ("sensor_id", "started_at")
BURST_SCHEMA = (
    "sensor_id string, started_at timestamp, ended_at timestamp,"
    " messages long, in_messages long, out_messages long"
)


def start_routing(
    runner: StreamRunner,
    devices: Source,
    get_topic: Callable[[str], Topic],
    rules: Sequence[tuple[str, str]] = ROUTES,
) -> StreamingQuery:
    """Route device messages to their target topics, keyed by the original device topic name."""
    targets = {name: get_topic(name) for _, name in rules}

    def process_batch(batch: DataFrame, token: str) -> None:
        for name, target in targets.items():
            target.publish(batch.where(F.col("topic") == name), token)

    return runner.consume(
        "routing", devices, partial(route_messages, rules=rules), process_batch
    )


def space_states(
    messages: DataFrame, sensors: DataFrame, hot_keys: HotKeys = HotKeys()
) -> DataFrame:
    """Return one message per reading from an active sensor, keyed by parking space, without validation."""
    enriched = lookup_sensors(decode_readings(messages), sensors, hot_keys)
    fields = ["vehicle_id", "state", F.col("created_text").alias("updated_at")]
    return to_messages(enriched, "parking_space_id", fields)


def start_space_states(
    runner: StreamRunner, readings: Source, sensors: Table, target: Topic
) -> StreamingQuery:
    """Publish :func:`space_states`, re-reading the sensors table for each micro-batch.

    Readings from hot sensors are spread across several tasks. Spark's own skew handling only applies
    once a partition reaches hundreds of megabytes and is several times larger than the others.
    """

    def process_batch(batch: DataFrame, token: str) -> None:
        hot_keys = find_hot_keys(batch, ["sensor_id"], decode_readings)
        target.publish(space_states(batch, sensors.read(), hot_keys), token)

    return runner.consume(
        "space_states",
        readings,
        lambda messages: messages.select("seq", "msg_value"),
        process_batch,
    )


def start_space_envelopes(
    runner: StreamRunner, states: Source, target: Topic, rejects: BatchFolder
) -> StreamingQuery:
    """Wrap each state message's key and value in a schema envelope, and quarantine messages that fail.

    Each batch is read once per output rather than cached, because enveloped messages are many
    times larger than they are in the source topic.
    """
    reason = F.when(F.col("key").isNull(), "bad_key").when(
        F.col("value").isNull(), "bad_value"
    )
    envelope_columns = {"key": wrap_key("msg_key"), "value": wrap_value("msg_value")}

    def process_batch(batch: DataFrame, token: str) -> None:
        rows = batch.withColumn("reason", reason)
        valid = rows.where(F.col("reason").isNull())
        target.publish(
            valid.withColumns({"msg_key": F.col("key"), "msg_value": F.col("value")}),
            token,
        )
        rejects.append(rows.where(F.col("reason").isNotNull()), token)

    return runner.consume(
        "space_envelopes",
        states,
        lambda messages: messages.withColumns(envelope_columns),
        process_batch,
    )


def open_space_table(
    spark: SparkSession, path: str, by_event_time: bool = False
) -> KeyedTable:
    """Open a parking spaces table that keeps the latest row per space, by arrival order or by event time."""
    order = ["updated_at", "seq"] if by_event_time else ["seq"]
    return KeyedTable(
        spark, path, f"{TABLE_SCHEMAS['parking_spaces']}, seq long", ["id"], order
    )


def load_spaces(table: KeyedTable, parking_spaces: DataFrame) -> KeyedTable:
    """Run the initial load of a spaces table. Rows get a null log position, which sorts before any message's."""
    missing_columns = [
        name for name in table.schema.names if name not in parking_spaces.columns
    ]
    table.replace(
        parking_spaces.withColumns(dict.fromkeys(missing_columns, F.lit(None))), "load"
    )
    return table


def start_space_updates(
    runner: StreamRunner, envelopes: Source, target: UpdateTarget, rejects: BatchFolder
) -> StreamingQuery:
    """Apply enveloped updates to existing spaces, and quarantine invalid updates."""
    target.require()

    def process_batch(batch: DataFrame, token: str) -> None:
        with _quarantine_rejects(batch, rejects, token) as valid:
            target.update(valid.select("id", *SPACE_FIELDS, "seq"), token)

    return runner.consume("space_updates", envelopes, to_update_rows, process_batch)


def open_space_table_with_provenance(spark: SparkSession, path: str) -> KeyedTable:
    """Open a parking spaces table that tracks each row's source record and keeps the latest row by log time."""
    schema = f"{TABLE_SCHEMAS['parking_spaces']}, source_partition int, source_offset long, log_time timestamp"
    return KeyedTable(
        spark, path, schema, ["id"], ["log_time", "source_partition", "source_offset"]
    )


def start_reading_updates(
    runner: StreamRunner,
    readings: Source,
    sensors: Table,
    table: KeyedTable,
    rejects: BatchFolder,
) -> StreamingQuery:
    """Apply a partitioned sensor topic directly to the spaces table, and quarantine invalid readings.

    ``table`` must come from :func:`open_space_table_with_provenance`. A space's two sensors may write
    to different partitions. Because the table stores each row's log time, a lagging partition never
    overwrites a newer update, regardless of batch boundaries.
    """
    table.require()

    def prepare(messages: DataFrame) -> DataFrame:
        renames = {
            "partition": "source_partition",
            "offset": "source_offset",
            "created_at": "updated_at",
        }
        return (
            decode_readings(messages)
            .withColumnsRenamed(renames)
            .withColumn("reason", F.col("fault.reason"))
        )

    def process_batch(batch: DataFrame, token: str) -> None:
        with _quarantine_rejects(batch, rejects, token) as valid:
            enriched = lookup_sensors(
                valid, sensors.read().dropna(subset=["parking_space_id"])
            )
            table.update(
                enriched.select(
                    F.col("parking_space_id").alias("id"), *SPACE_FIELDS, *table.order
                ),
                token,
            )

    return runner.consume("reading_updates", readings, prepare, process_batch)


@contextmanager
def _quarantine_rejects(
    batch: DataFrame, rejects: BatchFolder, token: str
) -> Iterator[DataFrame]:
    """Write rows with a ``reason`` to ``rejects`` and yield the valid rows, cached without their raw key and value."""
    is_invalid = F.col("reason").isNotNull()
    with cached(
        batch.withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")}
        )
    ) as rows:
        rejects.append(rows.where(is_invalid), token)
        yield rows.where(~is_invalid)


def state_changes(updates: DataFrame, last_states: DataFrame) -> DataFrame:
    """Return updates whose state or vehicle differs from the space's previous row, which may be in ``last_states``."""
    rows = updates.withColumn("fresh", F.lit(True)).unionByName(
        last_states, allowMissingColumns=True
    )
    with_previous = Timeline.of(rows, ["parking_space_id"], ["seq"]).add(
        before=lag_struct("state", "vehicle_id")
    )
    is_unchanged = F.col("before").eqNullSafe(F.struct("state", "vehicle_id"))
    changes = with_previous.rows.where(F.col("fresh") & ~is_unchanged)
    return changes.withColumn("previous_state", F.col("before.state"))


def start_state_changes(
    runner: StreamRunner, readings: Source, sensors: Table, output: BatchFolder
) -> StreamingQuery:
    """Emit only readings that change a space's state or vehicle, dropping heartbeats and duplicates."""
    job = "state_changes"
    last_states = KeyedTable(
        runner.spark,
        runner.folder(job, "last_states"),
        "parking_space_id long, seq long, state string, vehicle_id long",
        ["parking_space_id"],
        order=["seq"],
    )

    def process_batch(batch: DataFrame, token: str) -> None:
        enriched = lookup_sensors(
            batch, sensors.read().dropna(subset=["parking_space_id"])
        )
        with cached(enriched.drop("sensor_id")) as updates:
            output.append(
                state_changes(updates, last_states.read(among=updates)), token
            )
            last_states.upsert(updates, token)

    def prepare(messages: DataFrame) -> DataFrame:
        with_state = decode_readings(messages).dropna(subset=["state"])
        return with_state.select(
            "seq",
            "sensor_id",
            "state",
            "vehicle_id",
            F.col("created_text").alias("updated_at"),
        )

    return runner.consume(job, readings, prepare, process_batch)


def count_spaces(parking_spaces: DataFrame, reported_states: DataFrame) -> DataFrame:
    """Count each lot's spaces by state, using the reported state and falling back to the stored one."""
    spaces = parking_spaces.dropna(subset=["parking_lot_id"]).withColumnRenamed(
        "id", "parking_space_id"
    )
    current = lookup_join(
        spaces, reported_states, "parking_space_id", ["reported"], "left"
    )
    state = F.coalesce("reported", "state")
    counts = current.groupBy("parking_lot_id").agg(
        F.count("*").alias("spaces"),
        F.count_if(state == OCCUPIED).alias("occupied_spaces"),
        F.count_if(state == FREE).alias("free_spaces"),
    )
    return counts.withColumn(
        "unclear_spaces",
        F.col("spaces") - F.col("occupied_spaces") - F.col("free_spaces"),
    )


def start_availability(
    runner: StreamRunner,
    readings: Source,
    sensors: Table,
    parking_spaces: Table,
    table: KeyedTable,
) -> StreamingQuery:
    """Maintain free and occupied space counts per lot. Each batch recomputes only the affected lots."""
    job = "availability"
    reported_states = KeyedTable(
        runner.spark,
        runner.folder(job, "reported"),
        "id long, reported string, seq long",
        ["id"],
        order=["seq"],
    )

    def process_batch(batch: DataFrame, token: str) -> None:
        enriched = lookup_sensors(
            batch, sensors.read().dropna(subset=["parking_space_id"])
        )
        with cached(
            enriched.withColumnsRenamed({"parking_space_id": "id", "state": "reported"})
        ) as updates:
            reported_states.upsert(updates, token)
            all_spaces = parking_spaces.read()
            affected_lots = (
                all_spaces.join(updates.select("id").distinct(), "id")
                .select("parking_lot_id")
                .distinct()
            )
            with cached(
                all_spaces.join(affected_lots, "parking_lot_id", "left_semi")
            ) as affected_spaces:
                table.upsert(
                    count_spaces(
                        affected_spaces, reported_states.read(among=affected_spaces)
                    ),
                    token,
                )

    def prepare(messages: DataFrame) -> DataFrame:
        return (
            decode_timed_readings(messages)
            .dropna(subset=["state"])
            .select("seq", "sensor_id", "state")
        )

    if not table.exists():
        table.replace(
            count_spaces(parking_spaces.read(), reported_states.read()), "load"
        )
    return runner.consume(job, readings, prepare, process_batch)


def find_bursts(readings: DataFrame, gap: timedelta, min_messages: int) -> DataFrame:
    """Return each sensor's sessions of at least ``min_messages`` consecutive messages at most ``gap`` apart.

    Works on batch and streaming DataFrames. Spark merges sessions within each task before the
    shuffle, so a hot sensor shuffles only a few rows.
    """
    sessions = readings.groupBy(
        "sensor_id",
        F.session_window("created_at", f"{duration_micros(gap)} microseconds"),
    )
    bursts = sessions.agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("messages"),
        F.count_if(F.col("state") == OCCUPIED).alias("in_messages"),
        F.count_if(F.col("state") == FREE).alias("out_messages"),
    )
    return bursts.where(F.col("messages") >= min_messages).drop("session_window")


def merge_sessions(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each sensor's sessions that are at most ``gap`` apart. ``runs`` has the burst columns plus ``part``."""
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    timeline = Timeline.of(
        runs.withColumns({"start": start, "end": end}),
        ["sensor_id"],
        ["start", "end", "part"],
    )
    is_new_session = F.coalesce(
        F.col("start") > F.col("reach") + duration_micros(gap), F.lit(True)
    )
    sessionized = timeline.add(reach=max_before("end")).add(
        run=last_known(F.when(is_new_session, F.col("start")))
    )
    return (
        sessionized.rows.groupBy("sensor_id", "run")
        .agg(*_session_aggregates())
        .drop("run")
    )


def start_bursts(
    runner: StreamRunner,
    readings: Source,
    runs: KeyedTable,
    gap: timedelta = timedelta(seconds=60),
) -> StreamingQuery:
    """Maintain a table of message sessions per sensor. Late messages can always extend or merge sessions.

    Each batch rewrites only the affected sessions. A session merged into an earlier one remains as a
    tombstone with zero messages. :func:`read_bursts` returns the sessions with enough messages.
    """
    event_time = F.col("created_at")

    def process_batch(batch: DataFrame, token: str) -> None:
        single_message_sessions = batch.withColumns(
            {
                "started_at": event_time,
                "ended_at": event_time,
                "messages": F.lit(1),
                "in_messages": F.col("state").eqNullSafe(OCCUPIED).cast("int"),
                "out_messages": F.col("state").eqNullSafe(FREE).cast("int"),
            }
        )
        # Messages in the same gap-sized time bucket share a session, so pre-aggregating reduces a hot sensor to few rows.
        buckets = single_message_sessions.groupBy(
            "sensor_id", time_bucket(event_time, gap).alias("stretch")
        ).agg(*_session_aggregates())
        with cached(buckets.drop("stretch")) as new_sessions:
            min_start_micros = new_sessions.agg(
                F.unix_micros(F.min("started_at"))
            ).first()[0]
            may_merge = F.col("ended_at") >= expiry_time(
                F.timestamp_micros(F.lit(min_start_micros)), -gap
            )
            stored_sessions = runs.read(among=new_sessions.select("sensor_id")).where(
                may_merge & (F.col("messages") > 0)
            )
            combined = new_sessions.withColumn("part", F.lit(0)).unionByName(
                stored_sessions.withColumn("part", F.lit(1))
            )
            merged = merge_sessions(combined, gap)
            tombstones = stored_sessions.withColumns(
                dict.fromkeys(["messages", "in_messages", "out_messages"], F.lit(0))
            )
            runs.upsert(
                latest_per_key(
                    merged.unionByName(tombstones), BURST_KEYS, ["messages"]
                ),
                token,
            )

    return runner.start(
        "bursts",
        decode_timed_readings(readings.stream()).select(
            "sensor_id", "state", "created_at"
        ),
        process_batch,
    )


def read_bursts(runs: KeyedTable, min_messages: int = 10) -> DataFrame:
    return runs.read().where(F.col("messages") >= min_messages)


def start_finalized_bursts(
    runner: StreamRunner,
    readings: Source,
    table: KeyedTable,
    gap: timedelta = timedelta(seconds=60),
    min_messages: int = 10,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write each burst once the watermark (delayed by ``lateness``) closes its session, then evict its state."""
    messages = readings.stream()
    timed_readings = decode_timed_readings(messages).select(
        "sensor_id", "state", "created_at"
    )
    watermarked = with_watermark(
        timed_readings, "created_at", lateness, messages.select(peek_reading_time())
    )
    return runner.start(
        "closing_bursts", find_bursts(watermarked, gap, min_messages), table.upsert
    )


def _session_aggregates() -> list[Column]:
    counts = [
        F.sum(name).alias(name) for name in ("messages", "in_messages", "out_messages")
    ]
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *counts,
    ]
