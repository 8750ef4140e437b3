"""Streaming jobs that track vehicle entries and exits at the parking lot gates."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import seconds_between, expiry_time
from kerbflow.operators.joins import as_of_join
from kerbflow.operators.timeline import Timeline, max_before
from kerbflow.records.activities import decode_activities, movements
from kerbflow.records.sensors import lookup_lots, lookup_sensors, decode_timed_readings
from kerbflow.records.vehicles import lookup_vehicles
from kerbflow.schemas import OCCUPIED
from kerbflow.session import cached
from kerbflow.sinks.batches import BatchFolder
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sources.tables import Table
from kerbflow.sources.topics import Source
from kerbflow.streaming.runner import ALLOWED_LATENESS, StreamRunner
from kerbflow.streaming.settling import FinalizationRule, ResultFinalizer

UNIQUE_ACTIVITY_SCHEMA = (
    "activity_log_id long, seq long, activity_type string, vehicle_id long, parking_lot_id long,"
    " event_time timestamp"
)
ENRICHED_ACTIVITY_SCHEMA = (
    "seq long, activity_log_id long, vehicle_id long, license_plate string, parking_lot_id long,"
    " vehicle_type string, event_time timestamp, activity_type string, owner_id long, is_tracked boolean"
)
VIOLATION_SCHEMA = (
    "seq long, vehicle_id long, parking_lot_id long, event_time timestamp, violation string,"
    " previous_lot_id long, previous_time timestamp"
)
OVERSTAY_SCHEMA = (
    "vehicle_id long, parking_lot_id long, entered_at timestamp, deadline timestamp"
)
SPACE_SEARCH_SCHEMA = (
    "seq long, vehicle_id long, parking_lot_id long, entered_at timestamp, parking_space_id long,"
    " search_seconds long"
)
_MOVEMENT_SCHEMA = "vehicle_id long, parking_lot_id long, event_time timestamp, entering boolean, seq long"
_ACTIVITY_FIELDS = (
    "seq",
    "activity_type",
    "vehicle_id",
    "parking_lot_id",
    "event_time",
)


def start_dedup(
    runner: StreamRunner, activities: Source, output: BatchFolder
) -> StreamingQuery:
    """Deduplicate activities by id, keeping the first message no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, each batch is reduced
    to the first message per id and anti-joined with a table of seen ids. Ids increase over time, so
    only a small part of that table is read.
    """
    job = "dedup"
    seen_ids = KeyedTable(
        runner.spark,
        runner.folder(job, "seen"),
        "activity_log_id long",
        ["activity_log_id"],
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        first_message = F.min_by(F.struct(*_ACTIVITY_FIELDS), "seq").alias("first")
        with cached(
            batch_df.groupBy("activity_log_id")
            .agg(first_message)
            .select("activity_log_id", "first.*")
        ) as deduped_df:
            new_df = deduped_df.join(
                seen_ids.read(among=deduped_df), "activity_log_id", "left_anti"
            )
            output.append(new_df, token)
            seen_ids.upsert(new_df, token)

    def parse_activities(messages: DataFrame) -> DataFrame:
        valid_df = decode_activities(messages).dropna(subset=["activity_log_id"])
        return valid_df.select("activity_log_id", *_ACTIVITY_FIELDS)

    return runner.consume(job, activities, parse_activities, process_batch)


def start_enrichment(
    runner: StreamRunner, activities: Source, vehicles: Table, output: BatchFolder
) -> StreamingQuery:
    """Enrich activities of registered vehicles from the vehicles table, which is re-read for each batch."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        output.append(lookup_vehicles(batch_df, vehicles.read()), token)

    stream_df = decode_activities(activities.stream()).select(
        "activity_log_id", *_ACTIVITY_FIELDS
    )
    return runner.start("enrichment", stream_df, process_batch)


class OccupancyRegister:
    """Tracks which lot each vehicle is in by storing its latest movement.

    An exit removes the vehicle from the results but is retained as a tombstone, so a late-arriving
    entry cannot add the vehicle back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, _MOVEMENT_SCHEMA, ["vehicle_id"], order=["event_time", "seq"]
        )

    def read(self, vehicles: DataFrame) -> DataFrame:
        inside_df = self.table.read().where("entering")
        entries_df = inside_df.select(
            "vehicle_id", "parking_lot_id", F.col("event_time").alias("entered_at")
        )
        return lookup_vehicles(
            entries_df, vehicles, ["license_plate", "is_tracked"], "left"
        )


def start_register(
    runner: StreamRunner, activities: Source, register: OccupancyRegister
) -> StreamingQuery:
    return runner.consume(
        "register",
        activities,
        lambda messages: movements(decode_activities(messages)),
        register.table.upsert,
    )


def find_violations(moves: DataFrame, previous_moves: DataFrame) -> DataFrame:
    """Return movements that conflict with the vehicle's previous one, which may be in ``previous_moves``.

    A movement is skipped unless its event time is later than that of every earlier arrival. Each is
    therefore compared with the latest so far. Ties go to the first arrival, which has the highest ``rank``.
    """
    combined_df = moves.withColumn("fresh", F.lit(True)).unionByName(
        previous_moves, allowMissingColumns=True
    )
    latest_move = max_before(
        F.struct("event_time", "rank", "parking_lot_id", "entering")
    )
    with_previous_df = (
        Timeline.of(combined_df, ["vehicle_id"], ["seq"]).add(before=latest_move).rows
    )
    previous = F.col("before")
    entering = F.col("entering")
    violation = (
        F.when(entering & previous["entering"], "double_entry")
        .when(~entering & ~previous["entering"], "double_exit")
        .when(
            ~entering & (F.col("parking_lot_id") != previous["parking_lot_id"]),
            "wrong_lot",
        )
    )
    classified_df = with_previous_df.where(
        F.col("fresh") & (F.col("event_time") > previous["event_time"])
    ).withColumns(
        {
            "violation": violation,
            "previous_lot_id": previous["parking_lot_id"],
            "previous_time": previous["event_time"],
        }
    )
    return classified_df.dropna(subset=["violation"])


def start_violations(
    runner: StreamRunner, activities: Source, output: BatchFolder
) -> StreamingQuery:
    """Report double entries, double exits, and exits from a different lot than the one entered."""
    job = "violations"
    last_moves = KeyedTable(
        runner.spark,
        runner.folder(job, "last_moves"),
        f"{_MOVEMENT_SCHEMA}, rank long",
        ["vehicle_id"],
        order=["event_time", "rank"],
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as moves:
            output.append(find_violations(moves, last_moves.read(among=moves)), token)
            last_moves.upsert(moves, token)

    def parse_movements(messages: DataFrame) -> DataFrame:
        return (
            movements(decode_activities(messages))
            .drop("arrived_at")
            .withColumn("rank", F.bitwise_not("seq"))
        )

    return runner.consume(job, activities, parse_movements, process_batch)


def find_overstays(moves: DataFrame, limit: timedelta) -> DataFrame:
    """Return entries with no further movement within ``limit``, once the max event time is past the deadline."""
    max_event_time = moves.agg(F.max("event_time")).scalar()
    distinct_df = moves.select(
        "vehicle_id", "event_time", "entering", "parking_lot_id"
    ).distinct()
    entries_df = distinct_df.where("entering").withColumn(
        "next_second", expiry_time("event_time", timedelta(seconds=1))
    )
    matched_df = as_of_join(
        entries_df,
        moves.select("vehicle_id", "event_time", "seq"),
        ["vehicle_id"],
        ("next_second", "event_time"),
        ("parking_lot_id", "seq"),
        "then",
        forward=True,
    )
    deadline = expiry_time("event_time", limit)
    no_move_by_deadline = F.col("then").isNull() | (F.col("then.event_time") > deadline)
    return matched_df.where(no_move_by_deadline & (deadline < max_event_time)).select(
        "vehicle_id",
        "parking_lot_id",
        F.col("event_time").alias("entered_at"),
        deadline.alias("deadline"),
        deadline.alias("due"),
    )


def start_overstays(
    runner: StreamRunner,
    activities: Source,
    output: BatchFolder,
    limit: timedelta = timedelta(hours=24),
    lateness: timedelta = ALLOWED_LATENESS,
) -> tuple[StreamingQuery, ResultFinalizer]:
    """Alert when a vehicle has no further movement within ``limit`` of an entry."""
    job = "overstays"
    rule = FinalizationRule(
        inputs=("activities",),
        fields="vehicle_id long, parking_lot_id long, entering boolean",
        decide=partial(find_overstays, limit=limit),
    )
    events = movements(decode_activities(activities.stream())).withColumns(
        {"input": F.lit("activities"), "expires": expiry_time("event_time", limit)}
    )
    finalizer = ResultFinalizer(runner, job, rule, output, lateness)
    return runner.start(job, events, finalizer.handle), finalizer


def find_searches(events: DataFrame, limit: timedelta) -> DataFrame:
    """Match each entry to the first reading that shows the vehicle parked in that lot within ``limit``."""
    join_keys = ["vehicle_id", "parking_lot_id"]
    entries_df = events.where(F.col("input") == "entries").select(
        "seq", *join_keys, "event_time"
    )
    readings_df = events.where(F.col("input") == "readings").select(
        "seq", *join_keys, "event_time", "parking_space_id"
    )
    matched_df = as_of_join(
        entries_df,
        readings_df,
        join_keys,
        ("event_time", "event_time"),
        ("seq", "seq"),
        "parked",
        forward=True,
    )
    deadline = expiry_time("event_time", limit)
    within_limit = F.col("parked.event_time") <= deadline
    return matched_df.select(
        "seq",
        *join_keys,
        F.col("event_time").alias("entered_at"),
        F.when(within_limit, F.col("parked.parking_space_id")).alias(
            "parking_space_id"
        ),
        F.when(within_limit, seconds_between("event_time", "parked.event_time")).alias(
            "search_seconds"
        ),
        deadline.alias("due"),
    )


def start_searches(
    runner: StreamRunner,
    activities: Source,
    readings: Source,
    sensors: Table,
    parking_spaces: Table,
    output: BatchFolder,
    limit: timedelta = timedelta(minutes=15),
    lateness: timedelta = ALLOWED_LATENESS,
) -> tuple[StreamingQuery, ResultFinalizer]:
    """For each entry, report where the vehicle parked and how long it searched for a space."""
    job = "searches"
    rule = FinalizationRule(
        inputs=("entries", "readings"),
        fields="vehicle_id long, parking_lot_id long, parking_space_id long",
        decide=partial(find_searches, limit=limit),
        due=F.when(F.col("input") == "entries", expiry_time("event_time", limit)),
    )
    finalizer = ResultFinalizer(runner, job, rule, output, lateness)
    entries_df = (
        movements(decode_activities(activities.stream()))
        .where("entering")
        .drop("entering")
    )
    occupied_df = (
        decode_timed_readings(readings.stream())
        .where(F.col("state") == OCCUPIED)
        .select(
            "seq",
            "arrived_at",
            "sensor_id",
            "vehicle_id",
            F.col("created_at").alias("event_time"),
        )
    )
    combined_df = entries_df.withColumn("input", F.lit("entries")).unionByName(
        occupied_df.dropna().withColumn("input", F.lit("readings")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as cached_df:
            readings_df = cached_df.where(F.col("input") == "readings").drop(
                "parking_lot_id"
            )
            enriched_df = lookup_lots(
                lookup_sensors(readings_df, sensors.read()), parking_spaces.read()
            )
            events = cached_df.where(F.col("input") == "entries").unionByName(
                enriched_df, allowMissingColumns=True
            )
            finalizer.handle(
                events.withColumn("expires", expiry_time("event_time", limit)), token
            )

    return runner.start(job, combined_df, process_batch), finalizer
