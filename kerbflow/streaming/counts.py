"""Running traffic counts, and the job that serves counts as key-value hashes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import duration_micros
from kerbflow.operators.aggregates import category_indicators, windowed_sums
from kerbflow.operators.messages import to_messages
from kerbflow.records.activities import (
    activity_clock,
    decode_activities,
    is_entry,
    is_exit,
)
from kerbflow.records.vehicles import lookup_vehicles
from kerbflow.schemas import MOTOR_TYPES, VEHICLE_TYPES
from kerbflow.session import cached
from kerbflow.sinks.hashes import HashStore, write_hashes
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sources.tables import Table
from kerbflow.sources.topics import Source, Topic
from kerbflow.streaming.runner import (
    ALLOWED_LATENESS,
    StreamRunner,
    batch_seq,
    with_watermark,
)

HOURLY_KEYSPACE = "parking_lot_vehicle"
VISIT_KEYSPACE = "parking_lot"

# Both composite keys lead with the time column, so a batch touches only the most recent key ranges.
LOT_HOUR_KEYS = ("hour_start", "parking_lot_id", "direction")
LOT_HOUR_SCHEMA = (
    "parking_lot_id long, hour_start timestamp, direction string,"
    " car long, motorbike long, truck long, bicycle long, other_type long"
)
LOT_WINDOW_KEYS = ("window_start", "parking_lot_id")
LOT_WINDOW_SCHEMA = (
    "parking_lot_id long, window_start timestamp, window_end timestamp,"
    " entries long, exits long, net_inflow long"
)


def get_countable_activities(
    messages: DataFrame, before_1970: bool = False
) -> DataFrame:
    activities = decode_activities(messages, before_1970).dropna(
        subset=["vehicle_id", "event_time"]
    )
    return activities.select(
        "seq",
        "arrived_at",
        "vehicle_id",
        "parking_lot_id",
        "activity_type",
        "event_time",
    )


def count_by_hour(
    activities: DataFrame, vehicles: DataFrame, types: Sequence[str] = MOTOR_TYPES
) -> DataFrame:
    """Count activities of registered vehicles per hour, with one column per vehicle type.

    Vehicles of other types are not counted, but still produce a row for their hour.
    """
    enriched_df = lookup_vehicles(activities, vehicles, ["vehicle_type"])
    return windowed_sums(
        enriched_df, "event_time", category_indicators("vehicle_type", types)
    )


def start_hourly_counts(
    runner: StreamRunner,
    activities: Source,
    vehicles: Table,
    target: Topic,
    types: Sequence[str] = MOTOR_TYPES,
    before_1970: bool = False,
) -> StreamingQuery:
    """Publish the counts for all hours after each batch. Late messages are never dropped.

    Each batch is joined to a fresh snapshot of ``vehicles``, aggregated and added to the stored totals.
    Negative timestamps are accepted only with ``before_1970``, which suits a topic written only by change capture.
    """
    job = "hourly_counts"
    schema = ", ".join(
        ["window_start timestamp", *[f"`{name}` long" for name in types]]
    )
    totals_table = KeyedTable(
        runner.spark, runner.folder(job, "totals"), schema, ["window_start"]
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        combined_df = count_by_hour(batch_df, vehicles.read(), types).unionByName(
            totals_table.read()
        )
        totals_table.replace(
            combined_df.groupBy("window_start").agg(
                *[F.sum(name).alias(name) for name in types]
            ),
            token,
        )
        target.publish(
            to_messages(totals_table.read(), "window_start", types, batch_seq()), token
        )

    stream = get_countable_activities(activities.stream(), before_1970).select(
        "vehicle_id", "event_time"
    )
    return runner.start(job, stream, process_batch)


def start_closing_hourly_counts(
    runner: StreamRunner,
    activities: Source,
    vehicles: Table,
    target: Topic,
    types: Sequence[str] = MOTOR_TYPES,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Publish only the hourly windows that a batch changed, and evict each window ``lateness`` after it ends.

    Each batch is joined to a fresh snapshot of ``vehicles`` and added to the stored open windows; a
    stream-static join would not refresh a Parquet table. Event times are clamped to arrival time when
    advancing the watermark, so a future-dated message cannot close a window early.
    """
    job = "closing_hourly_counts"
    state_table = open_hours(runner, types)
    window_start = F.col("window_start")
    measures = category_indicators("vehicle_type", types)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        state_df = state_table.read()
        max_event_time = state_df.agg(F.unix_micros(F.max("clock"))).first()[0]
        delta_df = lookup_vehicles(batch_df, vehicles.read(), ["vehicle_type"]).select(
            F.date_trunc("hour", "event_time").alias("window_start"),
            *[measure.alias(name) for name, measure in measures.items()],
            F.least("event_time", "arrived_at").alias("clock"),
            F.lit(True).alias("changed"),
        )
        combined_df = delta_df.unionByName(state_df.withColumn("changed", F.lit(False)))
        if max_event_time is not None:
            combined_df = combined_df.where(
                F.unix_micros(window_start)
                + duration_micros(timedelta(hours=1) + lateness)
                >= max_event_time
            )
        sum_exprs = [F.sum(name).alias(name) for name in types]
        max_exprs = [F.max(name).alias(name) for name in ("clock", "changed")]
        state_table.replace(
            combined_df.groupBy(window_start).agg(*sum_exprs, *max_exprs), token
        )
        # Publish from the table rather than the batch, so that a retry sends the same counts.
        target.publish(
            to_messages(
                state_table.read().where("changed"), window_start, types, batch_seq()
            ),
            token,
        )

    stream = get_countable_activities(activities.stream()).select(
        "vehicle_id", "event_time", "arrived_at"
    )
    return runner.start(job, stream, process_batch)


def open_hours(runner: StreamRunner, types: Sequence[str] = MOTOR_TYPES) -> KeyedTable:
    """Return the only state of :func:`start_closing_hourly_counts`: the windows open at the start of its last batch."""
    count_fields = ", ".join(f"`{name}` long" for name in types)
    schema = f"window_start timestamp, {count_fields}, clock timestamp, changed boolean"
    return KeyedTable(
        runner.spark,
        runner.folder("closing_hourly_counts", "open_hours"),
        schema,
        ["window_start"],
    )


def increment_counts(
    table: KeyedTable, measures: Sequence[str], counts_df: DataFrame, token: str
) -> None:
    """Add a batch's ``measures`` to the stored rows with the same keys. Idempotent across batch retries."""
    group_cols = [name for name in counts_df.columns if name not in measures]
    with cached(counts_df) as delta_df:
        combined_df = delta_df.unionByName(table.read(among=delta_df))
        table.upsert(
            combined_df.groupBy(group_cols).agg(
                *[F.sum(name).alias(name) for name in measures]
            ),
            token,
        )


def start_lot_hour_counts(
    runner: StreamRunner, activities: Source, vehicles: Table, table: KeyedTable
) -> StreamingQuery:
    """Maintain counts by lot, hour and direction, with a column per known vehicle type and one for all others.

    Each batch is joined to a fresh snapshot of ``vehicles``, aggregated and added to the affected rows.
    The table is the only state, so late messages are never dropped.
    """
    direction = F.when(is_entry(), "in").when(is_exit(), "out").otherwise("other")
    measures = category_indicators("vehicle_type", VEHICLE_TYPES)
    measures["other_type"] = 1 - sum(measures.values())

    def process_batch(batch_df: DataFrame, token: str) -> None:
        enriched_df = lookup_vehicles(
            batch_df, vehicles.read(), ["vehicle_type"]
        ).withColumn("direction", direction)
        counts_df = windowed_sums(
            enriched_df, "event_time", measures, by=["parking_lot_id", "direction"]
        )
        increment_counts(
            table,
            list(measures),
            counts_df.withColumnRenamed("window_start", "hour_start"),
            token,
        )

    stream = get_countable_activities(activities.stream()).dropna(
        subset=["parking_lot_id"]
    )
    return runner.start("lot_hour_counts", stream, process_batch)


def visit_counts(
    activities: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Count activities per lot, optionally filtered to the given activity ``types``."""
    visits_df = activities.dropna(subset=["parking_lot_id"])
    if types is not None:
        visits_df = visits_df.where(F.col("activity_type").isin(*types))
    return visits_df.groupBy("parking_lot_id").agg(F.count("*").alias("visit_count"))


def start_visit_counts(
    runner: StreamRunner,
    activities: Source,
    target: Topic,
    types: Sequence[str] | None = None,
) -> StreamingQuery:
    """Publish a lot's visit count whenever it increases."""
    counts_df = visit_counts(decode_activities(activities.stream()), types)
    messages = to_messages(counts_df, "parking_lot_id", counts_df.columns, batch_seq())
    return runner.write_topic("visit_counts", messages, target, "update")


def sliding_traffic(activity_df: DataFrame, length: str, step: str) -> DataFrame:
    """Count batch or streaming entries and exits per lot and sliding window, as ``LOT_WINDOW_SCHEMA`` rows."""
    windowed_df = activity_df.groupBy(
        "parking_lot_id", F.window("event_time", length, step)
    ).agg(F.count_if(is_entry()).alias("entries"), F.count_if(is_exit()).alias("exits"))
    window_bounds = {
        "window_start": F.col("window.start"),
        "window_end": F.col("window.end"),
    }
    return windowed_df.withColumns(
        {**window_bounds, "net_inflow": F.col("entries") - F.col("exits")}
    ).drop("window")


def start_sliding_traffic(
    runner: StreamRunner,
    activities: Source,
    table: KeyedTable,
    length: str = "1 hour",
    step: str = "15 minutes",
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Maintain entry and exit counts per lot over sliding windows.

    By default, each batch is added to the affected rows, so late messages are counted and the state store
    is not used. With ``lateness``, Spark keeps open windows in the state store and drops messages that
    fall behind the watermark.
    """
    messages = activities.stream()
    activity_df = (
        decode_activities(messages)
        .select("parking_lot_id", "activity_type", "event_time")
        .dropna()
    )
    activity_df = activity_df.where(is_entry() | is_exit())
    if lateness is not None:
        watermarked_df = with_watermark(
            activity_df, "event_time", lateness, messages.select(activity_clock())
        )
        return runner.start(
            "sliding_traffic",
            sliding_traffic(watermarked_df, length, step),
            table.upsert,
            "update",
        )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        increment_counts(
            table,
            ("entries", "exits", "net_inflow"),
            sliding_traffic(batch_df, length, step),
            token,
        )

    return runner.start("sliding_traffic", activity_df, process_batch)


def start_serving(
    runner: StreamRunner, counts: Source, keyspace: str, store: HashStore
) -> StreamingQuery:
    """Upsert the latest value of each field published for a key into the hash ``<keyspace>:<key>``."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        write_hashes(batch_df, keyspace, store, token)

    return runner.consume(
        f"serve_{keyspace}", counts, lambda messages: messages, process_batch
    )
