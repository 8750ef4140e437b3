"""Alerts for tracked vehicles, built by joining the activity topic with the vehicle change topic.

:func:`start_alerts` keeps little state and drops late messages. :func:`start_lossless_alerts` accepts
arbitrarily late messages by storing history in Parquet, either in full or for a retention period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import (
    epoch_micros,
    duration_micros,
    time_bucket,
    clamp_to_arrival,
    expiry_time,
)
from kerbflow.operators.joins import as_of_join, interval_join, deduplicate_unmatched
from kerbflow.operators.messages import to_messages
from kerbflow.records.activities import (
    activity_clock,
    decode_activities,
    timed_activities,
)
from kerbflow.records.vehicles import (
    EDITED_VERSION_SCHEMA,
    VERSION_LOOKBACK,
    VersionRule,
)
from kerbflow.schemas import ALERT_MESSAGE
from kerbflow.session import cached
from kerbflow.sinks.batches import BatchFolder, conform_to_schema
from kerbflow.sinks.ranges import RangePartitionedTable
from kerbflow.sources.topics import Source, Topic
from kerbflow.streaming.backlog import Backlog
from kerbflow.streaming.runner import ALLOWED_LATENESS, StreamRunner, with_watermark
from kerbflow.streaming.salts import SALT_REVIEW_INTERVAL, SaltTable
from kerbflow.streaming.settling import FinalizationRule, ResultFinalizer

# How far an idle vehicle topic may lag behind the activities before its watermark is advanced anyway.
MAX_INPUT_LAG = timedelta(days=3)

VERSION_PAIR_SCHEMA = (
    "activity_seq long, version_seq long, activity_log_id long, vehicle_id long, event_time timestamp,"
    " updated_at timestamp, license_plate string, is_tracked boolean, owner_id long"
)
LATEST_VERSION_ALERT_SCHEMA = (
    "seq long, activity_log_id long, vehicle_id long, license_plate string, parking_lot_id long,"
    " event_time timestamp, activity_type string, owner_id long"
)
_MOVEMENT_SCHEMA = "seq long, activity_log_id long, activity_type string, vehicle_id long, parking_lot_id long, event_time timestamp"
_KEYS = ("vehicle_id", "id")
_ROW_IDS = ("seq", "version_seq")


def join_with_versions(
    activities: DataFrame,
    versions: DataFrame,
    how: str,
    horizon: timedelta = VERSION_LOOKBACK,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Batch-join each activity to every version of its vehicle within the preceding ``horizon``."""
    return interval_join(
        activities,
        versions,
        _KEYS,
        ("event_time", "updated_at"),
        _ROW_IDS,
        horizon,
        how,
        also=extra_condition,
    )


def join_version_streams(
    activities: DataFrame,
    vehicles: DataFrame,
    salts: SaltTable,
    how: str,
    lateness: timedelta = ALLOWED_LATENESS,
    patience: timedelta | None = MAX_INPUT_LAG,
) -> DataFrame:
    """Apply :func:`join_with_versions` as a stream-stream join, evicting state as both watermarks advance.

    A message never advances a watermark past its own arrival time. The vehicle watermark advances with
    every version and heartbeat, and trails the activities by at most ``patience``, so state stays bounded
    when no vehicle is updated. For inner joins, rows that cannot match are kept out of the state store.
    """
    rule = salts.rule
    one_second = timedelta(seconds=1)

    def add_watermark(
        df: DataFrame, time_col: str, watermark_col: str, clock_df: DataFrame
    ) -> DataFrame:
        # Shift by one second: Spark's initial watermark is the epoch, so a row at the epoch would be dropped as late.
        shifted_df = df.withColumn(watermark_col, expiry_time(time_col, one_second))
        return with_watermark(
            shifted_df,
            watermark_col,
            lateness,
            clock_df.select(expiry_time("clock", one_second)),
        )

    activity_clock_df = activities.select(activity_clock().alias("clock"))
    vehicle_clock_df = rule.with_clock(vehicles).select("clock")
    if patience is not None:
        vehicle_clock_df = vehicle_clock_df.union(
            activity_clock_df.select(expiry_time("clock", -patience))
        )
    activity_df = timed_activities(activities).where(
        F.col("vehicle_id").isNotNull() | F.lit(how != "inner")
    )
    activity_df, version_df = salts.spread(activity_df, rule.versions(vehicles))
    within_horizon = F.unix_micros("event_time") - F.unix_micros(
        "updated_at"
    ) <= duration_micros(rule.horizon)
    joined_df = interval_join(
        add_watermark(
            activity_df.drop("arrived_at"),
            "event_time",
            "activity_clock",
            activity_clock_df,
        ),
        add_watermark(
            version_df.drop("version_arrived_at"),
            "count_from",
            "version_clock",
            vehicle_clock_df,
        ),
        _KEYS,
        ("activity_clock", "version_clock"),
        _ROW_IDS,
        rule.horizon,
        how,
        also=(F.col("salt") == F.col("version_salt")) & within_horizon,
    )
    return joined_df.drop(
        "activity_clock", "version_clock", "count_from", "salt", "version_salt"
    )


def start_alerts(
    runner: StreamRunner,
    activities: Source,
    vehicles: Source,
    target: Topic,
    horizon: timedelta = VERSION_LOOKBACK,
    lateness: timedelta = ALLOWED_LATENESS,
    version_time: Column | str = "updated_at",
    hot_vehicles: Sequence[int] = (),
    backfill_until: datetime | None = None,
    patience: timedelta | None = MAX_INPUT_LAG,
    review_every: timedelta = SALT_REVIEW_INTERVAL,
) -> StreamingQuery:
    """Publish an alert for each activity and each tracked version of its vehicle within ``horizon``.

    Untracking a vehicle does not suppress alerts from older versions; see :func:`start_latest_version_alerts`.
    Hot keys are detected and salted at runtime; ``hot_vehicles`` lists any that are known in advance. If the
    vehicle topic has heartbeats, pass ``patience=None`` so that the job waits out a change capture outage.

    Messages already in the topics on first start form the backlog and are never treated as late. A batch
    join backfills their alerts, and the stream receives only the backlog messages that can still match an
    on-time message. The rest are parsed once and stay out of the state store. ``backfill_until`` overrides
    the cutover time between backfill and streaming.
    """
    job = "alerts"
    rule = VersionRule(horizon, version_time, only_tracked=True)
    activity_backlog = Backlog(
        runner,
        job,
        "activities",
        activities,
        lambda df: df.withColumn("clock", activity_clock()),
    )
    vehicle_backlog = Backlog(runner, job, "vehicles", vehicles, rule.with_clock)

    def compute_initial_watermark() -> int:
        vehicle_clock = (
            vehicle_backlog.newest
            if patience is None
            else max(
                vehicle_backlog.newest,
                activity_backlog.newest - duration_micros(patience),
            )
        )
        return (
            epoch_micros(backfill_until)
            if backfill_until
            else min(activity_backlog.newest, vehicle_clock) - duration_micros(lateness)
        )

    cutover = runner.remember(job, "cutover", compute_initial_watermark)

    def backfill(token: str) -> None:
        before_cutover = F.unix_micros("event_time") < cutover
        vehicle_df = vehicle_backlog.read()
        vehicle_backlog.hand_over(
            rule.decoded(vehicle_df).where(
                F.unix_micros("updated_at") + duration_micros(horizon) >= cutover
            ),
            token,
        )
        pending_raw_cols = {
            name: F.when(~before_cutover, F.col(name))
            for name in ("msg_key", "msg_value")
        }
        activity_df = (
            decode_activities(activity_backlog.read())
            .drop("fault")
            .withColumns(pending_raw_cols)
        )
        joined_df = join_with_versions(
            activity_df, rule.versions(vehicle_df), "left", horizon, before_cutover
        )
        with cached(
            joined_df.where(F.col("id").isNotNull() | ~before_cutover)
        ) as result_df:
            activity_backlog.hand_over(result_df.where(~before_cutover), token)
            target.publish(to_alert_messages(result_df.where(before_cutover)), token)

    if activity_backlog or vehicle_backlog:
        runner.once(job, "backfill", backfill)
    salts = SaltTable(runner, job, activities, vehicles, rule, review_every)
    salts.review(hot_vehicles, first_since=max(0, cutover))

    def process_batch(batch_df: DataFrame, token: str) -> None:
        target.publish(batch_df, token)
        salts.review_if_due()

    joined_df = join_version_streams(
        activity_backlog.stream(),
        vehicle_backlog.stream(),
        salts,
        "inner",
        lateness,
        patience,
    )
    return runner.start(job, to_alert_messages(joined_df), process_batch)


def start_lossless_alerts(
    runner: StreamRunner,
    activities: Source,
    vehicles: Source,
    target: Topic,
    horizon: timedelta = VERSION_LOOKBACK,
    version_time: Column | str = "updated_at",
    history: timedelta | None = None,
    before_1970: bool = False,
) -> StreamingQuery:
    """Publish the same alerts as :func:`start_alerts` exactly once, however late either message arrives.

    Each micro-batch emits its new matches using two batch joins: its activities with all versions, and its
    versions with previously stored activities. Results are therefore independent of batch boundaries and
    restarts. Both history tables are range-partitioned by time, so a batch reads only the ranges it can
    match, and Spark splits any skewed vehicle key per batch. The state store is not used.

    ``history`` is the retention period; without it both tables grow indefinitely. With it, older rows are
    evicted, and an alert is guaranteed if its activity is at most ``history`` older than the latest activity
    when the second message of the pair arrives. Only activities advance the retention cutoff, with event
    times clamped to arrival time. An idle vehicle topic therefore does not delay eviction, and a
    future-dated message does not trigger it early.

    Negative timestamps are accepted only with ``before_1970``, which suits topics written only by change capture.
    """
    job = "lossless_alerts"
    rule = VersionRule(
        horizon, version_time, only_tracked=True, before_1970=before_1970
    )
    activity_history = RangePartitionedTable(
        runner.spark, runner.folder(job, "activities"), _MOVEMENT_SCHEMA, ["event_time"]
    )
    version_history = RangePartitionedTable(
        runner.spark,
        runner.folder(job, "versions"),
        EDITED_VERSION_SCHEMA,
        ["updated_at"],
    )
    is_activity = F.col("event_time").isNotNull()
    horizon_micros = duration_micros(horizon)

    def find_new_matches(
        events_df: DataFrame, activity_df: DataFrame, version_df: DataFrame
    ) -> DataFrame:
        join_inputs = [(activity_df, version_df)]
        if activity_history.exists():
            time_col = F.coalesce("event_time", "updated_at")
            by_bucket = events_df.groupBy(
                is_activity, time_bucket(time_col, max(horizon, VERSION_LOOKBACK))
            )
            bucket_bounds = by_bucket.agg(
                F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
            ).collect()
            version_ranges = [
                (start - horizon_micros, end)
                for is_activity_bucket, _, start, end in bucket_bounds
                if is_activity_bucket
            ]
            activity_ranges = [
                (start, end + horizon_micros)
                for is_activity_bucket, _, start, end in bucket_bounds
                if not is_activity_bucket
            ]
            join_inputs = [
                (
                    activity_df,
                    version_df.union(version_history.read_between(version_ranges)),
                ),
                (activity_history.read_between(activity_ranges), version_df),
            ]
        return reduce(
            DataFrame.union,
            [join_with_versions(*inputs, "inner", horizon) for inputs in join_inputs],
        )

    def get_retention_cutoff(events_df: DataFrame) -> int | None:
        if history is None:
            return None
        max_event_time = events_df.agg(
            F.unix_micros(F.max(clamp_to_arrival("event_time")))
        ).first()[0]
        return (
            None
            if max_event_time is None
            else max_event_time - duration_micros(history)
        )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as events_df:
            activity_df = conform_to_schema(
                events_df.where(is_activity), activity_history.schema
            )
            version_df = conform_to_schema(
                events_df.where(~is_activity), version_history.schema
            )
            # A retried batch that is already in the history has been published and would now join with itself.
            if not activity_history.has(token):
                target.publish(
                    to_alert_messages(
                        find_new_matches(events_df, activity_df, version_df)
                    ),
                    token,
                )
            cutoff = get_retention_cutoff(events_df)
            activity_history.slide(activity_df, token, cutoff)
            version_history.slide(
                version_df, token, None if cutoff is None else cutoff - horizon_micros
            )

    activity_stream = timed_activities(activities.stream(), before_1970).dropna(
        subset=["vehicle_id"]
    )
    return runner.start(
        job,
        activity_stream.unionByName(
            rule.versions(vehicles.stream()), allowMissingColumns=True
        ),
        process_batch,
    )


def to_alert_messages(joined_df: DataFrame) -> DataFrame:
    return to_messages(
        joined_df.withColumnRenamed("event_time", "timestamp"),
        "activity_log_id",
        ALERT_MESSAGE.names,
    )


def start_version_pairs(
    runner: StreamRunner,
    activities: Source,
    vehicles: Source,
    output: BatchFolder,
    horizon: timedelta = VERSION_LOOKBACK,
    lateness: timedelta = ALLOWED_LATENESS,
    hot_vehicles: Sequence[int] = (),
    patience: timedelta | None = MAX_INPUT_LAG,
    review_every: timedelta = SALT_REVIEW_INTERVAL,
) -> StreamingQuery:
    """Left-join activities to versions, appending matches immediately and unmatched rows once the watermark passes.

    After a restart, Spark emits unmatched activities only once both inputs have advanced again.
    Pass ``patience=None`` for rate-limited replays, where the vehicle topic may be lagging rather than idle.
    """
    job = "version_pairs"
    salts = SaltTable(
        runner, job, activities, vehicles, VersionRule(horizon), review_every
    )
    salts.review(hot_vehicles)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if salts.copies_activities:
            # Cache because deduplication reads the batch twice, and the stateful join must run only once.
            with cached(batch_df) as cached_df:
                output.append(deduplicate_unmatched(cached_df, "version_seq"), token)
        else:
            output.append(batch_df, token)
        salts.review_if_due()

    joined_df = join_version_streams(
        activities.stream(), vehicles.stream(), salts, "left", lateness, patience
    )
    return runner.start(
        job, joined_df.withColumnRenamed("seq", "activity_seq"), process_batch
    )


def finalize_version_pairs(activities: Source, output: BatchFolder) -> DataFrame:
    """Return the rows written so far plus the activities still awaiting a match. Call at end of input."""
    written_df = output.read()
    activity_df = timed_activities(activities.snapshot()).withColumnRenamed(
        "seq", "activity_seq"
    )
    pending_df = activity_df.join(written_df, "activity_seq", "left_anti")
    return conform_to_schema(
        written_df.unionByName(pending_df, allowMissingColumns=True), output.schema
    )


def judge_by_latest_version(events: DataFrame, horizon: timedelta) -> DataFrame:
    """Return activities whose latest vehicle version as of the event time is tracked and within ``horizon``."""
    activity_df = events.where(F.col("input") == "activities").select(
        "seq",
        "activity_log_id",
        "vehicle_id",
        "parking_lot_id",
        "event_time",
        "activity_type",
    )
    version_df = events.where(F.col("input") == "vehicles").select(
        "seq", "vehicle_id", "event_time", "license_plate", "is_tracked", "owner_id"
    )
    joined_df = as_of_join(
        activity_df,
        version_df,
        ["vehicle_id"],
        ("event_time", "event_time"),
        ("seq", "seq"),
        "version",
    )
    within_horizon = F.col("event_time") <= expiry_time("version.event_time", horizon)
    return joined_df.where(F.col("version.is_tracked") & within_horizon).select(
        *activity_df.columns,
        "version.license_plate",
        "version.owner_id",
        F.col("event_time").alias("due"),
    )


def start_latest_version_alerts(
    runner: StreamRunner,
    activities: Source,
    vehicles: Source,
    output: BatchFolder,
    horizon: timedelta = VERSION_LOOKBACK,
    lateness: timedelta = ALLOWED_LATENESS,
) -> tuple[StreamingQuery, ResultFinalizer]:
    """Emit at most one alert per activity, using only the latest version, so untracking a vehicle stops its alerts."""
    job = "latest_version_alerts"
    rule = FinalizationRule(
        inputs=("activities", "vehicles"),
        fields=(
            "vehicle_id long, activity_log_id long, parking_lot_id long, activity_type string,"
            " license_plate string, is_tracked boolean, owner_id long"
        ),
        decide=partial(judge_by_latest_version, horizon=horizon),
        due=F.when(F.col("input") == "activities", F.col("event_time")),
    )
    activity_df = timed_activities(activities.stream()).dropna(subset=["vehicle_id"])
    # Heartbeats have no vehicle ID, so they match nothing, but they advance the watermark so results can be finalized.
    version_df = VersionRule(horizon).decoded(vehicles.stream())
    update_df = version_df.withColumnsRenamed(
        {"id": "vehicle_id", "updated_at": "event_time"}
    ).select(
        "seq",
        "arrived_at",
        "vehicle_id",
        "event_time",
        "license_plate",
        "is_tracked",
        "owner_id",
    )
    events_df = activity_df.withColumns(
        {"input": F.lit("activities"), "expires": F.col("event_time")}
    ).unionByName(
        update_df.withColumns(
            {"input": F.lit("vehicles"), "expires": expiry_time("event_time", horizon)}
        ),
        allowMissingColumns=True,
    )
    finalizer = ResultFinalizer(runner, job, rule, output, lateness)
    return runner.start(job, events_df, finalizer.handle), finalizer
