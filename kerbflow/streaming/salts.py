"""Adaptive salting of hot vehicle keys in a stream-stream join, including keys that become hot after startup.

The salt determines which partition holds a row's state, so rows already in state cannot be
re-salted. Instead, a vehicle's salt width (its number of salts) applies to an event-time range: a
*step* increases it from a time that the watermark has not yet reached. Each row on the skewed side
gets one salt from its range, and rows on the other side are replicated to every salt they can match.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import MICROS_PER_SECOND, expiry_time
from kerbflow.operators.joins import REPLICA_COUNT_COL
from kerbflow.operators.skew import (
    find_hot_keys,
    hash_literal_keys,
    key_hash,
    get_min_rows_per_split,
)
from kerbflow.records.activities import activity_clock, timed_activities
from kerbflow.records.vehicles import EDITED_VERSION_SCHEMA, VersionRule
from kerbflow.session import get_shuffle_partitions
from kerbflow.sinks.batches import BatchFolder
from kerbflow.sources.topics import Source
from kerbflow.storage import Journal, StoragePath
from kerbflow.streaming.runner import StreamRunner

# How often a running job checks for new hot keys.
SALT_REVIEW_INTERVAL = timedelta(minutes=5)

# Starting at ``since``, the skewed ``side`` also uses salts in [``low``, ``width``) for the vehicle with this ``hash``.
_SALT_STEP_SCHEMA = "side string, hash long, since long, low int, width int"
_ACTIVITIES, _VERSIONS = "activities", "versions"


class SaltTable:
    """Stores a job's salt widths in a table that is joined to its stream and appended to between batches.

    Versions stay in join state for the full horizon, under the salts they were first assigned. A step on
    the activities side therefore also stores the vehicle's unexpired versions, which the stream replays
    under the new salts.
    """

    def __init__(
        self,
        runner: StreamRunner,
        job: str,
        activities: Source,
        vehicles: Source,
        rule: VersionRule,
        review_interval: timedelta = SALT_REVIEW_INTERVAL,
    ):
        self.runner = runner
        self.activities = activities
        self.vehicles = vehicles
        self.rule = rule
        self.review_every = review_interval
        self._reviewed = time.monotonic()
        self._reviews = Journal(
            StoragePath(runner.spark, runner.folder(job, "reviews"))
        )
        self._stored = BatchFolder(
            runner.spark,
            runner.folder(job, "salts"),
            f"{_SALT_STEP_SCHEMA}, {EDITED_VERSION_SCHEMA}",
        )
        self._stored.folder.make_folder()
        self.widths: dict[tuple[str, int], int] = {}
        if self._stored.folder.names():
            max_widths_df = (
                self._stored.read().groupBy("side", "hash").agg(F.max("width"))
            )
            self.widths = {
                (side, hash_value): width
                for side, hash_value, width in max_widths_df.collect()
            }

    @property
    def copies_activities(self) -> bool:
        return any(side == _VERSIONS for side, _ in self.widths)

    def review(
        self, expected_hot_keys: Sequence[int] = (), first_since: int | None = None
    ) -> None:
        """Increase the salt width of hot keys detected since the last review, and of ``expected_hot_keys``.

        Call this before starting the stream. The first review scans all messages, or those that arrived at
        or after ``first_since`` (epoch microseconds). Each step at least doubles the width, which keeps the
        number of steps per vehicle small.
        """
        spark = self.runner.spark
        reviewed_until = self._reviews.last()
        since = first_since if reviewed_until is None else reviewed_until
        activities_df = self.activities.snapshot(since)
        changes_df = self.vehicles.snapshot(since)
        max_arrival_expr = F.unix_micros(
            F.least(F.max("arrived_at"), F.current_timestamp())
        )
        arrivals_df = activities_df.select("arrived_at").union(
            changes_df.select("arrived_at")
        )
        max_arrival, message_count = arrivals_df.agg(
            max_arrival_expr, F.count("*")
        ).first()
        expected_hashes = hash_literal_keys(
            spark,
            [[F.lit(vehicle_id).cast("long")] for vehicle_id in expected_hot_keys],
        )
        target_widths = {
            _ACTIVITIES: dict.fromkeys(expected_hashes, get_shuffle_partitions(spark))
        }
        if message_count > get_min_rows_per_split(spark):
            target_widths[_ACTIVITIES] |= find_hot_keys(
                activities_df, ["vehicle_id"], timed_activities
            ).pieces
            target_widths[_VERSIONS] = find_hot_keys(
                changes_df, ["id"], self.rule.versions
            ).pieces
        for side, widths in target_widths.items():
            increased_widths = {
                hash_value: width
                for hash_value, width in widths.items()
                if width >= 2 * self._width(side, hash_value)
            }
            if increased_widths:
                self._add_steps(side, increased_widths, is_first=reviewed_until is None)
        self._reviews.add("review", max_arrival if message_count else since or 0)
        self._reviewed = time.monotonic()

    def review_if_due(self) -> None:
        """Run a review if the review interval has elapsed. Call this at the end of a batch.

        An ``availableNow`` job would not read the newly replicated versions, so it waits until its next start.
        """
        if (
            self.runner.interval
            and time.monotonic() - self._reviewed >= self.review_every.total_seconds()
        ):
            self.review()

    def spread(
        self, activities: DataFrame, versions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``salt`` to activities, and the matching ``version_salt`` and a ``count_from`` time to versions."""
        if not self.widths and not self.runner.interval:
            # Nothing is salted in this run, but the checkpoint requires the same sources and columns on every start.
            unsalted_df = versions.union(self._stored.stream().select(versions.columns))
            version_defaults = {
                "count_from": F.col("updated_at"),
                "version_salt": F.lit(0).cast("long"),
            }
            activity_defaults = {
                REPLICA_COUNT_COL: F.lit(1),
                "salt": F.lit(0).cast("long"),
            }
            return activities.withColumns(activity_defaults), unsalted_df.withColumns(
                version_defaults
            )
        # A stream only picks up new files in a static table if the table is cached and then refreshed.
        stored_df = (
            self._stored.read().cache() if self.runner.interval else self._stored.read()
        )
        step_struct = F.struct("side", "since", "low", "width")
        steps_df = (
            stored_df.where(F.col("id").isNull())
            .groupBy("hash")
            .agg(F.collect_list(step_struct).alias("steps"))
        )

        def join_steps(df: DataFrame, key_col: str) -> DataFrame:
            return df.join(steps_df, key_hash([key_col]) == F.col("hash"), "left").drop(
                "hash"
            )

        def get_salt_width(side: str, time_col: str) -> Column:
            active_steps = F.filter(
                "steps",
                lambda step: (step["side"] == side)
                & (step["since"] <= F.unix_micros(time_col)),
            )
            return F.coalesce(F.array_max(active_steps["width"]), F.lit(1))

        def compute_salt(id_col: str, side: str, time_col: str) -> Column:
            return F.pmod(F.xxhash64(id_col), get_salt_width(side, time_col))

        def combine_salts(activity_salt: Column, version_salt: Column) -> Column:
            return F.shiftleft(activity_salt.cast("long"), 32) + version_salt

        replica_index = F.col("copy")
        salted_activities_df = (
            join_steps(activities, "vehicle_id")
            .withColumn(REPLICA_COUNT_COL, get_salt_width(_VERSIONS, "event_time"))
            .withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.col(REPLICA_COUNT_COL) - 1))
            )
            .withColumn(
                "salt",
                combine_salts(
                    compute_salt("seq", _ACTIVITIES, "event_time"), replica_index
                ),
            )
        )
        salted_versions_df = (
            join_steps(self._by_step(join_steps(versions, "id"), stored_df), "id")
            .withColumn("copy", F.explode(F.sequence("low", F.col("width") - 1)))
            .withColumn(
                "version_salt",
                combine_salts(
                    replica_index, compute_salt("version_seq", _VERSIONS, "updated_at")
                ),
            )
            .withColumn(
                "count_from", F.greatest("updated_at", F.timestamp_micros("since"))
            )
        )
        return salted_activities_df.drop("steps", "copy"), salted_versions_df.select(
            *versions.columns, "count_from", "version_salt"
        )

    def _by_step(self, versions: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return one row per version and activities-side step, preferring the step's stored copy over the topic's."""
        initial_step = F.struct(*map(F.lit, (_ACTIVITIES, 0, 0, 1))).cast(
            versions.schema["steps"].dataType.elementType
        )
        later_steps = F.filter("steps", lambda step: step["side"] == _ACTIVITIES)
        exploded_df = versions.select(
            "*",
            F.inline(F.array_prepend(F.coalesce(later_steps, F.array()), initial_step)),
        ).drop("steps")
        new_df = exploded_df.join(
            stored_df, ["id", "version_seq", "version_arrived_at", "low"], "left_anti"
        )
        return new_df.unionByName(
            self._stored.stream().dropna(subset=["id"]).drop("hash"),
            allowMissingColumns=True,
        )

    def _width(self, side: str, hash_value: int) -> int:
        return self.widths.get((side, hash_value), 1)

    def _add_steps(self, side: str, widths: dict[int, int], is_first: bool) -> None:
        spark = self.runner.spark
        since = 0 if is_first else self._first_safe_time(side, list(widths))
        step_records = [
            {
                "side": side,
                "hash": hash_value,
                "since": since,
                "low": self._width(side, hash_value),
                "width": width,
            }
            for hash_value, width in widths.items()
        ]
        steps_df = spark.createDataFrame(pa.Table.from_pylist(step_records))
        is_unexpired = (
            F.unix_micros(expiry_time("updated_at", self.rule.horizon)) >= since
        )
        replay_df = self.rule.versions(self.vehicles.snapshot()).where(
            is_unexpired & F.lit(side == _ACTIVITIES and not is_first)
        )
        version_copies_df = replay_df.join(steps_df, key_hash(["id"]) == F.col("hash"))
        self._stored.append(
            steps_df.unionByName(version_copies_df, allowMissingColumns=True),
            uuid.uuid4().hex,
        )
        spark.catalog.refreshByPath(self._stored.folder.path)
        self.widths |= {
            (side, hash_value): width for hash_value, width in widths.items()
        }

    def _first_safe_time(self, side: str, hashes: list[int]) -> int:
        """Return the earliest safe start time for a new step, in epoch microseconds.

        Newly replicated versions must be ahead of the watermark, and salted versions must be later than
        all activities that were not replicated.
        """
        messages = self.activities.snapshot()
        if side == _ACTIVITIES:
            event_times_df = messages.select(activity_clock().alias("event_time"))
        else:
            event_times_df = (
                timed_activities(messages)
                .where(key_hash(["vehicle_id"]).isin(hashes))
                .select("event_time")
            )
        return (
            event_times_df.agg(F.unix_micros(F.max("event_time"))).first()[0] or 0
        ) + MICROS_PER_SECOND
