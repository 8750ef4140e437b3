"""A Parquet table range-partitioned by key, so the cost of a batch depends only on the ranges it touches."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from kerbflow.operators.skew import SAMPLE_SEED, SAMPLES_PER_SPLIT
from kerbflow.operators.timeline import find_range_index
from kerbflow.sinks.batches import conform_to_schema, consume, empty_dataframe
from kerbflow.storage import Journal, StoragePath

# Session config: the target size of a key range. A range is split once it exceeds twice this size.
RANGE_BYTES_CONF = "spark.kerbflow.rangeBytes"
DEFAULT_RANGE_BYTES = 32 << 20

VERSION_COLUMN = "_version"
_RANGE_COLUMN = "key_range"

# A value of the first key column. Timestamps are represented as epoch microseconds.
Key = int | str


class KeyRange(NamedTuple):
    """Keys from ``low`` up to the next range. ``parts`` maps the range's folders, oldest first, to sizes in bytes."""

    low: Key | None
    parts: dict[str, int]


class RangePartitionedTable:
    """A table that writes each batch as one partitioned write, adding a folder to every affected key range.

    When a range has more than ``compact_every`` folders, the newest ones are compacted. A folder is
    eligible only once half its size has been appended after it, so bytes written scale with the batches
    rather than the table, and untouched ranges are never rewritten. A batch is committed when the new
    folder list is recorded, and a batch with an already committed token is skipped. Only one job may
    write at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.compact_every = compact_every
        self.folder = StoragePath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._versions = Journal(self.folder / "_versions")
        self._is_timed = isinstance(self.schema[self.keys[0]].dataType, TimestampType)
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def exists(self) -> bool:
        return self._versions.next_number() > 0

    def has(self, token: str) -> bool:
        return self._versions.has(token)

    def ranges(self) -> list[KeyRange]:
        return [KeyRange(*entry) for entry in self._versions.last([[None, {}]])]

    def read_between(self, spans: Sequence[tuple[Key, Key]]) -> DataFrame:
        """Read rows whose first key is in any ``(min, max)`` span. Rows between spans may also be returned."""
        if not spans:
            return empty_dataframe(self.spark, self.schema)
        return (
            self._scan(get_range_folders(find_overlapping_ranges(self.ranges(), spans)))
            .where(self._within(spans))
            .drop(VERSION_COLUMN)
        )

    def append(
        self, df: DataFrame, token: str, retention_filter: Column | None = None
    ) -> None:
        """Append a batch. Any compaction it triggers drops rows that do not match ``retention_filter``."""
        self._commit(df, self.ranges(), token, retention_filter)

    def slide(self, df: DataFrame, token: str, min_key: Key | None) -> None:
        """Append a batch and, if ``min_key`` is given, expire rows whose first key is null or below it.

        Ranges entirely below ``min_key`` are dropped without being read. In the range that contains it,
        expired rows remain until their folder is next compacted, so expiry causes no extra writes.
        """
        if min_key is None:
            return self.append(df, token)
        ranges = self.ranges()
        retention_filter = F.col(self.keys[0]) >= self._literal(min_key)
        first, *rest = ranges[bisect_right(_get_range_bounds(ranges), min_key) :]
        self._commit(
            df.where(retention_filter),
            [KeyRange(None, first.parts), *rest],
            token,
            retention_filter,
        )

    def replace(self, df: DataFrame, token: str) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, [KeyRange(None, {})], token)

    def replaced_folders(self) -> list[StoragePath]:
        """List unreferenced folders for the storage retention job. Call this only when no job is writing."""
        all_folders = {
            f"{batch}/{part}"
            for batch in self.folder.names()
            for part in (self.folder / batch).names()
        }
        return [
            self.folder / folder
            for folder in sorted(all_folders - get_range_folders(self.ranges()))
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches. The default implementation returns them unchanged."""
        return df

    def _commit(
        self,
        df: DataFrame,
        ranges: list[KeyRange],
        token: str,
        retention_filter: Column | None = None,
    ) -> None:
        if self.has(token):
            return consume(df)
        version = self._versions.next_number()
        previous_folders = get_range_folders(self.ranges())
        versioned_df = conform_to_schema(df, self.schema).withColumn(
            VERSION_COLUMN, F.lit(version).cast("long")
        )
        appended_ranges = ranges = self._write(
            versioned_df, ranges, f"{version:012d}-added", token
        )
        limit = int(self.spark.conf.get(RANGE_BYTES_CONF, str(DEFAULT_RANGE_BYTES)))
        if to_compact := {
            folder
            for key_range in ranges
            for folder in self._due(key_range, previous_folders, limit)
        }:
            split_points = self._cuts(ranges, to_compact, limit)
            remaining = [
                KeyRange(
                    low, {name: parts[name] for name in parts if name not in to_compact}
                )
                for low, parts in ranges
            ]
            ranges = [
                remaining[0],
                *sorted(
                    [*remaining[1:], *[KeyRange(point, {}) for point in split_points]]
                ),
            ]
            compacted_df = self._merged(self._scan(to_compact)).where(
                F.lit(True) if retention_filter is None else retention_filter
            )
            ranges = self._write(compacted_df, ranges, f"{version:012d}-merged", token)
        self._versions.add(token, ranges)
        self._remove(
            get_range_folders(appended_ranges)
            - previous_folders
            - get_range_folders(ranges)
        )
        if replaced := previous_folders - get_range_folders(ranges):
            # Defer deleting the folders just replaced, because in-flight readers may still need them.
            self._remove(self._replaced)
            self._replaced = replaced

    def _write(
        self, df: DataFrame, ranges: list[KeyRange], prefix: str, token: str
    ) -> list[KeyRange]:
        name = f"{prefix}-{uuid.uuid4().hex[:12]}-{token}"
        target = self.folder / name
        partitioned_df = df.withColumn(_RANGE_COLUMN, self._range_number(ranges))
        if len(ranges) > 1:
            partitioned_df = partitioned_df.hint("rebalance", _RANGE_COLUMN)
        partitioned_df.sortWithinPartitions(
            _RANGE_COLUMN, *self.keys
        ).write.partitionBy(_RANGE_COLUMN).parquet(target.path)
        updated_ranges = list(ranges)
        for part in target.names():
            index = int(part.partition("=")[2])
            low, parts = updated_ranges[index]
            updated_ranges[index] = KeyRange(
                low, {**parts, f"{name}/{part}": (target / part).size()}
            )
            self._written.add(f"{name}/{part}")
        if updated_ranges == ranges:
            target.remove()
        return updated_ranges

    def _due(
        self, key_range: KeyRange, committed_folders: set[str], limit: int
    ) -> list[str]:
        """Select a range's folders to compact. An oversized range is split only when all are selected."""
        folders = list(key_range.parts)
        remaining_bytes = sum(key_range.parts.values())
        is_oversized = remaining_bytes > 2 * limit
        has_too_many_folders = len(folders) > self.compact_every
        for index, folder in enumerate(
            folders if has_too_many_folders else folders[:is_oversized]
        ):
            remaining_bytes -= key_range.parts[folder]
            if key_range.parts[folder] <= 2 * remaining_bytes or (
                index == 0 and folder not in committed_folders
            ):
                return folders[index:]
        return []

    def _cuts(
        self, ranges: list[KeyRange], to_compact: set[str], limit: int
    ) -> set[Key]:
        """Choose split points for oversized ranges being fully rewritten, sampling a fixed number of keys per split."""
        oversized = [
            key_range
            for key_range in ranges
            if to_compact.issuperset(key_range.parts)
            and sum(key_range.parts.values()) > 2 * limit
        ]
        if not oversized:
            return set()
        keys_df = self._scan(get_range_folders(oversized)).select(self._key()).dropna()
        num_splits = (
            sum(sum(key_range.parts.values()) for key_range in oversized) // limit
        )
        fraction = min(1.0, num_splits * SAMPLES_PER_SPLIT / max(1, keys_df.count()))
        sample = sorted(
            key for (key,) in keys_df.sample(fraction, SAMPLE_SEED).collect()
        )
        split_points = {
            sample[len(sample) * i // num_splits]
            for i in range(1, num_splits)
            if sample
        }
        bounds = _get_range_bounds(ranges)
        oversized_lows = {key_range.low for key_range in oversized}
        return {
            point
            for point in split_points - oversized_lows
            if ranges[bisect_right(bounds, point)].low in oversized_lows
        }

    def _remove(self, folders: set[str]) -> None:
        """Delete the given folders, skipping any that this run did not write."""
        owned_folders = folders & self._written
        self._written -= owned_folders
        active_batches = {folder.partition("/")[0] for folder in self._written}
        for folder in owned_folders:
            batch = folder.partition("/")[0]
            (self.folder / (folder if batch in active_batches else batch)).remove()

    def _scan(self, folders: set[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, LongType())])
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder.path}/{name}" for name in sorted(folders)]
        )

    def _key(self) -> Column:
        return F.unix_micros(self.keys[0]) if self._is_timed else F.col(self.keys[0])

    def _literal(self, key: Key) -> Column:
        return F.timestamp_micros(F.lit(key)) if self._is_timed else F.lit(key)

    def _range_number(self, ranges: list[KeyRange]) -> Column:
        bounds = _get_range_bounds(ranges)
        if not bounds:
            return F.lit(0)
        return find_range_index(
            bounds, self._key(), "string" if isinstance(bounds[0], str) else "long"
        )

    def _within(self, spans: Sequence[tuple[Key, Key]]) -> Column:
        """Build a predicate for data skipping on the sorted Parquet files. This is only a read optimization."""
        endpoints = list(chain(*spans))
        return (
            F.col(self.keys[0]).between(
                self._literal(min(endpoints)), self._literal(max(endpoints))
            )
            if endpoints
            else F.lit(False)
        )


def _get_range_bounds(ranges: Sequence[KeyRange]) -> list[Key]:
    return [key_range.low for key_range in ranges[1:]]


def get_range_folders(ranges: Iterable[KeyRange]) -> set[str]:
    return {folder for key_range in ranges for folder in key_range.parts}


def find_overlapping_ranges(
    ranges: Sequence[KeyRange], spans: Iterable[tuple[Key, Key]]
) -> list[KeyRange]:
    bounds = _get_range_bounds(ranges)
    indices_per_span = (
        range(bisect_right(bounds, low), bisect_right(bounds, high) + 1)
        for low, high in spans
    )
    return [ranges[index] for index in sorted(set(chain(*indices_per_span)))]
