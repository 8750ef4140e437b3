"""A Parquet table that supports batch upserts and updates by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.aggregates import latest_per_key
from kerbflow.sinks.batches import conform_to_schema
from kerbflow.sinks.ranges import (
    VERSION_COLUMN,
    KeyRange,
    RangePartitionedTable,
    get_range_folders,
    find_overlapping_ranges,
)

# Max values of the first key column to push down as an IN filter, which lets Parquet skip pages within a range.
_MAX_LISTED_KEYS = 500
# Below this size, a full scan is faster than collecting the keys for pruning.
_PRUNED_FROM_BYTES = 1 << 20


class UpdateTarget(Protocol):
    def require(self) -> None:
        """Raise an error if the table does not exist."""

    def update(self, changes_df: DataFrame, token: str) -> None:
        """Update the given columns, including null values, on existing rows matched by key."""


class KeyedTable(RangePartitionedTable):
    """Merge-on-read table that keeps the row with the greatest ``order`` per key; the last write wins ties.

    Each batch is deduplicated on write, and reads deduplicate across batches. Lookups scan only the
    key ranges that contain the requested keys. :meth:`replace` expects one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema, keys, compact_every)
        self.order = list(order)

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys or key prefixes in ``among``."""
        ranges = self.ranges()
        total_bytes = sum(sum(key_range.parts.values()) for key_range in ranges)
        if among is None or not total_bytes:
            df = self._scan(get_range_folders(ranges))
        else:
            keys_df = among.select([key for key in self.keys if key in among.columns])
            predicate = F.lit(True)
            if total_bytes >= _PRUNED_FROM_BYTES:
                ranges, predicate = self._narrowed(ranges, keys_df)
            df = (
                self._scan(get_range_folders(ranges))
                .where(predicate)
                .join(keys_df.distinct(), keys_df.columns, "left_semi")
            )
        return conform_to_schema(
            (
                self._merged(df)
                if any(len(key_range.parts) > 1 for key_range in ranges)
                else df
            ),
            self.schema,
        )

    def unmerged(self) -> DataFrame:
        """Scan the table without deduplicating. Avoids a shuffle, but may include superseded rows."""
        return self._scan(get_range_folders(self.ranges())).drop(VERSION_COLUMN)

    def upsert(self, df: DataFrame, token: str, keep: Column | None = None) -> None:
        """Insert new keys and update existing ones. Without an ``order``, ``df`` must have one row per key.

        Rows that fail ``keep`` are dropped at their next compaction, so it must evaluate the same for all rows of a key.
        """
        self.append(self._per_key(conform_to_schema(df, self.schema)), token, keep)

    def update(self, changes_df: DataFrame, token: str) -> None:
        """Update the given columns, including null values, on existing rows. Unmatched keys are ignored."""
        self.require()
        unchanged_columns = [
            name for name in self.schema.names if name not in changes_df.columns
        ]
        self.append(
            self.read(among=changes_df)
            .select(*self.keys, *unchanged_columns)
            .join(self._per_key(changes_df), self.keys),
            token,
        )

    def _narrowed(
        self, ranges: list[KeyRange], keys_df: DataFrame
    ) -> tuple[list[KeyRange], Column]:
        """Return the ranges that overlap ``keys_df`` and a Parquet pushdown predicate. Both only reduce I/O."""
        first_key_df = keys_df.select(self.keys[0]).dropna()
        key_values = [
            key
            for (key,) in first_key_df.distinct()
            .select(self._key())
            .take(_MAX_LISTED_KEYS + 1)
        ]
        if len(key_values) <= _MAX_LISTED_KEYS:
            return find_overlapping_ranges(ranges, zip(key_values, key_values)), F.col(
                self.keys[0]
            ).isin([*map(self._literal, key_values)])
        bounds_df = first_key_df.groupBy(
            self._range_number(ranges).alias("number")
        ).agg(F.min(self._key()), F.max(self._key()))
        bounds = [(low, high) for _, low, high in bounds_df.collect()]
        return find_overlapping_ranges(ranges, bounds), self._within(bounds)

    def _per_key(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order) if self.order else df

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.order, VERSION_COLUMN])
