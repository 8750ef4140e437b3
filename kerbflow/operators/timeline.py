"""Skew-resistant window functions over each key's ordered rows.

``Window.partitionBy(vehicle)`` sends all rows of the busiest vehicle to a single task. A
:class:`Timeline` range-partitions such a hot key into slices of consecutive rows and evaluates the
window per slice. Values that cross slice boundaries (the previous row, the running sum) are computed
from one summary row per slice. Other keys are one slice each, so the rows are shuffled only once::

    timeline = Timeline.of(df, ["vehicle_id"], ["logged_at", "id"])
    timeline.add(previous=lag_struct("parking_lot_id"), visits=running_sum(F.lit(1))).rows
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from kerbflow.functions.json import collection_literal
from kerbflow.functions.times import as_column
from kerbflow.operators.skew import (
    SPLITS_PER_PARTITION,
    SAMPLE_SEED,
    SAMPLES_PER_SPLIT,
    HotKeys,
    find_hot_keys,
    hash_literal_keys,
    key_hash,
    get_min_rows_per_split,
)
from kerbflow.session import get_shuffle_partitions

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into four steps, so that it can be computed per slice.

    ``within`` evaluates it inside a slice, ``summary`` aggregates a slice to one value, ``across``
    derives the carry-over from the other slices' summaries, and ``merge`` combines the local result
    with the carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_struct(*columns: Column | str) -> WindowScan:
    """Return a struct of ``columns`` from the previous row; null for a key's first row."""
    row = F.struct(*columns)
    return WindowScan(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        merge=F.coalesce,
    )


def lead_struct(*columns: Column | str) -> WindowScan:
    """Return a struct of ``columns`` from the next row; null for a key's last row."""
    row = F.struct(*columns)
    return WindowScan(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        merge=F.coalesce,
    )


def running_sum(value: Column | str) -> WindowScan:
    """Return the cumulative sum of ``value`` through the current row, treating nulls as 0."""
    amount = F.coalesce(as_column(value), F.lit(0))
    return WindowScan(
        within=lambda window: F.sum(amount).over(_frame_through_current_row(window)),
        summary=lambda sort_key: F.sum(amount),
        across=lambda summary, window: F.sum(summary).over(
            _frame_before_current_row(window)
        ),
        merge=lambda local_sum, carry_over: local_sum
        + F.coalesce(carry_over, F.lit(0)),
    )


def max_before(value: Column | str) -> WindowScan:
    """Return the maximum non-null ``value`` over all preceding rows."""
    return WindowScan(
        within=lambda window: F.max(value).over(_frame_before_current_row(window)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _frame_before_current_row(window)
        ),
        merge=F.greatest,
    )


def last_known(value: Column | str) -> WindowScan:
    """Forward-fill ``value``: return its latest non-null value up to and including the current row."""
    value = as_column(value)
    return WindowScan(
        within=lambda window: F.last(value, True).over(
            _frame_through_current_row(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, True).over(
            _frame_before_current_row(window)
        ),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``. Build one with :meth:`of`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline, sampling ``df`` to find hot keys and their slice boundaries.

        The ``order`` columns must be integers or timestamps that uniquely identify a row within its
        key. With empty ``keys``, the whole table is one group. ``df`` is read more than once, so
        materialize it first if it is expensive to compute.
        """
        hot_keys = find_hot_keys(df, keys) if keys else _single_group_hot_keys(df)
        if hot_keys:
            sort_key = F.array(key_hash(keys), *[as_long(df, name) for name in order])
            boundaries = _sample_range_boundaries(
                df.where(hot_keys.holds(keys)), sort_key, hot_keys.piece_rows
            )
            slice_index = find_range_index(boundaries, sort_key, "array<long>")
            df = df.withColumn(
                _SLICE_COL, F.when(hot_keys.holds(keys), slice_index).otherwise(0)
            )
        return cls(df, tuple(keys), tuple(order), hot_keys)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COL)

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``; subsequent scans see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def add(self, **scans: WindowScan) -> Timeline:
        """Add one new column per scan. Successive calls share the same shuffle and sort."""
        partition_cols = (*self.keys, _SLICE_COL) if self.hot else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.frame.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if not self.hot:
            return replace(self, frame=df)

        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_edge{name}")) for name in partition_cols
        ]
        # This stays small at any data size: one row per slice and a few slices per shuffle partition.
        # Collect it eagerly so that subsequent calls do not recompute it as part of their lineage.
        carry_over = self._edges(partition_cols, scans)
        # Arrow rejects a null struct whose fields are declared non-nullable.
        carry_over = carry_over.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in carry_over.schema.toNullable()
            ]
        )
        carry_over = df.sparkSession.createDataFrame(
            carry_over.toArrow(), carry_over.schema
        )
        joined = df.join(F.broadcast(carry_over), join_condition, "left")
        merged_cols = {
            name: scan.merge(F.col(name), F.col(f"_edge{name}"))
            for name, scan in scans.items()
        }
        return replace(self, frame=joined.withColumns(merged_cols).select(df.columns))

    def _edges(
        self, partition_cols: Sequence[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        """Return one row per slice of a hot key, with each scan's carry-over from the other slices."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.frame.where(self.hot.holds(self.keys))
            .groupBy(*partition_cols)
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        return summaries.select(
            *[F.col(name).alias(f"_edge{name}") for name in partition_cols],
            *[
                scan.across(F.col(name), slice_window).alias(f"_edge{name}")
                for name, scan in scans.items()
            ],
        )


def _single_group_hot_keys(df: DataFrame) -> HotKeys:
    """Treat an unkeyed timeline as a single hot key, which is split regardless of its size."""
    spark, row_count = df.sparkSession, df.count()
    max_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    num_splits = min(
        max_splits,
        max(SPLITS_PER_PARTITION, row_count // get_min_rows_per_split(spark)),
    )
    (empty_key_hash,) = hash_literal_keys(spark, [[]])
    return HotKeys(
        {empty_key_hash: num_splits}, max(1, math.ceil(row_count / num_splits))
    )


def as_long(df: DataFrame, name: str) -> Column:
    """Return an integer or timestamp column as a long, converting timestamps to epoch microseconds."""
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return F.unix_micros(name) if is_timestamp else F.col(name).cast("long")


def _sample_range_boundaries(
    df: DataFrame, sort_key: Column, rows_per_split: int
) -> list[list[int | None]]:
    """Return ascending boundaries about ``rows_per_split`` rows apart, from a fixed number of samples per split."""
    step = min(SAMPLES_PER_SPLIT, rows_per_split)
    sample = df.sample(step / rows_per_split, SAMPLE_SEED).select(sort_key).collect()
    sorted_keys = sorted(
        (row[0] for row in sample),
        key=lambda values: [-math.inf if value is None else value for value in values],
    )
    return sorted_keys[step::step]


def find_range_index(boundaries: list, sort_key: Column, element_type: str) -> Column:
    """Count the ascending ``boundaries``, of type ``element_type``, that are <= ``sort_key``, by binary search."""
    boundary_array = collection_literal(boundaries, f"array<{element_type}>")
    strides = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(boundary_array, index + stride - 1) <= sort_key
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
