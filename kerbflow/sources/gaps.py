"""Gap tracking for ID sequences.

A database assigns IDs in order, but transactions can commit in any order. A row can therefore appear
behind the capture cursor, in an ID range that was empty when the cursor passed it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.timeline import Timeline, lead_struct, last_known, lag_struct

# A gap covers IDs ``low`` to ``high`` inclusive and expires at ``until`` (epoch microseconds).
GAP_SCHEMA = "low long, high long, until long"
MIN_ID = -(2**63)

# Maximum number of ID spans in a query. Beyond this, neighbouring gaps are merged into one span.
MAX_SPANS = 50


def create_gap(
    spark: SparkSession, low: int, high: int, expires_at: int | None = None
) -> DataFrame:
    """Create a single gap from ``low`` to ``high``, or an empty DataFrame if the range is empty."""
    values = [F.lit(value).cast("long") for value in (min(low, high), high, expires_at)]
    return (
        spark.range(0, int(low <= high), 1, 1)
        .select(values)
        .toDF("low", "high", "until")
    )


def compute_covering_spans(
    gaps: DataFrame, max_spans: int = MAX_SPANS
) -> list[tuple[int, int]]:
    """Return up to ``max_spans`` spans that cover the disjoint ``gaps`` and as few other IDs as possible.

    Spans are split where consecutive gaps are furthest apart, so only those boundaries are collected.
    """
    first_gaps = [
        (low, high)
        for low, high in gaps.select("low", "high").orderBy("low").take(max_spans + 1)
    ]
    if len(first_gaps) <= max_spans:
        return first_gaps
    adjacent_bounds = (
        Timeline.of(gaps, [], ["low"])
        .add(before=lag_struct("high"))
        .rows.select("before.high", "low")
        .dropna()
    )
    distance = F.col("low").cast("decimal(20)") - F.col("high")
    splits = sorted(adjacent_bounds.orderBy(distance.desc(), "low").take(max_spans - 1))
    bounds = [
        first_gaps[0][0],
        *[bound for split in splits for bound in split],
        gaps.agg(F.max("high")).first()[0],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def build_gap_predicate(gaps: DataFrame, id_column: str) -> Column | None:
    """Build an index-friendly range predicate covering all IDs in ``gaps``, or return None if there are no gaps."""
    spans = compute_covering_spans(gaps)
    return (
        reduce(Column.__or__, [F.col(id_column).between(*span) for span in spans])
        if spans
        else None
    )


def fill_gaps(
    gaps: DataFrame, df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``df`` whose ID falls in one of the disjoint ``gaps``, and the remaining gaps.

    Both inputs are unioned and ordered by ID, so each row is compared with at most one gap, regardless
    of the size or number of gaps. The inputs are read more than once and must not change between reads.
    """
    position, is_row, gap, next_event = (
        F.col(name) for name in ("at", "is_row", "gap", "then")
    )
    gap_events = gaps.select(
        F.col("low").alias("at"),
        F.lit(0).alias("is_row"),
        F.struct("high", "until").alias("gap"),
    )
    row_events = df.select(
        F.col(id_column).cast("long").alias("at"),
        F.lit(1).alias("is_row"),
        F.struct("*").alias("row"),
    )
    timeline = Timeline.of(
        gap_events.unionByName(row_events, allowMissingColumns=True),
        [],
        ["at", "is_row"],
    )
    in_gap_df = timeline.add(
        around=last_known(gap), then=lead_struct(position)
    ).rows.where(position <= F.col("around.high"))
    remaining_gaps = in_gap_df.select(
        F.try_add(position, is_row).alias("low"),
        F.when(
            next_event["at"] <= F.col("around.high"),
            F.try_subtract(next_event["at"], F.lit(1)),
        )
        .otherwise(F.col("around.high"))
        .alias("high"),
        "around.until",
    )
    return in_gap_df.where(is_row == 1).select("row.*"), remaining_gaps.where(
        F.col("low") <= F.col("high")
    )
