"""Lookup, interval and as-of joins of events with dimension tables and versioned records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import time_bucket, expiry_time
from kerbflow.operators.skew import HotKeys
from kerbflow.operators.timeline import Timeline, as_long, last_known

# Column holding the number of replicas of an event in a salted join.
REPLICA_COUNT_COL = "_copies"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "inner",
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Add ``columns`` from the row of ``lookup_df`` whose ``id`` equals ``key``.

    The lookup table is projected first, so its other columns are not shuffled and cannot cause name
    collisions. There is no broadcast hint: Spark broadcasts the table if it is small, and otherwise
    adaptive query execution (AQE) splits skewed partitions. Stateful streams run without AQE and
    pass ``hot`` keys to salt instead, as may any job that wants to handle skew up front. Salting
    requires a ``seq`` column in ``df``.
    """
    projected = lookup_df.select(F.col("id").alias(key), *columns)
    if not hot:
        return df.join(projected, key, how)
    salted = df.withColumn("_salt", hot.salt([key], "seq"))
    replicated = projected.withColumn(
        "_salt", hot.every_salt([_align_key_type(key, df, key)])
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def interval_join(
    events: DataFrame,
    versions: DataFrame,
    keys: tuple[str, str],
    times: tuple[str, str],
    row_ids: tuple[str, str],
    within: timedelta,
    how: str = "left",
    hot_events: HotKeys = HotKeys(),
    hot_versions: HotKeys = HotKeys(),
    also: Column | None = None,
) -> DataFrame:
    """Join each event to every version of its key at most ``within`` before it, bounds inclusive.

    ``keys``, ``times`` and ``row_ids`` each name a column of ``events`` and one of ``versions``.
    On watermarked streams the time bound lets Spark evict old state. A key that is hot on one side
    is salted across several state partitions, and the other side's rows are replicated to each.
    Batch inputs are also joined on time buckets, so that a long history adds no comparisons.
    ``also`` is an additional join condition. Streams whose hot keys change use it to supply their own
    salts, with a salt count per event-time bucket; see :mod:`kerbflow.streaming.salts`.

    In a left join, each replica of an event can be unmatched independently. On a stream with
    ``hot_versions``, pass every micro-batch through :func:`deduplicate_unmatched`.
    """
    (event_key, version_key), (event_time, version_time) = keys, times
    condition = (F.col(event_key) == F.col(version_key)) & F.col(event_time).between(
        F.col(version_time), expiry_time(version_time, within)
    )
    if also is not None:
        condition &= also
    if not events.isStreaming and within:
        first_bucket = time_bucket(version_time, within)
        versions = versions.withColumn(
            "_stretch", F.explode(F.array(first_bucket, first_bucket + 1))
        )
        condition &= time_bucket(event_time, within) == F.col("_stretch")
    if hot_events:
        events = events.withColumn(
            "_event_salt", hot_events.salt([event_key], row_ids[0])
        )
        replica_salts = hot_events.every_salt(
            [_align_key_type(version_key, events, event_key)]
        )
        versions = versions.withColumn("_event_copy", replica_salts)
        condition &= F.col("_event_salt") == F.col("_event_copy")
    if hot_versions:
        versions = versions.withColumn(
            "_version_salt", hot_versions.salt([version_key], row_ids[1])
        )
        replica_salts = hot_versions.every_salt(
            [_align_key_type(event_key, versions, version_key)]
        )
        events = events.withColumn("_version_copy", replica_salts)
        condition &= F.col("_version_salt") == F.col("_version_copy")
        if how != "inner":
            events = events.withColumn(
                REPLICA_COUNT_COL,
                hot_versions.piece_count(
                    [_align_key_type(event_key, versions, version_key)]
                ),
            )
    joined = events.join(versions, condition, how)
    joined = joined.drop(
        "_stretch", "_event_salt", "_event_copy", "_version_salt", "_version_copy"
    )
    return joined if joined.isStreaming else deduplicate_unmatched(joined, row_ids[1])


def deduplicate_unmatched(joined: DataFrame, version_id: str) -> DataFrame:
    """Keep one null-padded row for each event with no matching replica, and drop those of matched events.

    A stream emits all unmatched replicas of an event in the same micro-batch, so they can be counted per batch.
    """
    if REPLICA_COUNT_COL not in joined.columns:
        return joined
    is_unmatched_replica = F.col(version_id).isNull() & (F.col(REPLICA_COUNT_COL) > 1)
    unmatched = (
        joined.where(is_unmatched_replica)
        .groupBy(joined.columns)
        .count()
        .where(F.col("count") >= F.col(REPLICA_COUNT_COL))
    )
    return (
        joined.where(~is_unmatched_replica)
        .union(unmatched.drop("count"))
        .drop(REPLICA_COUNT_COL)
    )


def _align_key_type(key: str, other_df: DataFrame, other_key: str) -> Column:
    """Cast ``key`` to the type of ``other_key``.

    Hot keys are identified by their hash, which differs between 32-bit and 64-bit integers.
    """
    return F.col(key).try_cast(other_df.schema[other_key].dataType)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    row_ids: tuple[str, str],
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Add the latest version of each event's key at or before the event time, as struct column ``name``.

    With ``forward``, use the first version at or after the event. Timestamp ties are broken by the
    highest row id, or the lowest when looking forward. Events with no match, a null key or a null
    time get null. Both sides are unioned and forward-filled, so no candidate pairs are generated.
    """
    payload_cols = [column for column in versions.columns if column not in keys]

    def with_sort_keys(df: DataFrame, side: int, rank: int) -> DataFrame:
        time = as_long(df, times[side])
        row_id = F.col(row_ids[side])
        if forward:
            # Bitwise NOT reverses the sort order of longs and, unlike negation, cannot overflow.
            time = F.bitwise_not(time)
            row_id = F.bitwise_not(row_id)
        return df.withColumns({"_time": time, "_rank": F.lit(rank), "_row": row_id})

    version_rows = with_sort_keys(
        versions.dropna(subset=[*keys, times[1]]), side=1, rank=0
    ).select(*keys, "_time", "_rank", "_row", F.struct(*payload_cols).alias("_version"))
    unioned = with_sort_keys(events, side=0, rank=1).unionByName(
        version_rows, allowMissingColumns=True
    )
    timeline = Timeline.of(unioned, keys, ["_time", "_rank", "_row"])
    matched = timeline.add(**{name: last_known("_version")}).rows
    return matched.where(F.col("_rank") == 1).select(*events.columns, name)
