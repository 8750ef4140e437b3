"""Detect hot keys, which have too many rows for a single task, and salt them in joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.session import get_shuffle_partitions

# Spark config key for the minimum number of rows per split of a hot key.
MIN_ROWS_PER_SPLIT_KEY = "spark.kerbflow.minPieceRows"
DEFAULT_MIN_ROWS_PER_SPLIT = 25_000

SPLITS_PER_PARTITION = 4
SAMPLES_PER_SPLIT = 32
SAMPLE_SEED = 7


def key_hash(keys: Sequence[Column | str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def hash_literal_keys(
    spark: SparkSession, keys: Sequence[Sequence[Column]]
) -> list[int]:
    """Return the :func:`key_hash` of each key in a small list of literal keys."""
    return (
        list(spark.range(0, 1, 1, 1).select(*[key_hash(key) for key in keys]).first())
        if keys
        else []
    )


def get_min_rows_per_split(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_PER_SPLIT_KEY, str(DEFAULT_MIN_ROWS_PER_SPLIT)))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a DataFrame with skewed keys.

    Otherwise Spark reuses the aggregate's partitioning for the join, and can neither split a skewed
    partition nor detect that the aggregate is small enough to broadcast. The extra shuffle allows both.
    """
    return aggregated_df.hint("rebalance")


@dataclass(frozen=True)
class HotKeys:
    """The number of splits for each hot key, indexed by :func:`key_hash`.

    The target split size is at least a quarter of the average shuffle partition, so the number of
    splits is bounded by the number of partitions regardless of data size.
    """

    pieces: dict[int, int] = field(default_factory=dict)
    piece_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self, keys: Sequence[Column | str]) -> Column:
        return key_hash(keys).isin(list(self.pieces))

    def salt(self, keys: Sequence[Column | str], row_id: Column | str) -> Column:
        """Return the salt for a row on the skewed side of a join; always 0 for keys that are not hot."""
        return F.pmod(F.xxhash64(row_id), self.piece_count(keys)).cast("int")

    def every_salt(self, keys: Sequence[Column | str]) -> Column:
        """Replicate a row on the other side of the join once for each salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self.piece_count(keys) - 1))

    def piece_count(self, keys: Sequence[Column | str]) -> Column:
        if not self.pieces:
            return F.lit(1)
        hashes = F.array(
            *[F.lit(hash_value).cast("long") for hash_value in self.pieces]
        )
        split_counts = F.map_from_arrays(hashes, F.lit(list(self.pieces.values())))
        return F.when(self.holds(keys), split_counts[key_hash(keys)]).otherwise(1)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    decode: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> HotKeys:
    """Estimate from a sample which keys have more rows than half of an average shuffle partition.

    The estimate only affects partitioning, never results. ``decode`` turns sampled rows into rows
    with the ``keys`` columns, so that a raw log need not be parsed in full.
    """
    min_rows_per_split = get_min_rows_per_split(df.sparkSession)
    max_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_SPLIT / min_rows_per_split)
    top_key_counts = (
        decode(df.sample(fraction, SAMPLE_SEED))
        .select(key_hash(keys).alias("key"))
        .rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_splits + 1)
        .collect()
    )
    estimated_sizes = {key: count / fraction for key, count in top_key_counts}
    rows_per_split = max(
        min_rows_per_split, math.ceil(estimated_sizes.pop(None, 0) / max_splits)
    )
    split_counts = {
        key: math.ceil(size / rows_per_split)
        for key, size in estimated_sizes.items()
        if size > 2 * rows_per_split
    }
    return HotKeys(split_counts, rows_per_split)
