"""K-d tree sharding: byte-balanced shards, each covering a bounding box in document metadata space."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from kerbflow.llm.offsets import with_cumulative_offsets
from kerbflow.llm.text import array_literal, document_key, text_or_empty
from kerbflow.session import materialize, get_shuffle_partitions

# The tree lives on the driver and is embedded in the query plan, so its size is capped.
MAX_SHARDS = 1 << 20

# A position along a dimension is a 30-bit coordinate followed by 32 bits of the document hash. The
# hash breaks ties, so documents that share a value can still be split across shards.
_MAX_COORDINATE = (1 << 30) - 1
_POSITION_UPPER_BOUND = 1 << 62
_HISTOGRAM_BINS = 1024


def document_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class KdTree:
    """A binary tree in heap order: the root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    A document goes right if its position along ``axes[n]`` is greater than ``cuts[n]``. ``leaves``
    maps each leaf node to its shard.
    """

    coordinates: list[Column]
    axes: list[int]
    cuts: list[int]
    leaves: list[int]

    def point(self) -> Column:
        """Return a document's position along every dimension."""
        tiebreaker = F.shiftrightunsigned(F.xxhash64(document_key()), 32)
        return F.array(
            *[
                F.shiftleft(coordinate, 32) + tiebreaker
                for coordinate in self.coordinates
            ]
        )

    def node(self, point: Column) -> Column:
        """Return the leaf node that contains ``point``."""
        axes = array_literal(self.axes, "int")
        cuts = array_literal(self.cuts, "long")
        levels = F.array_repeat(F.lit(0), len(self.leaves).bit_length() - 1)
        return F.aggregate(
            levels,
            F.lit(1),
            lambda node, _: 2 * node + (point[axes[node]] > cuts[node]).cast("int"),
        )

    def shard(self, point: Column) -> Column:
        return array_literal(self.leaves, "int")[self.node(point) - len(self.leaves)]


def fit_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    shards: int | None = None,
) -> tuple[KdTree, DataFrame]:
    """Split ``docs`` at byte-weighted medians into leaves of ``target_bytes``, or into ``shards`` shards if given.

    Each node is split along its widest dimension, relative to the range of the whole corpus.
    Numeric and timestamp values keep their order. Other types are hashed, so equal values stay
    together. Nulls sort first. A node with an odd number of shards is split proportionally.
    Returns the tree and the materialized ``key, size, text_crc32, point`` DataFrame it was fitted on.
    """
    coordinates = _scale_coordinates(docs, dimensions)
    tree = KdTree(coordinates, axes=[0], cuts=[_POSITION_UPPER_BOUND], leaves=[0])
    points = materialize(
        docs.select(
            document_key().alias("key"),
            document_size().alias("size"),
            F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            tree.point().alias("point"),
        )
    )
    if shards is None:
        shards = max(
            1, math.ceil((points.agg(F.sum("size")).first()[0] or 0) / target_bytes)
        )
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )

    shard_counts = [shards]
    while max(shard_counts) > 1:
        left_counts = [(count + 1) // 2 for count in shard_counts]
        left_fractions = [
            left / count if count > 1 else None
            for left, count in zip(left_counts, shard_counts)
        ]
        node_points = points.select(
            (tree.node(F.col("point")) - len(shard_counts)).alias("node"),
            "size",
            "point",
        )
        axes, cuts = _find_level_splits(node_points, len(dimensions), left_fractions)
        leaves = [
            shard
            for first, left in zip(tree.leaves, left_counts)
            for shard in (first, first + left)
        ]
        shard_counts = [
            child
            for count, left in zip(shard_counts, left_counts)
            for child in (left, count - left)
        ]
        tree = KdTree(coordinates, tree.axes + axes, tree.cuts + cuts, leaves)
    return tree, points


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row; ``slot`` is the 0-based index in the shard.

    Rows with identical id, text and metadata are assigned together, as one document of their
    combined size. Each shard is within one such document of an even share of the bytes, so a very
    long text or a heavily duplicated row can leave other shards undersized or empty. Null text is
    treated as empty. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    tree, points = fit_tree(docs, dimensions, target_bytes, shards)
    sharded = points.select(
        "key", "size", "text_crc32", tree.shard(F.col("point")).alias("shard")
    )
    splits_per_shard = math.ceil(
        8 * get_shuffle_partitions(docs.sparkSession) / len(tree.leaves)
    )
    indexed = with_cumulative_offsets(
        sharded, ["shard"], "key", F.lit(1), splits_per_shard
    )
    return indexed.select(
        "key.doc_id", "size", "text_crc32", "shard", F.col("offset").alias("slot")
    )


def write_shards(
    docs: DataFrame, dimensions: Sequence[str], path: str, target_bytes: int = 256 << 20
) -> None:
    """Write one ``shard=N`` partition per leaf, sorted by slot. An existing ``shard`` column is overwritten."""
    tree, _ = fit_tree(docs, dimensions, target_bytes)
    slot_order = F.shiftrightunsigned(F.xxhash64(document_key()), 1)
    sharded = docs.withColumn("shard", tree.shard(tree.point())).repartitionById(
        len(tree.leaves), F.col("shard")
    )
    sharded.sortWithinPartitions("shard", slot_order).write.partitionBy(
        "shard"
    ).parquet(path)


def _scale_coordinates(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Min-max scale each dimension over the corpus to an integer from 0 to ``_MAX_COORDINATE``."""
    values = []
    for name in dimensions:
        is_ordered = isinstance(docs.schema[name].dataType, NumericType | TimestampType)
        value = (
            F.col(name)
            if is_ordered
            else F.when(F.col(name).isNotNull(), F.xxhash64(name))
        ).cast("double")
        values.append(F.when(F.abs(value) < math.inf, value / 2))
    ranges = docs.agg(
        *[F.struct(F.min(value), F.max(value)) for value in values]
    ).first()
    return [
        (
            F.coalesce(
                F.floor(
                    F.try_divide(value - F.lit(low), F.lit(high) - F.lit(low))
                    * _MAX_COORDINATE
                ),
                F.lit(0),
            )
            if low is not None
            else F.lit(0).cast("long")
        )
        for value, (low, high) in zip(values, ranges)
    ]


def _find_level_splits(
    node_points: DataFrame, num_dims: int, left_fractions: list[float | None]
) -> tuple[list[int], list[int]]:
    """Return each node's split axis and threshold, such that ``left_fractions[node]`` of its bytes go left.

    All nodes are searched at once. Each pass builds a histogram of every node's remaining range and
    narrows it to the bin containing the weighted median. This is exact after a few scans and avoids a sort.
    """
    point = F.col("point")
    extents = F.array(
        *[F.struct(F.min(point[axis]), F.max(point[axis])) for axis in range(num_dims)]
    )
    axes, cuts, pending = (
        [0] * len(left_fractions),
        [_POSITION_UPPER_BOUND] * len(left_fractions),
        {},
    )
    for node, size, bbox in (
        node_points.groupBy("node").agg(F.sum("size"), extents).collect()
    ):
        if left_fractions[node] is not None:
            axes[node] = max(
                range(num_dims),
                key=lambda axis: (bbox[axis][1] >> 32) - (bbox[axis][0] >> 32),
            )
            pending[node] = (*bbox[axes[node]], round(size * left_fractions[node]))

    positions = node_points.select(
        "node",
        "size",
        point[array_literal(axes, "int")[F.col("node")]].alias("position"),
    )
    while pending:
        ranges = [pending.get(node, (0, -1, 0)) for node in range(len(left_fractions))]
        pending = {}
        for node, low, high, size, bytes_needed in _find_median_bins(
            positions, ranges
        ).collect():
            if low == high:
                cuts[node] = low if 2 * bytes_needed >= size else low - 1
            else:
                pending[node] = (low, high, bytes_needed)
    return axes, cuts


def _find_median_bins(
    positions: DataFrame, ranges: list[tuple[int, int, int]]
) -> DataFrame:
    """For each node's ``(low, high, bytes_needed)``, return the bin where cumulative size reaches ``bytes_needed``."""
    low, high, bytes_needed = (
        array_literal(values, "long")[F.col("node")] for values in zip(*ranges)
    )
    position, size = F.col("position"), F.col("size")
    preceding_bytes = F.sum(size).over(Window.partitionBy("node").orderBy("bin")) - size
    remaining_bytes = F.col("missing")
    return (
        positions.where(position.between(low, high))
        .groupBy(
            "node",
            F.floor((position - low) / (high - low + 1) * _HISTOGRAM_BINS).alias("bin"),
        )
        .agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum(size).alias("size"),
        )
        .select(
            "node",
            "low",
            "high",
            "size",
            (F.greatest(bytes_needed, F.lit(1)) - preceding_bytes).alias("missing"),
        )
        .where((remaining_bytes > 0) & (remaining_bytes <= size))
    )
