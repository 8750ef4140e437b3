"""The equi-join shared by near-duplicate searches: items are grouped by bucket and compared within it.

Candidate pairs are never materialized. Each task returns only a spanning forest of the edges it
finds, which has fewer edges than the task has items but the same connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbflow.llm.runtime import map_batches
from kerbflow.session import materialize

# Takes a table and returns a vectorized predicate for whether the row pairs (left[i], right[i]) match.
Verifier = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_SAMPLES_PER_BLOCK = 32


def shared_buckets(entries: DataFrame) -> DataFrame:
    """Filter ``entries (bucket, item, indexed)`` to buckets with multiple entries and add the bucket ``size``.

    Entries that are not ``indexed`` are probes. Buckets containing only probes are dropped.
    """
    bucket_sizes_df = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max("indexed").alias("indexed")
    )
    shared_buckets_df = materialize(
        bucket_sizes_df.where(F.col("indexed") & (F.col("size") > 1)).drop("indexed")
    )
    return entries.join(shared_buckets_df, "bucket")


def find_oversized_buckets(entries: DataFrame, block: int) -> DataFrame:
    """Return ``bucket, size`` for the buckets of ``entries (bucket, item)`` whose estimated size exceeds ``block``.

    Sizes are estimated from a sample of the items. They only affect partitioning, never the result.
    """
    sample_interval = max(1, block // _SAMPLES_PER_BLOCK)
    sampled_df = entries.where(
        F.pmod(F.xxhash64("item", F.lit(sample_interval)), sample_interval) == 0
    )
    return materialize(
        sampled_df.groupBy("bucket")
        .agg((F.count("*") * sample_interval).alias("size"))
        .where(F.col("size") > block)
    )


def bucket_links(members: DataFrame, verifier: Verifier, block: int) -> DataFrame:
    """Return ``src, dst`` edges that connect all verified pairs in ``members (bucket, item, size, ...)``.

    To limit skew, a bucket with more than ``block`` members is hash-partitioned into blocks, and each
    pair of blocks is compared in its own cell. No task holds much more than two blocks of a bucket, and
    no pair is missed. Pairs within a block are compared in only one of its cells. A null ``size``
    indicates a small bucket.
    """
    num_blocks = F.ceil(F.coalesce("size", F.lit(1)) / block)
    own_block = F.pmod(F.xxhash64("item"), num_blocks)
    other_block = F.col("other")
    cells_df = (
        members.withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
        )
        .where((other_block != own_block) | (num_blocks == 1))
        .withColumn(
            "cell",
            F.xxhash64(
                "bucket",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ),
        )
        .withColumn(
            "side",
            F.when(other_block == (own_block + 1) % num_blocks, 0)
            .when(own_block < other_block, 1)
            .otherwise(2)
            .cast("byte"),
        )
        .drop("size", "other")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell"):
            items = table["item"].combine_chunks().dictionary_encode()
            roots = _find_component_roots(
                table["cell"].to_numpy(),
                table["side"].to_numpy(),
                items.indices.to_numpy(),
                verifier(table),
            )
            non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "src": items.dictionary.take(non_root_indices),
                    "dst": items.dictionary.take(roots[non_root_indices]),
                }
            )

    item_type = members.schema["item"].dataType
    schema = StructType([StructField("src", item_type), StructField("dst", item_type)])
    return map_batches(
        cells_df.repartition("cell").sortWithinPartitions("cell"), find_edges, schema
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key_column`` so that no key spans two batches."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if remainder is None else pa.concat_tables([remainder, table])
        keys = table[key_column].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield table.slice(0, last_key_start)
        remainder = table.slice(last_key_start)
    if remainder is not None:
        yield remainder


def _find_component_roots(
    cells: np.ndarray,
    sides: np.ndarray,
    items: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each item's union-find root after comparing every row with the later rows in its cell.

    Comparisons are vectorized across all cells, one row offset at a time. Items that are already
    connected are skipped, so large near-duplicate clusters need few comparisons. Pairs with both rows
    on side 1, or both on side 2, are also skipped because they are compared in another cell.
    """
    roots = np.arange(items.max() + 1)
    cell_ends = np.searchsorted(cells, cells, side="right")
    active_rows, offset = np.arange(len(cells)), 1
    while len(
        active_rows := active_rows[active_rows + offset < cell_ends[active_rows]]
    ):
        left = active_rows[
            roots[items[active_rows]] != roots[items[active_rows + offset]]
        ]
        left = left[sides[left] & sides[left + offset] == 0]
        left = left[is_match(left, left + offset)]
        roots = _merged(roots, items[left], items[left + offset])
        offset += 1
    return roots


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots[np.maximum(roots[left], roots[right])] = np.minimum(
            roots[left], roots[right]
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
