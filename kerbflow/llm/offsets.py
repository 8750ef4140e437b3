"""Distributed cumulative sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.session import materialize


def with_cumulative_offsets(
    df: DataFrame, group_cols: Sequence[str], key_col: str, weight: Column, pieces: int
) -> DataFrame:
    """Add ``weight`` and ``offset``, the total weight of the group's preceding rows, ordered by the hash of ``key_col``.

    Each group is split into ``pieces`` hash ranges that are summed independently, and only their
    totals are combined. The ordering, and therefore the result, does not depend on ``pieces``.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key_col), 1)
    partition_cols = [*group_cols, "piece"]
    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(key_hash, key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets_df = materialize(
        df.withColumns(
            {
                "piece": F.floor(key_hash / 2.0**63 * pieces),
                "weight": weight.cast("long"),
            }
        ).withColumn("offset", F.sum("weight").over(range_window) - F.col("weight"))
    )
    group_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy("piece")
    range_offsets_df = (
        local_offsets_df.groupBy(*partition_cols)
        .agg(F.sum("weight").alias("weight"))
        .select(
            *partition_cols,
            (F.sum("weight").over(group_window) - F.col("weight")).alias(
                "piece_offset"
            ),
        )
    )
    # Small enough to broadcast: one row per hash range, and callers use only a few ranges per shuffle partition or group.
    joined_df = local_offsets_df.join(
        F.broadcast(materialize(range_offsets_df)), partition_cols
    )
    return joined_df.select(
        *df.columns, "weight", (F.col("offset") + F.col("piece_offset")).alias("offset")
    )
