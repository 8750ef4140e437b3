from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kerbflow.llm import queries, sharding
from tests.llm.corpus import (
    assert_native_plan,
    sort_rows,
    frame,
    edge_case_rows,
    prose,
    write_corpus,
)


def skewed_rows() -> list[tuple]:
    """Return skewed document rows, a third of which share the same text and source."""
    varied_rows = [
        (n, prose(n, 5 + n % 60), ["en", "de", None][n % 3], f"s{n % 7}", n % 60)
        for n in range(600)
    ]
    return varied_rows + [(1000 + n, prose(0, 30), "en", "hot", 30) for n in range(300)]


def test_shards_are_balanced_within_one_document_and_slots_are_contiguous(
    session, tmp_path
):
    rows = skewed_rows()
    placements_df = queries.shard_placements(
        session, write_corpus(session, tmp_path, rows)
    )
    assert_native_plan(placements_df)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in placements_df.collect():
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        assert (row.law, row.grown_shard) == ("bytes", None)
    assert sorted(shard_sizes) == list(range(16))
    assert all(
        abs(size - shard_sizes.total() / 16) <= max(len(row[1]) + 1 for row in rows)
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_all_edge_case_rows_regardless_of_partitioning(session):
    docs_df = frame(session, edge_case_rows())
    placements = [
        sharding.assign_shards(df, ["lang", "n_chars"], shards=3).collect()
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert sort_rows(placements[0]) == sort_rows(placements[1])
    encoded = [(row[0], (row[1] or "").encode()) for row in edge_case_rows()]
    assert sort_rows(row[:3] for row in placements[0]) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )


def test_shards_are_disjoint_bounding_boxes_of_target_size(session, tmp_path):
    grid_df = session.range(256).selectExpr(
        "id AS doc_id", "'nine char' AS text", "id % 16 AS x", "id DIV 16 AS y"
    )
    sharding.write_shards(grid_df, ["x", "y"], str(tmp_path / "out"), target_bytes=640)
    bounds_df = (
        session.read.parquet(str(tmp_path / "out"))
        .groupBy("shard")
        .agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    )
    assert sort_rows(bounds_df.collect()) == [
        (0, 0, 7, 0, 7),
        (1, 0, 7, 8, 15),
        (2, 8, 15, 0, 7),
        (3, 8, 15, 8, 15),
    ]


def test_empty_table_returns_no_placements_and_zero_shards_is_rejected(session):
    assert (
        sharding.assign_shards(
            frame(session, []), ["lang", "n_chars"], shards=4
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="number of shards"):
        sharding.assign_shards(frame(session, []), ["lang"], shards=0)


def reference_kd_tree(
    points: list[tuple[list[int], int, int]], num_shards: int
) -> list[list[int]]:
    """Return the document IDs in each leaf of a k-d tree built from ``(point, size, doc_id)`` tuples.

    Each node sorts along its widest axis and splits where the cumulative size is closest to the left subtree's share.
    """
    if num_shards == 1:
        return [sorted(doc_id for *_, doc_id in points)]
    coords_by_axis = [
        [position >> 32 for position in positions]
        for positions in zip(*[point for point, *_ in points])
    ]
    axis = max(
        range(len(coords_by_axis)),
        key=lambda axis: max(coords_by_axis[axis]) - min(coords_by_axis[axis]),
    )
    sorted_points = sorted(points, key=lambda entry: entry[0][axis])
    left_shards = (num_shards + 1) // 2
    prefix_sums = [0, *accumulate(size for _, size, _ in sorted_points)]
    split_index = min(
        range(len(prefix_sums)),
        key=lambda i: (
            abs(prefix_sums[i] - round(prefix_sums[-1] * (left_shards / num_shards))),
            -i,
        ),
    )
    return reference_kd_tree(
        sorted_points[:split_index], left_shards
    ) + reference_kd_tree(sorted_points[split_index:], num_shards - left_shards)


def test_shards_match_reference_kd_tree_leaves(session):
    tree, points_df = sharding.fit_tree(
        frame(session, skewed_rows()), ["lang", "source", "n_chars"], shards=7
    )
    placements = points_df.select(
        "point", "size", "key.doc_id", tree.shard(F.col("point"))
    ).collect()
    leaves = [
        sorted(
            doc_id
            for _, _, doc_id, assigned_shard in placements
            if assigned_shard == shard
        )
        for shard in range(7)
    ]
    assert leaves == reference_kd_tree([row[:3] for row in placements], 7)


def test_overwrites_existing_shard_column_and_colocates_duplicate_rows(
    session, tmp_path
):
    docs_df = frame(
        session,
        [(doc_id, "nine char", "en", "a", doc_id) for doc_id in (1, 1, 1, 2, 3, 4)],
    )
    sharding.write_shards(
        docs_df.withColumn("shard", F.lit("old")),
        ["n_chars"],
        str(tmp_path / "out"),
        target_bytes=30,
    )
    written_df = session.read.parquet(str(tmp_path / "out")).select("doc_id", "shard")
    assert sort_rows(written_df.collect()) == [(1, 0)] * 3 + [(2, 1), (3, 1), (4, 1)]
