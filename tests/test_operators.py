"""Tests for joins, aggregations, routing and graph algorithms on small hand-built inputs."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.operators import graphs
from kerbflow.operators.aggregates import (
    category_indicators,
    exact_distribution,
    latest_per_key,
    windowed_sums,
)
from kerbflow.operators.graphs import (
    symmetrize_edges,
    detect_communities,
    connected_components,
    page_rank,
)
from kerbflow.operators.joins import interval_join, lookup_join
from kerbflow.operators.messages import route_messages
from kerbflow.operators.skew import find_hot_keys
from kerbflow.streaming.counts import visit_counts
from tests.helpers import at, frame, rows

EDGES_SCHEMA = "src long, dst long, weight long"


def join_within_30_days(events_df, versions_df, how, **hot):
    join_columns = {
        "keys": ("key", "owner"),
        "times": ("time", "since"),
        "row_ids": ("seq", "version"),
    }
    return interval_join(
        events_df,
        versions_df,
        **join_columns,
        within=timedelta(days=30),
        how=how,
        **hot,
    )


def test_interval_join_bounds_are_inclusive(spark):
    times = [at(seconds=-1), at(), at(days=30), at(days=30, seconds=1)]
    events_df = frame(
        spark,
        [(seq, 1, time) for seq, time in enumerate(times)],
        "seq long, key long, time timestamp",
    )
    versions_df = frame(
        spark, [(9, 1, at())], "version long, owner long, since timestamp"
    )
    joined_df = join_within_30_days(events_df, versions_df, "left")
    assert rows(joined_df, "seq", "version") == [(0, None), (1, 9), (2, 9), (3, None)]


def test_salted_interval_join_matches_unsalted(splitting):
    def build_skewed_df(count: int, hot_key: int, *column_names: str):
        key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 7)
        return (
            splitting.range(count)
            .select("id", key, F.timestamp_seconds(F.col("id") * 40_000))
            .toDF(*column_names)
        )

    events_df = build_skewed_df(200, 1, "seq", "key", "time")
    versions_df = build_skewed_df(150, 2, "version", "owner", "since")
    hot_keys = {
        "hot_events": find_hot_keys(events_df, ["key"]),
        "hot_versions": find_hot_keys(versions_df, ["owner"]),
    }
    assert all(hot_keys.values())
    for how in ("inner", "left"):
        salted_df = join_within_30_days(events_df, versions_df, how, **hot_keys)
        unsalted_df = join_within_30_days(events_df, versions_df, how)
        assert rows(salted_df) == rows(unsalted_df)


def test_lookup_join_adds_only_requested_columns_and_supports_salting(splitting):
    lookup_df = frame(
        splitting,
        [(1, "car", "clash"), (2, "truck", "clash")],
        "id long, kind string, note string",
    )
    event_rows = [(n, [1, 1, 2, 3, None][n % 5], "own") for n in range(100)]
    events_df = frame(splitting, event_rows, "seq long, key long, note string")
    unsalted_df = lookup_join(events_df, lookup_df, "key", ["kind"], "left")
    assert set(rows(unsalted_df, "key", "kind", "note")) == {
        (1, "car", "own"),
        (2, "truck", "own"),
        (3, None, "own"),
        (None, None, "own"),
    }
    assert rows(
        lookup_join(
            events_df,
            lookup_df,
            "key",
            ["kind"],
            "left",
            find_hot_keys(events_df, ["key"]),
        )
    ) == rows(unsalted_df)


def test_salted_joins_keep_all_rows_with_mixed_int_and_long_keys(splitting):
    """Database IDs are often 32-bit integers, while IDs in messages are 64-bit."""
    events_df = frame(
        splitting,
        [(seq, 1, at()) for seq in range(60)],
        "seq long, vehicle_id long, time timestamp",
    )
    lookup_df = frame(splitting, [(1, at())], "id int, since timestamp")
    hot_keys = find_hot_keys(events_df, ["vehicle_id"])
    assert hot_keys
    assert (
        lookup_join(events_df, lookup_df, "vehicle_id", ["since"], hot=hot_keys).count()
        == 60
    )
    join_columns = ("vehicle_id", "id"), ("time", "since"), ("seq", "id")
    assert (
        interval_join(
            events_df, lookup_df, *join_columns, timedelta(days=1), "inner", hot_keys
        ).count()
        == 60
    )


def test_window_with_only_unlisted_categories_sums_to_zero(spark):
    events = [
        (at(minutes=59, seconds=59.999), "car"),
        *[(at(hours=1), category) for category in ("bicycle", None, "Car")],
    ]
    sums_df = windowed_sums(
        frame(spark, events, "time timestamp, kind string"),
        "time",
        category_indicators("kind", ["car"]),
    )
    assert rows(sums_df) == [(at(), 1), (at(hours=1), 0)]


def test_visit_counts_can_filter_by_activity_type(spark):
    activity_rows = [(1, "in"), (1, "out"), (1, None), (None, "in")]
    activities_df = frame(
        spark, activity_rows, "parking_lot_id long, activity_type string"
    )
    assert rows(visit_counts(activities_df)) == [(1, 3)]
    assert rows(visit_counts(activities_df, ["in"])) == [(1, 1)]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("a", None, "x"), (None, None, "y")]
    df = frame(spark, versions, "k string, seq long, v string")
    assert rows(latest_per_key(df, ["k"], ["seq"])) == [
        (None, None, "y"),
        ("a", 2, None),
    ]


def test_percentiles_are_not_interpolated(splitting):
    values = [(None, value) for value in range(1, 201)] + [
        ("few", 5),
        ("few", 5),
        ("few", 50),
    ]
    df = frame(splitting, values, "kind string, value long")
    result_df = exact_distribution(df, ["kind"], "value", {"median": 50, "p95": 95})
    assert rows(result_df) == [
        (None, 200, 100.5, 200, 100, 190),
        ("few", 3, 20.0, 50, 5, 50),
    ]


def test_routing_uses_first_rule_matching_entire_key(spark):
    keys = [
        "sensor",
        "sensors",
        "sensors/1",
        "Sensors",
        "sensors\n",
        "gates/1",
        "doors",
        "doorstep",
        None,
    ]
    rules = [("sensors*", "first"), ("gates/.*|doors|sensors", "second")]
    routed_df = route_messages(
        frame(spark, [(key,) for key in keys], "msg_key string"), rules
    )
    assert dict(rows(routed_df)) == {
        "sensor": "first",
        "sensors": "first",
        "gates/1": "second",
        "doors": "second",
    }


def test_connected_components_on_long_chain_star_and_loops(spark):
    chain = Random(1).sample(range(1000, 5000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1, leaf) for leaf in range(2, 200)],
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    components = {}
    for node, label in rows(
        connected_components(frame(spark, edges, "src long, dst long"))
    ):
        components.setdefault(label, set()).add(node)
    assert sorted(components.values(), key=min) == [
        set(range(1, 200)),
        {901, 902},
        set(chain),
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_page_rank_handles_dangling_and_isolated_nodes(spark):
    ranks_df = page_rank(
        spark.range(3).toDF("node"), frame(spark, [(0, 1, 5)], EDGES_SCHEMA)
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        {0: 1 / 3.85, 1: 1.85 / 3.85, 2: 1 / 3.85}
    )


def test_community_detection_merges_groups_left_separate_by_first_pass(spark):
    def build_square_edges(first_node: int) -> list[tuple]:
        a, b, c, d = range(first_node, first_node + 4)
        return [(a, b, 10), (c, d, 10), (a, c, 9), (b, d, 9)]

    communities_df = detect_communities(
        symmetrize_edges(
            frame(
                spark,
                [*build_square_edges(0), *build_square_edges(4), (3, 4, 1)],
                EDGES_SCHEMA,
            )
        )
    )
    labels = [label for _, label in rows(communities_df, "node", "label")]
    assert len(set(labels[:4])) == len(set(labels[4:])) == 1 and labels[0] != labels[4]


def test_community_detection_merges_all_spokes_into_hub_in_one_round(
    spark, monkeypatch
):
    """Forty node pairs connect to one hub. A heavy edge elsewhere makes merging them all improve modularity."""
    spoke_edges = [
        edge for a in range(10, 90, 2) for edge in ((a, a + 1, 3), (a, 0, 2))
    ]
    contract_calls = []
    original_contract = graphs._contract
    monkeypatch.setattr(
        graphs,
        "_contract",
        lambda *args: contract_calls.append(1) or original_contract(*args),
    )
    communities_df = detect_communities(
        symmetrize_edges(
            frame(spark, [(0, 1, 50), *spoke_edges, (100, 101, 100_000)], EDGES_SCHEMA)
        )
    )
    assert sorted(
        size for _, size in rows(communities_df.groupBy("label").count())
    ) == [2, 82]
    assert len(contract_calls) == 2
