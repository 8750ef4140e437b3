"""Tests that compare the approximate and iterative jobs with brute-force results."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from kerbflow.plans.quality.messages import approx_delay_quantiles
from kerbflow.plans.sensors.health import approx_chatty_sensors
from kerbflow.plans.streams.counts import hourly_counts_bounded_lateness
from kerbflow.plans.traffic.network import (
    approx_lot_overlap,
    lot_districts,
    lot_flow_rank,
)
from kerbflow.plans.traffic.volumes import approx_distinct_vehicles
from kerbflow.plans.vehicles.plates import near_duplicate_plates
from kerbflow.schemas import MOTOR_TYPES
from tests.helpers import at, query, rows, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def group_by_key(records) -> dict:
    groups = defaultdict(list)
    for *key, value in records:
        groups[tuple(key) if len(key) > 1 else key[0]].append(value)
    return groups


def test_hourly_windows_drop_only_messages_beyond_allowed_lateness(spark, data):
    events = query(
        data,
        """SELECT date_trunc('hour', event_time) AS hour, vehicle_type,
            coalesce(newest < hour + INTERVAL 61 MINUTE, true) AS must_count
        FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest
            FROM activities) a
        JOIN vehicles v ON v.id = a.vehicle_id WHERE event_time IS NOT NULL""",
    )
    max_counts = Counter((hour, vehicle_type) for hour, vehicle_type, _ in events)
    min_counts = Counter(
        (hour, vehicle_type) for hour, vehicle_type, must_count in events if must_count
    )
    actual = {
        hour: counts
        for hour, *counts in rows(hourly_counts_bounded_lateness(spark, str(data)))
    }
    assert (
        {hour for hour, _ in min_counts}
        <= set(actual)
        <= {hour for hour, _ in max_counts}
    )
    for hour, counts in actual.items():
        assert all(
            min_counts[hour, vehicle_type] <= count <= max_counts[hour, vehicle_type]
            for vehicle_type, count in zip(MOTOR_TYPES, counts)
        )


def check_chatty_sensors(spark, data):
    sensors_by_day = group_by_key(
        query(
            data,
            "SELECT arrived_at::DATE, sensor_id FROM readings WHERE sensor_id IS NOT NULL",
        )
    )
    actual = {
        (day, sensor): counts
        for day, sensor, *counts in rows(approx_chatty_sensors(spark, str(data)))
    }
    for day, sensors in sensors_by_day.items():
        for sensor, count in Counter(sensors).items():
            if (day, sensor) not in actual:
                assert count < 0.02 * len(sensors)
                continue
            estimate, total = actual[day, sensor]
            assert total == len(sensors) and count >= 0.01 * total
            assert abs(estimate - count) <= math.ceil(0.005 * total)


def check_distinct_vehicles(spark, data):
    vehicles_by_lot_day = group_by_key(
        query(data, "SELECT parking_lot_id, logged_at::DATE, vehicle_id FROM gate_log")
    )
    vehicles_by_lot_day = {
        key: set(ids) - {None}
        for key, ids in vehicles_by_lot_day.items()
        if None not in key and set(ids) - {None}
    }
    actual = rows(approx_distinct_vehicles(spark, str(data)))
    assert [row[:2] for row in actual] == sorted(vehicles_by_lot_day)
    for lot, day, daily_estimate, weekly_estimate in actual:
        weekly_vehicles = set().union(
            *[
                vehicles_by_lot_day.get((lot, day - timedelta(days=offset)), ())
                for offset in range(7)
            ]
        )
        assert daily_estimate == pytest.approx(
            len(vehicles_by_lot_day[lot, day]), rel=0.04, abs=1
        )
        assert weekly_estimate == pytest.approx(len(weekly_vehicles), rel=0.04, abs=1)


def check_overlaps(spark, data):
    entries_by_lot = group_by_key(
        query(data, "SELECT parking_lot_id, vehicle_id FROM vehicle_entries")
    )
    vehicles_by_lot = {lot: set(ids) for lot, ids in entries_by_lot.items()}
    actual = {
        (a, b): overlap for a, b, overlap in rows(approx_lot_overlap(spark, str(data)))
    }
    assert actual
    for a, b in itertools.combinations(sorted(vehicles_by_lot), 2):
        jaccard = len(vehicles_by_lot[a] & vehicles_by_lot[b]) / len(
            vehicles_by_lot[a] | vehicles_by_lot[b]
        )
        if jaccard >= 0.2 or (a, b) in actual:
            assert jaccard >= 0.05 and actual[a, b] == pytest.approx(jaccard, abs=0.04)


@pytest.mark.parametrize("check", [check_distinct_vehicles, check_overlaps])
def test_sketch_accuracy_at_low_cardinality(spark, data, check):
    check(spark, data)


@pytest.mark.parametrize("check", [check_distinct_vehicles, check_overlaps])
def test_sketch_accuracy_at_high_cardinality(spark, tmp_path, check):
    vehicles_by_lot = {
        1: range(30_000),
        2: range(19_000, 49_000),
        3: range(6_500),
        4: range(60_000, 61_000),
    }
    visits = [
        (lot, vehicle)
        for lot, vehicles in vehicles_by_lot.items()
        for vehicle in vehicles
    ]
    logs = [
        (id, "in", vehicle, at(days=vehicle % 2), lot)
        for id, (lot, vehicle) in enumerate(visits)
    ]
    check(spark, write_tables(tmp_path, activity_logs=logs))


def test_finds_overlaps_at_threshold_when_many_lots_share_one_vehicle(spark, tmp_path):
    """Lots ``2n`` and ``2n + 1`` have a Jaccard similarity of 0.2, and vehicle -1 enters every lot."""
    visits = []
    for pair in range(100):
        shared_count, base_id = 10 + 9 * pair, 10_000 * pair
        for lot, start in (
            (2 * pair, base_id),
            (2 * pair + 1, base_id + 2 * shared_count),
        ):
            visits += [
                (lot, vehicle)
                for vehicle in (-1, *range(start, start + 3 * shared_count - 1))
            ]
    logs = [(id, "in", vehicle, at(), lot) for id, (lot, vehicle) in enumerate(visits)]
    actual = rows(
        approx_lot_overlap(spark, str(write_tables(tmp_path, activity_logs=logs)))
    )
    assert len(actual) >= 98
    assert all(
        a % 2 == 0 and b == a + 1 and overlap == pytest.approx(0.2)
        for a, b, overlap in actual
    )


def test_flow_rank_matches_reference_pagerank(spark, data):
    lots = sorted(
        lot
        for (lot,) in query(data, "SELECT DISTINCT parking_lot_id FROM vehicle_entries")
    )
    trip_counts = np.zeros((len(lots), len(lots)))
    for src, dst in query(data, "SELECT src, dst FROM lot_trips"):
        trip_counts[lots.index(src), lots.index(dst)] += 1
    out_degree = trip_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0,
        0.85 * trip_counts / np.maximum(out_degree, 1) + 0.15 / len(lots),
        1 / len(lots),
    )
    expected = np.column_stack(
        [
            lots,
            np.linalg.matrix_power(transition_matrix, 500)[0],
            trip_counts.sum(axis=0),
            out_degree,
        ]
    )
    np.testing.assert_allclose(
        rows(lot_flow_rank(spark, str(data))), expected, atol=1e-7
    )


def test_districts_are_connected_and_meet_best_neighbour_modularity_baseline(
    spark, data
):
    trips = query(data, "SELECT src, dst FROM lot_trips")
    weights = Counter(pair for src, dst in trips for pair in ((src, dst), (dst, src)))
    degree = Counter(src for src, _ in weights.elements())

    def connected_components(edges) -> dict:
        labels = {lot: lot for lot in degree}
        for _, (a, b) in itertools.product(degree, list(edges)):
            labels[a] = labels[b] = min(labels[a], labels[b])
        return labels

    def modularity(labels: dict) -> float:
        pairs = [
            (a, b)
            for a, b in itertools.product(degree, degree)
            if labels[a] == labels[b]
        ]
        return (
            sum(
                weights[a, b] - degree[a] * degree[b] / weights.total()
                for a, b in pairs
            )
            / weights.total()
        )

    actual = rows(lot_districts(spark, str(data)))
    district_by_lot = {lot: district for lot, district, _ in actual}
    assert {lot: total for lot, _, total in actual} == degree
    assert district_by_lot == connected_components(
        pair for pair in weights if district_by_lot[pair[0]] == district_by_lot[pair[1]]
    )
    baseline_edges = [
        (a, max(sorted(degree), key=lambda b: weights[a, b] / degree[b]))
        for a in degree
    ]
    assert (
        modularity(district_by_lot)
        >= max(0, modularity(connected_components(baseline_edges))) - 1e-12
    )


def test_near_duplicate_plates_match_brute_force(spark, tmp_path):
    plates = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("A😀1", repeat=size)
    ]

    def is_one_edit_apart(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    vehicles = [
        (id, plate, "car", None, None, None, None) for id, plate in enumerate(plates)
    ]
    data = write_tables(tmp_path, vehicles=vehicles)
    expected = [
        pair
        for pair in itertools.combinations(sorted(plates), 2)
        if is_one_edit_apart(*pair)
    ]
    assert (
        rows(near_duplicate_plates(spark, str(data)), "plate_a", "plate_b") == expected
    )
