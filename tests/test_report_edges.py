"""Boundary-condition tests for reports, with hand-computed expected results. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from kerbflow.plans.quality.alert_rule import redundant_alerts
from kerbflow.plans.quality.gate_reads import gate_read_quality
from kerbflow.plans.sensors.health import sensor_disagreements, sensor_outages
from kerbflow.plans.traffic.stays import lot_daily_peaks, lot_full_periods
from kerbflow.plans.traffic.volumes import traffic_anomalies
from kerbflow.plans.vehicles.plates import cloned_plate_entries
from tests.helpers import (
    activity_json,
    at,
    sensor_reading_json,
    rows,
    version,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *columns, **tables: rows(
        job(spark, str(write_tables(tmp_path, **tables))), *columns
    )


def stays(*intervals: tuple[int, float, float]) -> list[tuple]:
    """Build activity log rows at lot 1 from ``(vehicle, entry hour, exit hour)``; stay n gets ids 2n and 2n + 1."""
    events = [
        (direction, vehicle, at(hours=hour))
        for vehicle, *hours in intervals
        for direction, hour in zip(("in", "out"), hours)
    ]
    return [(id, *event, 1) for id, event in enumerate(events)]


def log(*values: str) -> list[tuple]:
    return [(seq, at(), None, value) for seq, value in enumerate(values)]


def test_peak_can_be_at_midnight_and_adjacent_or_zero_length_stays_do_not_overlap(run):
    logs = stays((2, 20, 30), (3, 22, 25), (4, 25, 48), (5, 23, 23), (6, 60, 60))
    assert run(
        lot_daily_peaks, "stay_date", "peak", "peak_at", "spaces", activity_logs=logs
    ) == [
        (date(2025, 3, 3), 2, at(hours=22), 0),
        (date(2025, 3, 4), 2, at(hours=24), 0),
    ]


def test_lot_remains_full_on_simultaneous_exit_and_entry(run):
    logs = stays((2, 1, 9), (3, 2, 4), (4, 4, 6), (5, 5, 5.5), (6, 8, 8))
    spaces = [(id, 1, "out", None, None) for id in (1, 2)]
    actual = run(lot_full_periods, activity_logs=logs, parking_spaces=spaces)
    assert actual == [(1, at(hours=2), at(hours=6), 14_400, 3, 2)]


def test_gap_of_exactly_36_hours_is_not_an_outage(run):
    just_over_threshold = at(hours=36, microseconds=1)
    end = at(hours=72)
    readings = [
        ("a", at()),
        ("a", at(hours=36)),
        ("a", end),
        ("b", just_over_threshold),
    ]
    messages = [
        (seq, time, None, sensor_reading_json(sensor, None, at()))
        for seq, (sensor, time) in enumerate(readings)
    ]
    sensors = [
        ("a", 1, True, None),
        ("b", 2, True, None),
        ("mute", None, True, None),
        ("off", 3, False, None),
    ]
    assert run(sensor_outages, sensor_messages=messages, sensors=sensors) == [
        ("b", at(), just_over_threshold, 129_600, False, 2),
        ("mute", at(), end, 259_200, True, None),
    ]


def test_conflict_of_exactly_60_seconds_is_ignored_and_durations_are_rounded_after_summing(
    run,
):
    states = [
        ("a", "in", 0),
        ("b", "out", 0),
        ("b", "in", 60),
        ("b", "out", 100),
        ("b", "in", 160.6),
    ]
    states += [("a", "out", 200), ("b", "out", 260.6), ("a", "in", 900)]
    messages = log(
        *[
            sensor_reading_json(sensor, state, at(seconds=second))
            for sensor, state, second in states
        ]
    )
    actual = run(
        sensor_disagreements,
        sensor_messages=messages,
        sensors=[(id, 7, True, None) for id in "ab"],
    )
    assert actual == [(7, 2, 2, 121)]


def test_cloned_plate_interval_includes_entry_and_excludes_exit(run):
    vehicles = [
        (id, plate, "car", None, None, None, None)
        for id, plate in ((2, "ab-1"), (3, "AB 1"), (4, "AB1"))
    ]
    logs = stays((2, 1, 3), (3, 1, 2), (4, 3, 4), (2, 10, 10), (3, 10, 11))
    actual = run(
        cloned_plate_entries,
        "entry_id",
        "other_vehicles",
        activity_logs=logs,
        vehicles=vehicles,
    )
    assert actual == [(0, 1), (2, 1), (6, 1)]


def test_score_of_exactly_four_is_an_anomaly(run):
    counts = {
        at(hours=8): 3,
        at(days=7, hours=8): 11,
        at(hours=9): 3,
        at(days=7, hours=9): 10,
        at(days=3): 50,
    }
    times = [time for time, count in counts.items() for _ in range(count)]
    logs = [(id, "in", None, time, 1) for id, time in enumerate(times)]
    assert run(traffic_anomalies, activity_logs=logs) == [
        (1, at(days=7, hours=8), 11, 3.0, 4.0)
    ]


def test_vehicle_version_triggers_alerts_for_exactly_30_days_even_after_untracking(run):
    versions = log(
        version(2, at()), version(2, at(days=1)), version(2, at(days=20), tracked=False)
    )
    activities = log(
        *[
            activity_json(1, "in", 2, time)
            for time in (at(), at(days=1), at(days=30), at(days=30, seconds=1))
        ]
    )
    assert run(
        redundant_alerts, vehicle_messages=versions, activity_messages=activities
    ) == [(2, 6, 2, 1, 3)]


def test_gate_reads_exactly_two_minutes_apart_are_duplicates(run):
    gate_reads = [
        ("in", 2, 0),
        ("in", 2, 120),
        ("out", 2, 900),
        ("out", 2, 1021),
        ("in", 3, 0),
        ("in", 3, 121),
        ("in", 1, 0),
        ("IN", 4, 0),
    ]
    logs = [
        (id, direction, vehicle, at(seconds=second), 1)
        for id, (direction, vehicle, second) in enumerate(gate_reads)
    ]
    assert run(gate_read_quality, activity_logs=logs) == [
        (1, date(2025, 3, 3), 8, 1, 1, 1, 1, 1, 0.375)
    ]
