"""Check each report against hand-computed results for a small synthetic dataset: one Monday at two lots.

Vehicle 2 parks at both lots and changes its plate and owner in between. The topics have missing,
duplicate and late records, and a few messages are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from typing import NamedTuple

import pytest

from kerbflow.plans import catalog
from tests.helpers import (
    activity_json,
    at,
    in_parallel,
    ms,
    sensor_reading_json,
    rows,
    format_timestamp,
    write_tables,
)


def h(hours: float) -> datetime:
    return at(hours=hours)


BUILT = at(days=-50)
NEXT_WEEK = at(days=7, hours=1)
MARCH = date(2025, 3, 1)
MONDAY = date(2025, 3, 3)
NEXT_MONDAY = date(2025, 3, 10)


def edit(
    vehicle_id: int,
    plate: str,
    vehicle_type: str,
    updated_at: datetime | None,
    is_tracked: bool,
    owner_id: int,
) -> str:
    fields = {
        "id": vehicle_id,
        "license_plate": plate,
        "vehicle_type": vehicle_type,
        "created_at": ms(BUILT),
    }
    return json.dumps(
        {
            **fields,
            "updated_at": ms(updated_at),
            "is_tracked": is_tracked,
            "owner_id": owner_id,
        }
    )


def update(space_id: int, event_time: datetime, **payload) -> tuple:
    schema_fields = [
        {"type": "string", "field": "state"},
        {"type": "int64", "optional": True, "field": "vehicle_id"},
    ]
    envelope = {
        "schema": {"fields": schema_fields},
        "payload": {**payload, "updated_at": format_timestamp(event_time)},
    }
    return event_time, json.dumps({"payload": {"id": space_id}}), json.dumps(envelope)


def sensor_message(
    sensor_id: str,
    state: str | None,
    event_time: datetime,
    vehicle_id: int | None = None,
) -> tuple:
    return (
        event_time,
        None,
        sensor_reading_json(sensor_id, state, event_time, vehicle_id),
    )


def log(*messages: tuple) -> list[tuple]:
    return [(seq, *message) for seq, message in enumerate(messages, start=1)]


TABLES = {
    "vehicles": [
        (2, "AB-1", "car", BUILT, h(3), True, 20),
        (3, "ab 1", "truck", BUILT, None, True, 30),
        (4, "Z", "car", BUILT, at(days=-40), True, 40),
        (5, "Y", "car", BUILT, h(1), False, 50),
    ],
    "vehicle_messages": log(
        (h(0), None, edit(2, "OLD", "car", h(0), True, 10)),
        (h(1), None, edit(2, "OLD", "car", h(1), True, 10)),
        (h(4), None, edit(2, "AB-1", "car", h(3), True, 20)),
        (h(4), None, edit(3, "ab 1", "truck", None, False, 30)),
        (h(4), None, edit(5, "Y", "car", None, False, 50)),
        (h(4), None, edit(6, "old", "car", None, False, 60)),
    ),
    "activity_logs": [
        (10, "in", 2, h(1), 1),
        (11, "out", 2, h(2), 1),
        (13, "in", 2, h(4), 2),
        (14, "exit", 2, h(4.5), 2),
        (15, "in", 3, h(1), 1),
        (17, "in", 4, h(1.5), 1),
        (18, "out", 4, h(1.75), 1),
        (20, "in", 6, NEXT_WEEK, 1),
    ],
    "capture_cursors": [("activity_logs", 18, None)],
    "activity_messages": log(
        (h(1), None, activity_json(10, "in", 2, h(1))),
        (h(2), None, activity_json(11, "out", 2, h(2))),
        (h(2.5), None, activity_json(11, "out", 2, h(2))),
        (h(4), None, activity_json(13, "in", 2, h(4), lot=9)),
        (h(5), None, activity_json(15, "in", 3, h(1))),
        (h(5), None, activity_json(19, "in", 4, h(5))),
        (h(6), None, "{"),
    ),
    "sensors": [
        ("a", 7, True, None),
        ("off", 7, False, None),
        ("spare", None, True, None),
    ],
    "parking_spaces": [(7, 1, "out", None, h(2))],
    "sensor_messages": log(
        sensor_message("a", "in", h(1.25), 2),
        sensor_message("a", "in", h(2.25), 2),
        sensor_message("a", "out", h(3.25)),
        sensor_message("a", "in", h(4.25), 2),
        sensor_message("a", "in", h(5.25), 9),
        sensor_message("ghost", "in", h(1.5), 2),
        sensor_message("ghost", "in", h(4.25), 2),
        sensor_message("ghost", "in", h(9), 3),
        sensor_message("spare", "in", h(3), 2),
        sensor_message("off", None, h(3)),
        (h(3), None, None),
    ),
    "space_envelopes": log(
        update(7, h(1), state="in", vehicle_id=2),
        update(7, h(2), state="out", vehicle_id="2"),
        update(8, h(3), state="in"),
        update(7, h(0), vehicle_id=2),
        (h(4), None, "[]"),
    ),
    "space_state_messages": log(
        (h(1), "7", "old"),
        (h(2), "007", "other"),
        (h(3), "7", "new"),
        (h(4), "8", "gone"),
        (h(5), "8", None),
    ),
}


class PartialExpectation(NamedTuple):
    """Expected output for a subset of the columns or rows of a large result."""

    rows: list[tuple]
    columns: str = ""
    where: str = "true"


EXPECTED = {
    "activity_capture_audit": [
        (11, "repeated", 2),
        (13, "differs", 1),
        *[(activity_id, "missed", 0) for activity_id in (14, 17, 18)],
        (19, "deleted", 1),
    ],
    "vehicle_capture_audit": [
        (3, "differs", BUILT, BUILT),
        (4, "never_sent", at(days=-40), None),
        (5, "behind", h(1), BUILT),
        (6, "deleted", None, BUILT),
    ],
    "hourly_count_drift": [
        (h(1), "car", 1, 3, -2),
        (h(2), "car", 2, 1, 1),
        (h(4), "car", 1, 2, -1),
        (h(5), "car", 1, 0, 1),
    ],
    "suspect_space_updates": [
        (1, 7, "stale", h(1), h(2)),
        (3, 8, "unknown_space", h(3), None),
    ],
    "dropped_sensor_readings": [
        (None, "no_id", 1, h(3), h(3)),
        ("ghost", "unknown", 3, h(1.5), h(9)),
        ("off", "inactive", 1, h(3), h(3)),
        ("spare", "no_space", 1, h(3), h(3)),
    ],
    "unknown_vehicle_traffic": [(6, 1, 1, NEXT_WEEK, NEXT_WEEK, True)],
    "skipped_activity_ids": [(12, 12, 0), (14, 14, 1), (16, 18, 2)],
    "vehicle_topic_silences": [(h(1), h(4), 3), (h(4), None, 4)],
    "alerts_at_risk": [(MONDAY, 9, 2, 1, 3)],
    "alerts_latest_version": PartialExpectation(
        [(1, 10), (2, 10), (3, 10), (4, 20)], "seq owner_id"
    ),
    "missed_tracked_activities": [
        (3, "ab 1", "never_updated", 1, h(1), h(1)),
        (4, "Z", "expired", 2, h(1.5), h(1.75)),
    ],
    "late_activities": [(5, 15, 1, h(1), h(4), 10_800)],
    "rejected_messages": PartialExpectation(
        [(7, "not_object", None), (10, "bad_fields", "state"), (11, "no_value", None)],
        "seq reason bad_fields",
    ),
    "message_field_profile": PartialExpectation(
        [
            ("", "unreadable", 1, h(3)),
            ("state", "null", 1, h(3)),
            ("state", "string", 9, h(9)),
        ],
        "field_name json_kind messages last_arrival",
        "source_table = 'sensor_messages' and field_name in ('', 'state')",
    ),
    "unwrap_envelope_fields": PartialExpectation(
        [
            *[
                (1, 1, "ok", "in"),
                (1, 2, "ok", "2"),
                (2, 1, "ok", "out"),
                (2, 2, "mistyped", None),
            ],
            *[
                (3, 1, "ok", "in"),
                (3, 2, "absent", None),
                (4, 1, "missing", None),
                (4, 2, "ok", "2"),
            ],
            (5, 0, "no_envelope", None),
        ],
        "seq field_number status field_value",
    ),
    "compact_space_messages": [("007", 2, h(2), "other"), ("7", 3, h(3), "new")],
    "activity_archive_backfill": PartialExpectation(
        [
            *[(activity_id, "topic") for activity_id in (10, 11, 13, 15, 19)],
            (20, "database"),
        ],
        "id origin",
    ),
    "vehicle_history": [
        (2, 1, "OLD", "car", True, 10, h(0), h(3)),
        (2, 2, "AB-1", "car", True, 20, h(3), None),
        (3, 1, "ab 1", "truck", False, 30, BUILT, None),
        (5, 1, "Y", "car", False, 50, BUILT, None),
        (6, 1, "old", "car", False, 60, BUILT, None),
    ],
    "vehicle_field_changes": [
        (2, h(3), "license_plate", "OLD", "AB-1"),
        (2, h(3), "owner_id", "10", "20"),
    ],
    "vehicle_identity_groups": [(2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1), (6, 2, 3)],
    "activities_with_vehicle_as_of": PartialExpectation(
        [
            (10, 10),
            (11, 10),
            (13, 20),
            (14, 20),
            (15, 30),
            (17, None),
            (18, None),
            (20, 60),
        ],
        "id owner_id",
    ),
    "owner_monthly_usage": [
        (None, MARCH, 1, 900, 1, 1),
        (10, MARCH, 1, 3600, 1, 1),
        (20, MARCH, 1, 1800, 1, 1),
    ],
    "dwell_time_stats": [
        (1, "car", 2, 2250.0, 900, 3600, 3600),
        (2, "car", 1, 1800.0, 1800, 1800, 1800),
    ],
    "lot_occupancy_hourly": [
        (1, h(1), 0, 2, 1),
        (1, h(2), 1, 0, 1),
        (2, h(4), 0, 1, 1),
    ],
    "lot_transitions": [(1, 2, 1, 1, 1.0)],
    "lot_weekly_profile": PartialExpectation(
        [(1, 1, 1, 4, 2.0, 1.0), (2, 1, 4, 1, 0.5, 1.0)], where="entries > 0"
    ),
    "vehicle_retention_cohorts": [
        *[
            (1, MONDAY, 0, 3, 3, 1.0),
            (1, MONDAY, 1, 3, 0, 0.0),
            (1, NEXT_MONDAY, 0, 1, 1, 1.0),
        ],
        *[(2, MONDAY, 0, 1, 1, 1.0), (2, MONDAY, 1, 1, 0, 0.0)],
    ],
    "traffic_rollup": [
        ("day", None, MONDAY, None, 7, 4, 3, 3),
        ("day", None, NEXT_MONDAY, None, 1, 1, 0, 1),
        ("lot", 1, None, None, 6, 4, 2, 4),
        ("lot", 2, None, None, 2, 1, 1, 1),
        ("lot_day", 1, MONDAY, None, 5, 3, 2, 3),
        ("lot_day", 1, NEXT_MONDAY, None, 1, 1, 0, 1),
        ("lot_day", 2, MONDAY, None, 2, 1, 1, 1),
        ("lot_day_type", 1, MONDAY, "car", 4, 2, 2, 2),
        ("lot_day_type", 1, MONDAY, "truck", 1, 1, 0, 1),
        ("lot_day_type", 1, NEXT_MONDAY, None, 1, 1, 0, 1),
        ("lot_day_type", 2, MONDAY, "car", 2, 1, 1, 1),
        ("total", None, None, None, 8, 5, 3, 4),
    ],
    "space_occupancy_periods": [
        (7, 1, "in", h(1.25), h(3.25), 2, 2),
        (7, 2, "out", h(3.25), h(4.25), 1, None),
        (7, 3, "in", h(4.25), None, 2, 2),
    ],
    "lot_daily_utilisation": [(1, MONDAY, 14_400.0, 10_800.0, 0.75)],
    "gate_sensor_mismatches": PartialExpectation(
        [(2, "already_left", 11), (4, "other_lot", 13), (5, "never_entered", None)],
        "seq finding activity_log_id",
    ),
    "locate_unplaced_sensors": [("ghost", 1, 2, 2), ("spare", None, 0, 1)],
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    data_path = str(write_tables(tmp_path_factory.mktemp("monday"), **TABLES))
    jobs = catalog.jobs()

    def check_report(job: str) -> None:
        expected = (
            EXPECTED[job]
            if isinstance(EXPECTED[job], PartialExpectation)
            else PartialExpectation(EXPECTED[job])
        )
        assert (
            rows(
                jobs[job](spark, data_path).where(expected.where),
                *expected.columns.split(),
            )
            == expected.rows
        )

    with in_parallel(request, check_report) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_result(worked, job):
    worked[job].result()
