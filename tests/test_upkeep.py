"""Tests for deployment takeover, message recovery, vehicle erasure and history retention.

All rows are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import json
import shutil

import pytest

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.plans.sensors.retention import (
    SUMMARY_SCHEMA,
    expire_sensor_history,
    sensor_archive,
)
from kerbflow.plans.streams.app import take_over_deployment
from kerbflow.plans.streams.landing import recover_activity_messages
from kerbflow.plans.vehicles.erasure import erase_deleted_vehicles
from kerbflow.schemas import ACTIVITY_TOPIC, MESSAGE_SCHEMA, VEHICLE_TOPIC
from kerbflow.sinks.retention import ExpiringArchive
from tests.helpers import (
    activity_json,
    at,
    ms,
    sensor_reading_json,
    rows,
    format_timestamp,
    version,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def log(*values: str | dict | None) -> list[tuple]:
    return [
        (seq, at(days=1), None, json.dumps(value) if isinstance(value, dict) else value)
        for seq, value in enumerate(values)
    ]


def vehicle(vehicle_id: int, plate: str | None = None) -> tuple:
    return vehicle_id, plate, "car", at(), at(), True, 1


def test_takeover_does_not_republish_and_resumes_from_its_own_cursors(spark, tmp_path):
    data_path = write_tables(
        tmp_path / "data",
        vehicles=[vehicle(1)],
        activity_logs=[(i, "in", 1, at(minutes=i), 1) for i in (1, 2, 3, 4)],
        activity_messages=log(
            activity_json(1, "in", 1, at(minutes=1)),
            activity_json(2, "in", 1, at(minutes=2)),
        ),
        vehicle_messages=log(version(1, at())),
        capture_cursors=[("activity_logs", 2, None), ("vehicles", 1, at())],
    )
    work = WorkDir(spark, str(tmp_path / "work"))
    for _ in range(2):
        assert rows(
            take_over_deployment(spark, str(data_path), work.folder, poll_rows=1)
        ) == [(at(), 4, 0, 0, 4)]
        assert [
            work.topic(name).read().count() for name in (ACTIVITY_TOPIC, VEHICLE_TOPIC)
        ] == [4, 1]
    assert work.topic(ACTIVITY_TOPIC).batches.batch_count() == 3


def test_recovery_replays_repaired_messages_once_and_quarantines_the_rest(
    spark, tmp_path
):
    base_fields = {"id": 1, "activity_type": "in", "parking_lot_id": 3}
    precise_time = at(microseconds=1500)
    messages = log(
        activity_json(1, "in", 1, at()),
        {**base_fields, "vehicle_id": "007", "timestamp": ms(at()) // 1000},
        {
            **base_fields,
            "license_plate": "ONE",
            "timestamp": format_timestamp(precise_time),
        },
        {
            **base_fields,
            "license_plate": "SHARED",
            "created_at": format_timestamp(at()),
        },
        {**base_fields, "vehicle_id": "-7", "timestamp": str(ms(at()))},
        "{",
    )
    data_path = write_tables(
        tmp_path / "data",
        activity_messages=messages,
        vehicles=[vehicle(5, "ONE"), vehicle(6, "SHARED"), vehicle(8, "SHARED")],
    )
    work = WorkDir(spark, str(tmp_path / "work"))
    for _ in range(2):
        report_df = recover_activity_messages(spark, str(data_path), work.folder)
        assert rows(report_df, "seq", "vehicle_id", "event_time", "recovered") == [
            (1, 7, at(), True),
            (2, 5, precise_time, True),
            (3, None, at(), False),
            (4, None, None, False),
            (5, None, None, False),
        ]
        replayed = [
            json.loads(value)
            for _, value in rows(
                work.topic(f"{ACTIVITY_TOPIC}_replay").read(), "seq", "msg_value"
            )
        ]
        assert replayed == [
            json.loads(activity_json(1, "in", vehicle_id, event_time, 3))
            for vehicle_id, event_time in ((7, at()), (5, precise_time))
        ]
        assert rows(work.batches("unrecovered", MESSAGE_SCHEMA).read()) == messages[3:]


def test_erasure_removes_all_references_writes_receipts_and_resumes_with_original_ids(
    spark, tmp_path
):
    envelopes = [
        {"payload": {"vehicle_id": 2}},
        {"payload": {"vehicle_id": None}, "vehicle_id": "2"},
        {"payload": {"vehicle_id": 1}, "vehicle_id": 2},
    ]
    data_path = write_tables(
        tmp_path / "data",
        vehicles=[vehicle(1)],
        vehicle_messages=log(version(1, at()), version(2, at()), {"id": "03"}),
        activity_logs=[(i, "in", i, at(), 1) for i in (1, 2, 3, 4)],
        sensor_messages=log(
            {"vehicle_id": 2}, {"vehicle_id": "3"}, {"vehicle_id": 2.0}, None
        ),
        space_envelopes=log(*envelopes),
    )
    work_path = tmp_path / "work"
    expected = [
        *[
            ("activity_logs", activity_id, vehicle_id)
            for activity_id, vehicle_id in ((1, 1), (2, None), (3, None), (4, 4))
        ],
        *[
            ("sensor_messages", 2, None),
            ("sensor_messages", 3, None),
            ("space_envelopes", 2, 1),
            ("vehicle_messages", 0, 1),
        ],
    ]
    assert (
        rows(erase_deleted_vehicles(spark, str(data_path), str(work_path))) == expected
    )
    assert rows(
        spark.read.parquet(str(work_path / "erased/vehicle_messages.parquet"))
    ) == log(version(1, at()))
    receipts = {
        table_name: json.loads((work_path / "receipts" / table_name).read_text())
        for table_name in ("activity_logs", "sensor_messages", "parking_spaces")
    }
    assert receipts == {
        "activity_logs": {"changed": 2},
        "sensor_messages": {"removed": 2},
        "parking_spaces": {"changed": 0},
    }

    # Simulate a run interrupted before its last table, with a vehicle re-registered before the retry.
    shutil.rmtree(work_path / "erased/space_envelopes.parquet")
    write_tables(data_path, part=1, vehicles=[vehicle(2)])
    assert (
        rows(erase_deleted_vehicles(spark, str(data_path), str(work_path))) == expected
    )


def sensor_log(
    values_by_day: dict[int, list[str | None]], first_seq: int = 0
) -> list[tuple]:
    messages = [
        (at(days=day), None, value)
        for day, values in values_by_day.items()
        for value in values
    ]
    return [(seq, *message) for seq, message in enumerate(messages, first_seq)]


def test_expiry_deletes_expired_messages_without_rewriting_retained_partitions(
    spark, tmp_path
):
    in_reading = sensor_reading_json("a", "in", at())
    out_reading = sensor_reading_json("a", "out", at())
    data_path = write_tables(
        tmp_path / "data",
        sensor_messages=sensor_log(
            {0: [in_reading, "{", out_reading, None], 1: [in_reading]}
        ),
    )
    archive = sensor_archive(spark, str(tmp_path / "archive"))
    messages_path = tmp_path / "archive/messages"
    archive.add(DataDir(spark, str(data_path)).read("sensor_messages"))
    retained_mtimes = {
        path: path.stat().st_mtime_ns
        for path in messages_path.glob("*/arrival_date=2025-03-04/*.parquet")
    }
    for _ in range(2):
        archive.expire(at(days=31).date())
        assert rows(archive.summaries().drop("arrival_date")) == [
            (2, "a", 2, 1, 1, out_reading),
            (3, None, 2, 0, 0, None),
        ]
        assert {
            path: path.stat().st_mtime_ns for path in messages_path.rglob("*.parquet")
        } == retained_mtimes
    assert rows(archive.messages(), "seq", "msg_value") == [(4, in_reading)]


def test_expiry_deletes_nothing_when_summary_counts_do_not_reconcile(spark, tmp_path):
    data_path = write_tables(
        tmp_path / "data",
        sensor_messages=sensor_log({0: [sensor_reading_json("a", "in", at()), "{"]}),
    )
    archive = sensor_archive(spark, str(tmp_path / "archive"))
    lossy_archive = ExpiringArchive(
        spark,
        str(tmp_path / "archive"),
        lambda df: archive.summarise(df).dropna(),
        SUMMARY_SCHEMA,
    )
    lossy_archive.add(DataDir(spark, str(data_path)).read("sensor_messages"))
    with pytest.raises(ValueError, match="off by -1"):
        lossy_archive.expire(at(days=99).date())
    assert (archive.messages().count(), archive.summaries().count()) == (2, 0)


def test_later_run_archives_new_messages_and_lists_earlier_overdue_folders_without_deleting(
    spark, tmp_path
):
    reading = sensor_reading_json("a", "in", at())
    work_path = str(tmp_path / "work")
    data_path = write_tables(
        tmp_path / "data", sensor_messages=sensor_log({0: [reading], 1: [reading]})
    )
    expire_sensor_history(
        spark, str(data_path), work_path, [at(days=3).date()], keep_days=2
    )
    write_tables(
        data_path,
        part=1,
        sensor_messages=sensor_log({0: [reading], 2: [reading]}, first_seq=2),
    )
    second_run_df = expire_sensor_history(
        spark, str(data_path), work_path, [at(days=4).date()], keep_days=2
    )
    assert rows(second_run_df, "last_seq", "tier", "messages") == [
        (1, "summary", 1),
        (2, "summary", 2),
        (3, "raw", 1),
    ]
    (overdue_folder,) = sensor_archive(
        spark, f"{work_path}/sensor_archive"
    ).overdue_folders()
    assert rows(spark.read.parquet(overdue_folder.path), "seq") == [(1,)]
