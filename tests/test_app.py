"""Tests for the streaming application, its settings and the CLI."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.__main__ import main
from kerbflow.plans import catalog
from kerbflow.plans.quality.tuning import alert_history_needs
from kerbflow.settings import Settings
from kerbflow.sinks.jdbc import JdbcUpdateTarget
from kerbflow.sources.kafka import KafkaTopic
from kerbflow.streaming.app import ALL_JOBS, run_app
from kerbflow.streaming.runner import StreamRunner, run_concurrently
from kerbflow.streaming.spaces import load_spaces
from tests.helpers import (
    FakeTopic,
    activity_json,
    at,
    sensor_reading_json,
    rows,
    version,
    write_tables,
)


def test_all_jobs_write_to_sinks_end_to_end(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        vehicles=[(1, "P-1", "car", at(), at(), True, 4)],
        activity_logs=[(10, "in", 1, at(hours=1), 3)],
        sensors=[("a", 7, True, None)],
        parking_spaces=[(7, 3, "out", None, None)],
        device_messages=[
            (
                1,
                at(),
                "sensors",
                sensor_reading_json("a", "in", at(hours=1, minutes=2), 1),
            )
        ],
    )
    archives = {"devices": str(data_dir / "device_messages.parquet")}
    settings = Settings(
        str(tmp_path / "app"), ALL_JOBS, archives=archives, table_folder=str(data_dir)
    )
    load_spaces(settings.spaces(spark), settings.table(spark, "parking_spaces").read())
    for _ in range(2):
        run_app(spark, settings, drain=True)
        assert rows(settings.topic(spark, "tracked_vehicles").read(), "msg_key") == [
            ("10",)
        ]
        assert rows(settings.spaces(spark).read().drop("seq")) == [
            (7, 3, "in", 1, at(hours=1, minutes=2))
        ]
        hourly_counts = rows(
            settings.hashes(spark, "parking_lot_vehicle").read().drop("seq")
        )
        visit_counts = rows(settings.hashes(spark, "parking_lot").read().drop("seq"))
        assert ("parking_lot_vehicle:2025-03-03 01:00:00", "car", "1") in hourly_counts
        assert ("parking_lot:3", "visit_count", "1") in visit_counts


@pytest.mark.parametrize("drain", [False, True])
def test_job_failure_stops_all_queries(spark, tmp_path, drain):
    topic = FakeTopic(spark, tmp_path / "feed")
    runner = StreamRunner(spark, str(tmp_path / "progress"), "0 seconds")
    queries = []
    topic.send("message")

    def failing_handler(batch_df, token):
        raise RuntimeError("the disk is full")

    def start_query(job_name, handler):
        queries.append(runner.start(job_name, topic.stream(), handler))
        return queries[-1]

    with pytest.raises(StreamingQueryException, match="the disk is full"):
        run_concurrently(
            [
                partial(start_query, "healthy", lambda batch_df, token: None),
                partial(start_query, "failing", failing_handler),
            ],
            drain,
        )
    assert [query.isActive for query in queries] == [False, False]


def test_running_capture_propagates_source_read_error(spark, tmp_path, monkeypatch):
    settings = Settings(
        str(tmp_path / "app"),
        ["capture_vehicles"],
        table_folder=str(write_tables(tmp_path / "data")),
    )
    read_results = iter([settings.table(spark, "vehicles").read()])

    class FailingTable:
        def read(self):
            return next(read_results, None) or 1 / 0

    monkeypatch.setattr(Settings, "table", lambda *args: FailingTable())
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_app(spark, settings)


def test_loads_settings_from_file_and_secrets_from_environment(spark, tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'folder = "/shared/app"\nbrokers = "from-file:9092"\ndatabase_url = "jdbc:postgresql://db/app"\n'
    )
    # Dummy credentials, used only in this test.
    settings = Settings.load(
        str(path),
        {"KAFKA_BROKERS": "broker:9092", "DB_USER": "jobs", "DB_PASSWORD": "hunter2"},
    )
    assert settings.topic(spark, "sensors") == KafkaTopic(
        spark, "broker:9092", "sensors"
    )
    assert isinstance(settings.spaces(spark), JdbcUpdateTarget)
    table = settings.table(spark, "vehicles")
    assert table.database.properties == {"user": "jobs", "password": "hunter2"}
    assert "hunter2" not in f"{settings} {table}"

    with pytest.raises(ValueError, match="unknown jobs"):
        run_app(spark, replace(settings, jobs=["alarms"]))


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.jobs()
    )

    data_dir = write_tables(
        tmp_path / "data",
        activity_logs=[(1, "in", 5, at(), 1), (2, "exit", 5, at(seconds=90), 1)],
    )
    main(
        [
            "run",
            "parking_stays",
            "--data",
            str(data_dir),
            "--output",
            str(tmp_path / "stays"),
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "stays")), "status", "dwell_seconds"
    ) == [("closed", 90)]


def test_settings_enable_gap_tracking_heartbeats_and_bounded_alert_lateness(
    spark, tmp_path
):
    activities = [(id, "in", 1, at(hours=1), 3) for id in (10, 12, 11)]
    data_dir = write_tables(
        tmp_path / "data",
        vehicles=[(1, "P-1", "car", at(), at(), True, 4)],
        activity_logs=activities[:2],
    )
    overrides = {
        "settle_seconds": 600,
        "heartbeat_seconds": 30,
        "alert_lateness_seconds": 60,
        "table_folder": str(data_dir),
    }
    settings = Settings(
        str(tmp_path / "app"),
        ["capture_activities", "capture_vehicles", "alerts"],
        **overrides,
    )
    run_app(spark, settings, drain=True)
    write_tables(data_dir, part=1, activity_logs=activities[2:])
    run_app(spark, settings, drain=True)
    assert rows(settings.topic(spark, "tracked_vehicles").read(), "msg_key") == [
        ("10",),
        ("11",),
        ("12",),
    ]
    assert rows(settings.topic(spark, "jdbc_vehicles").read(), "msg_key") == [
        (None,),
        ("heartbeat",),
        ("heartbeat",),
    ]


def test_example_settings_load_and_ineffective_options_are_rejected():
    settings = Settings.load(
        str(Path(__file__).parents[1] / "settings.example.toml"), {}
    )
    assert set(settings.jobs) == set(ALL_JOBS)
    with pytest.raises(ValueError, match="alert_lateness_seconds"):
        replace(settings, alert_lateness_seconds=None)
    with pytest.raises(ValueError, match="alert_history_days"):
        replace(settings, alert_history_days=14)


def test_reported_history_is_minimum_retention_that_drops_no_alerts(spark, tmp_path):
    """The vehicle update arrives four days after the first of its three activity events."""
    activities = [
        (day, at(days=day), None, activity_json(day, "in", 1, at(days=day)))
        for day in (1, 2, 5)
    ]
    early_tables = {"activity_messages": activities}
    late_tables = {"vehicle_messages": [(1, at(days=5), None, version(1, at()))]}
    report_df = alert_history_needs(
        spark, str(write_tables(tmp_path / "all", **early_tables, **late_tables))
    )
    assert rows(report_df) == [(0, 1, 2), (3, 1, 1), (4, 1, 0)]
    for days, expected_alerts in ((3, 2), (4, 3)):
        data_dir = write_tables(tmp_path / f"data{days}", **early_tables)
        table_by_topic = {
            "jdbc_activity_logs": "activity_messages",
            "jdbc_vehicles": "vehicle_messages",
        }
        archives = {
            topic: str(data_dir / f"{table}.parquet")
            for topic, table in table_by_topic.items()
        }
        settings = Settings(
            str(tmp_path / f"app{days}"),
            ["alerts"],
            archives=archives,
            alert_history_days=days,
        )
        run_app(spark, settings, drain=True)
        write_tables(data_dir, part=1, **late_tables)
        run_app(spark, settings, drain=True)
        assert (
            settings.topic(spark, "tracked_vehicles").read().count() == expected_alerts
        )
