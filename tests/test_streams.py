"""Tests for streaming jobs across micro-batches, most with a restart between batches.

All messages are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import json
import logging
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.plans.streams.capture import database_to_alerts, database_to_hourly_hashes
from kerbflow.plans.streams.counts import hourly_counts_bounded_lateness
from kerbflow.schemas import ACTIVITY_TOPIC, TABLE_SCHEMAS
from kerbflow.sinks.logged import FailOnRejectSink
from kerbflow.sources.topics import ArchivedLog, replay
from kerbflow.streaming import alerts, cooldown, counts, gates, progress, spaces
from kerbflow.streaming.landing import ACTIVITY_LANDING
from tests.helpers import (
    EPOCH,
    FakeTopic,
    activity_json,
    at,
    await_completion,
    frame,
    sensor_reading_json,
    rows,
    running,
    version,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


class MutableTable:
    """An in-memory table that a test can modify between batches."""

    def __init__(self, spark, name, *table_rows):
        self.spark = spark
        self.name = name
        self.rows = list(table_rows)

    def read(self):
        return frame(self.spark, self.rows, TABLE_SCHEMAS[self.name])


@pytest.fixture
def work(spark, tmp_path) -> WorkDir:
    return WorkDir(spark, str(tmp_path / "work"))


@pytest.fixture
def moves(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "moves")


@pytest.fixture
def edits(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "edits")


@pytest.fixture
def readings(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "readings")


def vehicle(vehicle_id: int, vehicle_type: str = "car") -> tuple:
    return vehicle_id, f"P-{vehicle_id}", vehicle_type, at(), at(), True, 1


def published(topic) -> list[dict]:
    """Return one hour -> car count mapping for each batch published to a counts topic."""
    batches = groupby(
        rows(topic.read(), "arrived_at", "msg_key", "msg_value"), key=itemgetter(0)
    )
    return [
        {key[11:13]: json.loads(value)["car"] for _, key, value in batch}
        for _, batch in batches
    ]


def salt_widths(work_dir: WorkDir, job_name: str) -> list[tuple[str, int]]:
    salts_df = work_dir.spark.read.parquet(
        work_dir.runner.folder(job_name, "salts"), recursiveFileLookup=True
    )
    return rows(salts_df.where("id is null"), "side", "width")


def test_alerts_allow_one_minute_of_lateness_and_evict_expired_state(
    work, moves, edits
):
    topic = work.topic("alerts")
    start_query = partial(
        alerts.start_alerts, work.runner, moves, edits, topic, backfill_until=EPOCH
    )
    edits.send(version(1, at(days=-31)), version(1, at(days=-1), owner=2))
    edits.send(version(1, at(), tracked=False), version(2, at(days=1)))
    moves.send(activity_json(10, "in", 1, at(days=-20)))
    moves.send(
        activity_json(11, "out", 1, at(days=1)), activity_json(12, "in", 3, at(days=1))
    )
    state_metrics = await_completion(start_query()).lastProgress.stateOperators[0]
    assert rows(topic.read(), "msg_key") == [("10",), ("11",)]
    assert state_metrics.numRowsRemoved == 2

    moves.send(
        activity_json(13, "in", 1, at(days=1, seconds=-60)),
        activity_json(14, "in", 1, at(days=1, seconds=-61)),
    )
    edits.send(version(3, at(days=1)))
    await_completion(start_query())
    assert rows(topic.read(), "msg_key") == [("10",), ("11",), ("12",), ("13",)]


def test_untracked_vehicle_updates_advance_watermark_and_evict_alert_state(
    work, moves, edits
):
    edits.send(version(1, at()))
    with running(
        work, alerts.start_alerts, moves, edits, work.topic("alerts")
    ) as query:
        for day in (1, 40, 83):
            moves.send(
                *[activity_json(i, "in", i or None, at(days=day)) for i in range(50)]
            )
            edits.send(version(99, at(days=day), tracked=False))
            query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 49


def test_future_dated_messages_in_both_topics_do_not_suppress_alerts(
    work, moves, edits
):
    topic = work.topic("alerts")
    start_query = partial(alerts.start_alerts, work.runner, moves, edits, topic)
    edits.send(version(1, at()), version(2, at(days=90)), arrived_at=at())
    moves.send(activity_json(10, "out", 3, at(days=90)), arrived_at=at())
    await_completion(start_query())
    for i in (11, 12):
        moves.send(activity_json(i, "in", 1, at(hours=i)), arrived_at=at(hours=i))
        await_completion(start_query())
    assert rows(topic.read(), "msg_key") == [("11",), ("12",)]


def test_default_backfill_bypasses_state_and_on_time_versions_still_match(
    work, moves, edits
):
    topic = work.topic("alerts")
    start_query = partial(alerts.start_alerts, work.runner, moves, edits, topic)
    edits.send(version(1, at(days=-40)), version(9, at(), tracked=False))
    moves.send(
        *[activity_json(day, "in", 1, at(days=-day)) for day in range(9, 41)],
        activity_json(0, "in", 2, at(seconds=-60)),
    )
    assert (
        await_completion(start_query())
        .recentProgress[0]
        .stateOperators[0]
        .numRowsUpdated
        == 1
    )
    edits.send(version(2, at(seconds=-60)))
    await_completion(start_query())
    assert sorted(int(key) for (key,) in rows(topic.read(), "msg_key")) == [
        0,
        *range(10, 41),
    ]


def test_backfill_is_published_once_and_bypasses_state(work, moves, edits):
    topic = work.topic("alerts")
    start_query = partial(alerts.start_alerts, work.runner, moves, edits, topic)
    edits.send(version(1, at(days=-50)), version(1, at(days=-30)))
    event_times = {10: at(days=-25), 11: at(seconds=-1), 12: at(), 13: at(seconds=1)}
    moves.send(
        *[
            activity_json(activity_id, "in", 1, event_time)
            for activity_id, event_time in event_times.items()
        ]
    )
    first_batch = await_completion(start_query(backfill_until=at())).recentProgress[0]
    assert rows(topic.read(), "msg_key") == [("10",), ("10",), ("11",), ("12",)]
    assert first_batch.stateOperators[0].numRowsUpdated == 3

    edits.send(version(1, at(seconds=1)))
    await_completion(start_query(backfill_until=at(days=1)))
    assert rows(topic.read(), "msg_key") == [
        ("10",),
        ("10",),
        ("11",),
        ("12",),
        ("13",),
    ]


def test_logs_warning_when_batch_drops_late_rows(work, moves, edits, caplog):
    edits.send(version(1, at(days=1)))
    moves.send(activity_json(10, "in", 1, at(days=1)))
    start_query = partial(
        alerts.start_alerts,
        work.runner,
        moves,
        edits,
        work.topic("alerts"),
        backfill_until=EPOCH,
    )
    progress_updates = [await_completion(start_query()).recentProgress[0]]
    moves.send(activity_json(11, "in", 1, at()))
    progress_updates.append(await_completion(start_query()).recentProgress[0])
    with caplog.at_level(logging.INFO, progress.log.name):
        for batch_progress in progress_updates:
            progress.log_progress(batch_progress)
    assert [record.levelname for record in caplog.records] == ["INFO", "WARNING"]
    assert (
        "2 in state, 1 dropped as late, watermark 2025-03-03T23:59"
        in caplog.messages[1]
    )


@pytest.mark.parametrize("wait", [timedelta(seconds=25), timedelta(hours=2)])
def test_frequent_vehicle_activity_notifies_once_per_cooldown(spark, work, moves, wait):
    output = work.batches("notifications", cooldown.NOTIFICATION_SCHEMA)
    event_times = [at(seconds=7 * n) for n in range(3000)]
    for batch_times in (event_times[:1700], event_times[1650:]):
        moves.send(
            *[activity_json(None, "in", 1, event_time) for event_time in batch_times]
        )
        await_completion(
            cooldown.start_cooldown(
                work.runner,
                moves,
                MutableTable(spark, "vehicles", vehicle(1)),
                output,
                wait,
            )
        )

    expected, suppressed_count = [], 0
    for event_time in event_times[:1700] + event_times[1650:]:
        if expected and event_time < expected[-1][0] + wait:
            suppressed_count += 1
        else:
            expected = [*expected, (event_time, suppressed_count)]
            suppressed_count = 0
    assert rows(output.read(), "event_time", "suppressed_before") == expected


def test_unmatched_activity_is_emitted_after_both_watermarks_advance(
    work, moves, edits
):
    output = work.batches("pairs", alerts.VERSION_PAIR_SCHEMA)
    edits.send(version(2, at()))
    moves.send(
        activity_json(10, "in", 1, at()),
        activity_json(11, "in", 2, at(days=2)),
        activity_json(12, "in", 4, at(days=2)),
    )
    with running(work, alerts.start_version_pairs, moves, edits, output) as query:
        query.processAllAvailable()
        assert rows(output.read(), "activity_log_id", "version_seq") == [(11, 1)]
        edits.send(version(3, at(days=2)))
        query.processAllAvailable()
    assert rows(output.read(), "activity_log_id", "version_seq") == [
        (10, None),
        (11, 1),
    ]
    finalized_df = alerts.finalize_version_pairs(moves, output)
    assert rows(finalized_df, "activity_log_id", "version_seq") == [
        (10, None),
        (11, 1),
        (12, None),
    ]

    edits.send(version(3, at(days=4)))
    moves.send(activity_json(13, "in", 3, at(days=3)))
    await_completion(alerts.start_version_pairs(work.runner, moves, edits, output))
    assert rows(output.read(), "activity_log_id", "version_seq") == [
        (10, None),
        (11, 1),
        (12, None),
        (13, 2),
    ]


def test_skewed_vehicle_is_salted_without_duplicating_unmatched_activity(
    splitting, tmp_path
):
    work = WorkDir(splitting, str(tmp_path / "work"))
    moves = FakeTopic(splitting, tmp_path / "moves")
    edits = FakeTopic(splitting, tmp_path / "edits")
    output = work.batches("pairs", alerts.VERSION_PAIR_SCHEMA)
    edits.send(*[version(1, at(days=day)) for day in range(60)])
    moves.send(
        activity_json(10, "in", 1, at(days=-1)),
        activity_json(11, "in", 1, at()),
        activity_json(12, "in", 2, at(days=70)),
    )
    await_completion(alerts.start_version_pairs(work.runner, moves, edits, output))
    assert [
        (side, width > 1) for side, width in salt_widths(work, "version_pairs")
    ] == [("versions", True)]
    assert rows(output.read(), "activity_log_id", "version_seq") == [
        (10, None),
        (11, 1),
    ]


def test_untracking_in_later_batch_suppresses_pending_alert(work, moves, edits):
    output = work.batches("alerts", alerts.LATEST_VERSION_ALERT_SCHEMA)
    start_query = partial(
        alerts.start_latest_version_alerts, work.runner, moves, edits, output
    )
    edits.send(version(1, at()), version(2, at()))
    moves.send(
        activity_json(10, "in", 1, at(hours=2)), activity_json(11, "in", 2, at(hours=2))
    )
    processor = await_completion(start_query())
    assert rows(output.read()) == []
    assert rows(processor.all_results(), "activity_log_id") == [(10,), (11,)]

    edits.send(version(1, at(hours=1), tracked=False), version(3, at(hours=5)))
    moves.send(activity_json(12, "in", 4, at(hours=5)))
    await_completion(start_query())
    assert rows(output.read(), "activity_log_id") == [(11,)]


def test_pending_entries_survive_restart_and_are_not_finalized_by_future_timestamps(
    work, moves
):
    output = work.batches("overstays", gates.OVERSTAY_SCHEMA)
    start_query = partial(gates.start_overstays, work.runner, moves, output)
    entries = [activity_json(i, "in", i, at()) for i in (1, 2)]
    moves.send(*entries, activity_json(3, "out", 3, at(days=90)), arrived_at=at())
    await_completion(start_query())
    assert rows(output.read()) == []

    moves.send(
        activity_json(4, "out", 2, at(hours=24)),
        activity_json(5, "in", 5, at(hours=25)),
        arrived_at=at(hours=25),
    )
    await_completion(start_query())
    moves.send(*entries, arrived_at=at(hours=26))
    await_completion(start_query())
    assert rows(output.read()) == [(1, 1, at(), at(hours=24))]


def test_reading_in_later_batch_is_matched_to_its_entry(spark, work, moves, readings):
    output = work.batches("searches", gates.SPACE_SEARCH_SCHEMA)
    sensors = MutableTable(spark, "sensors", ("a", 7, True, None))
    parking_spaces = MutableTable(spark, "parking_spaces", (7, 1, "out", None, None))
    start_query = partial(
        gates.start_searches,
        work.runner,
        moves,
        readings,
        sensors,
        parking_spaces,
        output,
    )
    moves.send(activity_json(1, "in", 1, at()), activity_json(2, "in", 2, at()))
    await_completion(start_query())
    readings.send(
        sensor_reading_json("a", "in", at(seconds=95.5), 1),
        sensor_reading_json("a", "in", at(hours=1), 2),
    )
    moves.send(activity_json(3, "in", 3, at(hours=1)))
    await_completion(start_query())
    assert rows(output.read(), "vehicle_id", "parking_space_id", "search_seconds") == [
        (1, 7, 95),
        (2, None, None),
    ]


def test_each_batch_publishes_all_hours_using_current_vehicle_snapshot(
    spark, work, moves
):
    vehicles = MutableTable(spark, "vehicles", vehicle(1), vehicle(2, "truck"))
    topic = work.topic("counts")
    with running(work, counts.start_hourly_counts, moves, vehicles, topic) as query:
        moves.send(
            activity_json(1, "in", 1, at()),
            activity_json(2, "in", 2, at()),
            activity_json(3, "in", 1, at(hours=9)),
        )
        query.processAllAvailable()
        vehicles.rows[1] = vehicle(2, "car")
        moves.send(activity_json(4, "out", 2, at()), None)
        query.processAllAvailable()
    assert published(topic) == [{"00": 1, "09": 1}, {"00": 2, "09": 1}]


def test_closing_counts_publish_only_changes_and_evict_closed_windows(
    spark, work, moves
):
    topic = work.topic("counts")
    start_query = partial(
        counts.start_closing_hourly_counts,
        work.runner,
        moves,
        MutableTable(spark, "vehicles", vehicle(1)),
        topic,
    )
    event_times = (at(), at(hours=8), at(hours=9, seconds=59))
    moves.send(
        *[
            activity_json(activity_id, "in", 1, event_time)
            for activity_id, event_time in enumerate(event_times, start=1)
        ]
    )
    await_completion(start_query())
    moves.send(activity_json(4, "in", 1, at()), activity_json(5, "in", 1, at(hours=8)))
    await_completion(start_query())
    assert published(topic) == [{"00": 1, "08": 1, "09": 1}, {"08": 2}]
    assert rows(counts.open_hours(work.runner).read(), "window_start") == [
        (at(hours=8),),
        (at(hours=9),),
    ]


def test_vehicle_registered_mid_stream_is_counted_from_next_batch(
    spark, work, moves, tmp_path
):
    data_path = write_tables(tmp_path / "data", vehicles=[vehicle(1)])
    vehicles = DataDir(spark, str(data_path)).table("vehicles")
    topic = work.topic("counts")
    hourly_table = work.keyed("hours", counts.LOT_HOUR_SCHEMA, counts.LOT_HOUR_KEYS)
    with (
        running(
            work, counts.start_closing_hourly_counts, moves, vehicles, topic
        ) as closing_query,
        running(
            work, counts.start_lot_hour_counts, moves, vehicles, hourly_table
        ) as lot_query,
    ):
        for part in (1, 2):
            moves.send(activity_json(1, "in", 1, at()), activity_json(2, "in", 2, at()))
            closing_query.processAllAvailable()
            lot_query.processAllAvailable()
            write_tables(data_path, part=part, vehicles=[vehicle(part + 1)])
    assert published(topic) == [{"00": 1}, {"00": 3}]
    assert rows(hourly_table.read(), "car") == [(3,)]


@pytest.mark.parametrize("stopped_midway", [False, True])
def test_bounded_lateness_counts_process_each_message_exactly_once_across_runs(
    spark, work, tmp_path, stopped_midway
):
    messages = [
        (seq, at(hours=1), None, activity_json(seq, "in", 1, at(minutes=seq)))
        for seq in range(12)
    ]
    data_path = str(
        write_tables(
            tmp_path / "data", vehicles=[vehicle(1)], activity_messages=messages[:6]
        )
    )
    if stopped_midway:
        with pytest.raises(ZeroDivisionError):
            replay(
                DataDir(spark, data_path).read("activity_messages"),
                work.topic(ACTIVITY_TOPIC),
                3,
                lambda: 1 / 0,
            )
    else:
        assert rows(
            hourly_counts_bounded_lateness(spark, data_path, work.folder), "car"
        ) == [(6,)]
    write_tables(tmp_path / "data", part=1, activity_messages=messages[6:])
    for _ in range(2):
        assert rows(
            hourly_counts_bounded_lateness(spark, data_path, work.folder), "car"
        ) == [(12,)]


def test_future_dated_message_is_counted_without_closing_windows(spark, work, moves):
    topic = work.topic("counts")
    future_time = at(days=90, hours=5)
    start_query = partial(
        counts.start_closing_hourly_counts,
        work.runner,
        moves,
        MutableTable(spark, "vehicles", vehicle(1)),
        topic,
    )
    first_batch = (at(), at(hours=2), future_time)
    second_batch = (at(), at(hours=2), at(hours=3), future_time)
    for event_times in (first_batch, second_batch):
        moves.send(
            *[activity_json(None, "in", 1, event_time) for event_time in event_times],
            arrived_at=at(hours=2, minutes=30),
        )
        await_completion(start_query())
    assert published(topic) == [
        {"00": 1, "02": 1, "05": 1},
        {"02": 2, "03": 1, "05": 2},
    ]


def test_lot_counts_are_stateless_or_evict_closed_windows(spark, work, moves):
    hourly_table = work.keyed("hours", counts.LOT_HOUR_SCHEMA, counts.LOT_HOUR_KEYS)
    window_table = work.keyed(
        "windows", counts.LOT_WINDOW_SCHEMA, counts.LOT_WINDOW_KEYS
    )
    for _ in range(2):
        moves.send(
            activity_json(1, "in", 1, at()),
            activity_json(2, "in", 1, at(hours=8, minutes=5)),
        )
        hourly_query = await_completion(
            counts.start_lot_hour_counts(
                work.runner,
                moves,
                MutableTable(spark, "vehicles", vehicle(1)),
                hourly_table,
            )
        )
        sliding_query = await_completion(
            counts.start_sliding_traffic(
                work.runner, moves, window_table, lateness=timedelta(minutes=1)
            )
        )
    assert rows(hourly_table.read(), "hour_start", "car") == [
        (at(), 2),
        (at(hours=8), 2),
    ]
    assert rows(window_table.read(), "entries") == [(1,)] * 4 + [(2,)] * 4
    assert [
        state.numRowsTotal
        for query in (hourly_query, sliding_query)
        for state in query.lastProgress.stateOperators
    ] == [4]


def test_sliding_windows_accept_late_messages_without_state_store(work, moves):
    window_table = work.keyed(
        "windows", counts.LOT_WINDOW_SCHEMA, counts.LOT_WINDOW_KEYS
    )
    for batch in (
        [("in", at()), ("in", at(days=90))],
        [("out", at(minutes=15)), ("exit", at(minutes=29))],
    ):
        moves.send(
            *[
                activity_json(None, activity_type, None, event_time)
                for activity_type, event_time in batch
            ]
        )
        assert (
            await_completion(
                counts.start_sliding_traffic(work.runner, moves, window_table)
            ).lastProgress.stateOperators
            == []
        )
    actual = [
        row[1:]
        for row in rows(
            window_table.read(), "window_start", "entries", "exits", "net_inflow"
        )
    ]
    assert actual == [(1, 0, 1), *[(1, 2, -1)] * 3, (0, 2, -2), *[(1, 0, 1)] * 4]
    assert count_last_written_rows(window_table) == 4


def count_last_written_rows(table) -> int:
    return table.spark.read.parquet(
        f"{table.folder.path}/{table.folder.names()[-1]}"
    ).count()


def test_small_batch_rewrites_only_affected_lots_bursts_and_events(
    spark, work, readings, moves, edits
):
    sensors = MutableTable(
        spark, "sensors", *[(f"s{n}", n, True, None) for n in range(40)]
    )
    parking_spaces = MutableTable(
        spark, "parking_spaces", *[(n, n // 2, "out", None, None) for n in range(40)]
    )
    availability_table = work.keyed(
        "lots", spaces.AVAILABILITY_SCHEMA, ["parking_lot_id"]
    )
    burst_table = work.keyed("runs", spaces.BURST_SCHEMA, spaces.BURST_KEYS)
    output = work.batches("alerts", alerts.LATEST_VERSION_ALERT_SCHEMA)
    for batch_size, second in ((40, 0), (1, 30)):
        readings.send(
            *[
                sensor_reading_json(f"s{n}", "in", at(seconds=second))
                for n in range(batch_size)
            ]
        )
        edits.send(*[version(n, at(seconds=second)) for n in range(batch_size)])
        moves.send(activity_json(1, "in", 0, at(seconds=second)))
        await_completion(
            spaces.start_availability(
                work.runner, readings, sensors, parking_spaces, availability_table
            )
        )
        await_completion(spaces.start_bursts(work.runner, readings, burst_table))
        processor = await_completion(
            alerts.start_latest_version_alerts(work.runner, moves, edits, output)
        )
    assert [
        count_last_written_rows(table)
        for table in (availability_table, burst_table, processor.buffer)
    ] == [1, 1, 2]
    assert [
        table.read().count()
        for table in (availability_table, burst_table, processor.buffer)
    ] == [20, 40, 43]


def test_archived_log_streams_one_file_per_trigger(spark, work, moves):
    for activity_id in (1, 2):
        moves.send(
            activity_json(activity_id, "in", 1, at()), activity_json(1, "in", 1, at())
        )
    archived_log = ArchivedLog(
        spark, str(moves.path), options={"maxFilesPerTrigger": "1"}
    )
    output = work.batches("unique", gates.UNIQUE_ACTIVITY_SCHEMA)
    await_completion(gates.start_dedup(work.runner, archived_log, output))
    assert output.batch_count() == 2
    assert rows(output.read(), "activity_log_id") == [(1,), (2,)]


def test_deactivating_sensor_drops_only_subsequent_readings(spark, work, readings):
    sensors = MutableTable(spark, "sensors", ("a", 7, True, at(days=9)))
    topic = work.topic("states")
    start_query = partial(
        spaces.start_space_states, work.runner, readings, sensors, topic
    )
    readings.send(
        sensor_reading_json("a", "out", at()), sensor_reading_json("b", "out", at())
    )
    await_completion(start_query())
    sensors.rows = [("a", 7, False, None), ("b", None, True, None)]
    readings.send(
        sensor_reading_json("a", "in", at(), 5), sensor_reading_json("b", "in", at(), 5)
    )
    await_completion(start_query())
    assert rows(topic.read(), "seq", "msg_key", "msg_value") == [
        (1, "7", '{"state":"out","updated_at":"2025-03-03 00:00:00.000000"}'),
        (
            4,
            None,
            '{"vehicle_id":5,"state":"in","updated_at":"2025-03-03 00:00:00.000000"}',
        ),
    ]


def test_invalid_space_states_are_rejected_at_envelope_or_update_stage(
    spark, work, readings
):
    envelopes = work.topic("envelopes")
    rejects = work.batches("rejects", spaces.REJECT_SCHEMA)
    readings.send('{"state":"in"}', key="x")
    readings.send(
        "{",
        '{"updated_at":"2025-03-03 00:00:00.000000"}',
        '{"state":"in","updated_at":"soon"}',
        key="7",
    )
    await_completion(
        spaces.start_space_envelopes(work.runner, readings, envelopes, rejects)
    )

    space_table = spaces.open_space_table(spark, work.path("spaces"))
    with pytest.raises(FileNotFoundError):
        spaces.start_space_updates(work.runner, envelopes, space_table, rejects)
    spaces.load_spaces(
        space_table,
        MutableTable(spark, "parking_spaces", (7, 1, "out", None, None)).read(),
    )
    await_completion(
        spaces.start_space_updates(work.runner, envelopes, space_table, rejects)
    )
    expected_reasons = [
        (1, "bad_key"),
        (2, "bad_value"),
        (3, "no_state"),
        (4, "unreadable_time"),
    ]
    assert rows(rejects.read(), "seq", "reason") == expected_reasons
    assert rows(rejects.read().where("seq = 2"), "msg_key", "msg_value") == [("7", "{")]
    assert rows(space_table.read(), "state") == [("out",)]


def test_late_message_merges_two_bursts(work, readings):
    burst_table = work.keyed("bursts", spaces.BURST_SCHEMA, spaces.BURST_KEYS)
    start_query = partial(spaces.start_bursts, work.runner, readings, burst_table)
    readings.send(
        *[
            sensor_reading_json("a", "in", at(seconds=second))
            for second in (0, 1, 121, 122)
        ]
    )
    await_completion(start_query())
    assert rows(spaces.read_bursts(burst_table, 2), "messages") == [(2,), (2,)]
    readings.send(sensor_reading_json("a", "out", at(seconds=61)))
    await_completion(start_query())
    assert rows(spaces.read_bursts(burst_table, 2)) == [
        ("a", at(), at(seconds=122), 5, 4, 1)
    ]


def test_finalized_burst_is_written_only_after_watermark_passes(work, readings):
    burst_table = work.keyed("bursts", spaces.BURST_SCHEMA, spaces.BURST_KEYS)
    readings.send(
        *[
            sensor_reading_json("a", "in", at(seconds=second))
            for second in (0, 1, 3600, 3601)
        ]
    )
    await_completion(
        spaces.start_finalized_bursts(
            work.runner,
            readings,
            burst_table,
            min_messages=2,
            lateness=timedelta(minutes=1),
        )
    )
    assert rows(burst_table.read(), "started_at") == [(at(),)]


def test_landing_partitions_valid_messages_by_date_and_quarantines_invalid_ones(
    spark, work, moves, tmp_path
):
    landing_path = tmp_path / "landed"
    moves.send(
        activity_json(1, "", 1, at()),
        None,
        "[]",
        activity_json(2, "in", None, None),
        activity_json(3, "in", 1, at(days=1)),
    )
    await_completion(ACTIVITY_LANDING.start(work.runner, moves, str(landing_path)))
    assert rows(ACTIVITY_LANDING.table(spark, str(landing_path)), "seq") == [(1,), (5,)]
    assert rows(
        ACTIVITY_LANDING.quarantine(spark, str(landing_path)),
        "seq",
        "reason",
        "bad_fields",
    ) == [
        (2, "no_value", None),
        (3, "not_object", None),
        (4, "bad_fields", "timestamp,vehicle_id"),
    ]
    partitions = sorted(
        partition_dir.name
        for partition_dir in (landing_path / "outcome=landed").iterdir()
    )
    assert partitions == ["event_date=2025-03-03", "event_date=2025-03-04"]


@pytest.mark.parametrize("job", [database_to_alerts, database_to_hourly_hashes])
def test_rerun_on_unchanged_tables_publishes_nothing(spark, tmp_path, job):
    data_path = write_tables(
        tmp_path / "data",
        vehicles=[vehicle(1)],
        activity_logs=[(1, "in", 1, at(hours=1), 1)],
    )
    run_job = partial(job, spark, str(data_path), str(tmp_path / "work"))
    first_result = rows(run_job())
    topic_files = sorted((tmp_path / "work/topics").rglob("*.parquet"))
    assert len(first_result) == 1
    assert rows(run_job()) == first_result
    assert sorted((tmp_path / "work/topics").rglob("*.parquet")) == topic_files

    write_tables(
        data_path, part=1, activity_logs=[(2, "out", 1, at(hours=1, minutes=5), 1)]
    )
    assert rows(run_job()) != first_result


def test_fail_on_reject_sink_persists_invalid_message_and_fails_query(
    spark, work, readings
):
    rejects = FailOnRejectSink(spark, work.path("rejects"), spaces.REJECT_SCHEMA)
    readings.send("{", key="7")
    with pytest.raises(StreamingQueryException, match="rejected"):
        await_completion(
            spaces.start_space_envelopes(
                work.runner, readings, work.topic("envelopes"), rejects
            )
        )
    assert rows(rejects.read(), "msg_value") == [("{",)]


def test_alerts_support_created_at_fallback_and_hot_vehicle_salting(work, moves, edits):
    topic = work.topic("alerts")
    initial_version = version(1, None)
    edits.send(initial_version)
    moves.send(
        *[activity_json(day, "in", 1, EPOCH + timedelta(days=day)) for day in range(40)]
    )
    options = {
        "version_time": F.coalesce("updated_at", "created_at"),
        "hot_vehicles": [1],
    }
    await_completion(alerts.start_alerts(work.runner, moves, edits, topic, **options))
    assert sorted(int(key) for (key,) in rows(topic.read(), "msg_key")) == list(
        range(31)
    )
    assert salt_widths(work, "alerts") == [("activities", 2)]
