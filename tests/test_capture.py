"""Tests that change data capture never drops or duplicates rows, regardless of poll timing or interruptions."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbflow.records.activities import ACTIVITY_CAPTURE
from kerbflow.records.vehicles import VEHICLE_CAPTURE
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sources.capture import Cursor, Poller, read_stored_cursor
from kerbflow.sources.gaps import compute_covering_spans
from kerbflow.sources.topics import FolderTopic
from tests.helpers import at, frame, ms, rows

pytestmark = pytest.mark.usefixtures("side_by_side")


class FakeSourceTable:
    """Mutable in-memory source table, paired with the topic its changes are published to."""

    def __init__(self, spark, folder, name, capture):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.capture = capture
        self.rows = {}
        self.topic = FolderTopic(spark, str(folder / "topic"))

    def read(self):
        return frame(
            self.spark,
            [(id, *row) for id, row in self.rows.items()],
            TABLE_SCHEMAS[self.name],
        )

    def read_where(self, predicate):
        return self.read().where(predicate)

    def poller(self, topic=None, **options) -> Poller:
        return Poller(
            self.spark,
            self.capture,
            self,
            topic or self.topic,
            str(self.folder / "progress"),
            **options,
        )

    def sent(self) -> list[int]:
        return [
            json.loads(value)["id"]
            for _, value in rows(self.topic.read(), "seq", "msg_value")
        ]


@pytest.fixture
def activities(spark, tmp_path) -> FakeSourceTable:
    return FakeSourceTable(spark, tmp_path, "activity_logs", ACTIVITY_CAPTURE)


@pytest.fixture
def vehicles(spark, tmp_path) -> FakeSourceTable:
    return FakeSourceTable(spark, tmp_path, "vehicles", VEHICLE_CAPTURE)


def vehicle(created_at, updated_at=None) -> tuple:
    return "P", "car", created_at, updated_at, True, 1


def test_publishes_inserts_once_and_ignores_updates(activities):
    activities.rows = dict.fromkeys([-4, 2, 9], ("in", 1, at(), 1))
    activities.poller(max_rows=2).catch_up()
    assert activities.topic.batches.batch_count() == 2

    activities.rows |= {2: ("out", 1, at(), 1), 10: (None, None, None, None)}
    activities.poller().catch_up()
    assert activities.sent() == [-4, 2, 9, 10]

    files_before = sorted(activities.folder.rglob("*"))
    assert not activities.poller().poll()
    assert sorted(activities.folder.rglob("*")) == files_before


def test_poller_prunes_own_old_checkpoints_but_not_those_of_earlier_runs(activities):
    for ids in (range(3), range(6)):
        activities.rows = dict.fromkeys(ids, ("in", 1, at(), 1))
        activities.poller(max_rows=1).catch_up()
    assert activities.sent() == list(range(6))
    assert sorted(
        int(checkpoint.name) for checkpoint in activities.folder.glob("progress/*/0*")
    ) == [2, 2, 5, 5]


def test_republishes_updated_vehicle(vehicles):
    vehicles.rows = {
        1: vehicle(at(hours=1)),
        2: vehicle(at(), at(hours=2)),
        3: vehicle(None),
    }
    vehicles.poller().catch_up()
    vehicles.rows[1] = vehicle(at(hours=1), at(hours=3))
    vehicles.poller().catch_up()
    assert vehicles.sent() == [1, 2, 1]


def test_resumes_between_rows_with_equal_change_timestamps(vehicles):
    vehicles.rows = dict.fromkeys(range(1, 7), vehicle(at(days=-1), at()))
    assert vehicles.poller(start=Cursor(ms(at()) * 1000, 1), max_rows=2).poll()
    assert sorted(vehicles.sent()) == [2, 3]
    vehicles.poller(max_rows=2).catch_up()
    assert sorted(vehicles.sent()) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("published", [False, True])
def test_recovers_from_crash_before_or_after_publish(activities, published):
    class FailingTopic:
        def publish(self, messages, token):
            if published:
                activities.topic.publish(messages, token)
            raise ConnectionError

    activities.rows = dict.fromkeys([1, 2], ("in", 1, at(), 1))
    with pytest.raises(ConnectionError):
        activities.poller(FailingTopic()).poll()
    assert activities.poller().cursor == Cursor()

    activities.rows[3] = ("in", 1, at(), 1)
    activities.poller().catch_up()
    assert activities.sent() == [1, 2, 3]


def test_defers_changes_within_settle_window(vehicles):
    vehicles.capture = replace(VEHICLE_CAPTURE, settle=timedelta(hours=1))
    now = datetime.now(UTC).replace(tzinfo=None)
    vehicles.rows = {1: vehicle(now - timedelta(hours=2)), 2: vehicle(now)}
    vehicles.poller().catch_up()
    assert vehicles.sent() == [1]


@pytest.mark.parametrize(
    "cursors, expected",
    [
        ([], [1, 2]),
        ([("vehicles", 5, None)], [1, 2]),
        ([("vehicles", None, at(hours=1))], [2]),
    ],
)
def test_null_or_missing_cursor_sorts_before_all_values(
    spark, vehicles, cursors, expected
):
    vehicles.rows = {1: vehicle(at()), 2: vehicle(at(hours=1))}
    vehicles.poller(
        start=read_stored_cursor(
            frame(spark, cursors, TABLE_SCHEMAS["capture_cursors"]), "vehicles"
        )
    ).catch_up()
    assert vehicles.sent() == expected


class FakeClock:
    """Clock that tests advance manually by setting ``seconds``."""

    def __init__(self):
        self.seconds = 0

    def __call__(self) -> datetime:
        return at(seconds=self.seconds).replace(tzinfo=UTC)


@pytest.fixture
def settling(activities) -> FakeSourceTable:
    activities.capture = replace(ACTIVITY_CAPTURE, settle=timedelta(seconds=10))
    return activities


def commit(source: FakeSourceTable, *ids: int) -> None:
    source.rows |= dict.fromkeys(ids, ("in", 1, at(), 1))


def test_late_commit_behind_cursor_is_published_once_while_gap_is_open(settling):
    clock = FakeClock()
    poller = settling.poller(clock=clock)
    commit(settling, 1, 2, 6, 9)
    poller.catch_up()
    assert rows(poller.open_gaps(), "low", "high") == [(-(2**63), 0), (3, 5), (7, 8)]

    clock.seconds = 5
    commit(settling, 4, 7, 8, 11)
    poller.catch_up()
    assert rows(poller.open_gaps(), "low", "high") == [
        (-(2**63), 0),
        (3, 3),
        (5, 5),
        (10, 10),
    ]

    # This row may have committed before its gap expired, so the gap is read one last time.
    clock.seconds = 12
    commit(settling, 3)
    poller.catch_up()
    assert rows(poller.open_gaps(), "low", "high") == [(10, 10)]

    commit(settling, 5)
    files_before = sorted(settling.folder.rglob("*"))
    assert not poller.poll() and sorted(settling.folder.rglob("*")) == files_before
    assert settling.sent() == [1, 2, 3, 4, 6, 7, 8, 9, 11]


def test_gaps_expire_when_poller_restarts_between_polls(settling):
    clock = FakeClock()
    for clock.seconds in (0, 20, 40):
        commit(settling, clock.seconds)
        settling.poller(clock=clock).poll()
    assert rows(settling.poller().open_gaps(), "low", "high") == [(21, 39)]


def test_gaps_exceeding_query_limit_survive_restarts_and_small_batches(settling):
    ids = [-(2**63), *range(400), 2**63 - 1]
    for batch_ids in (ids[::3], ids[2::3], ids[1::3]):
        commit(settling, *batch_ids)
        settling.poller(max_rows=100, clock=FakeClock()).catch_up()
        assert settling.sent() == sorted(settling.rows)
    assert rows(settling.poller().open_gaps(), "low", "high") == [
        (1 - 2**63, -1),
        (400, 2**63 - 2),
    ]


@pytest.mark.parametrize("most", [1, 2, 4, 9])
def test_spans_cover_all_gaps_with_fewest_extra_ids(spark, splitting, most):
    gaps = [
        (-(2**63), -(2**63)),
        (3, 4),
        (6, 6),
        (40, 41),
        (44, 50),
        (90, 90),
        (92, 95),
        (99, 99),
        (2**62, 2**63 - 1),
    ]

    def build_spans(split_points: tuple[int, ...]) -> list[tuple[int, int]]:
        return [
            (gaps[start][0], gaps[end - 1][1])
            for start, end in zip((0, *split_points), (*split_points, len(gaps)))
        ]

    candidates = map(build_spans, combinations(range(1, len(gaps)), most - 1))
    expected = min(candidates, key=lambda spans: sum(high - low for low, high in spans))
    assert (
        compute_covering_spans(
            frame(splitting, gaps[::-1], "low long, high long"), most
        )
        == expected
    )


def test_poll_with_many_gaps_reads_only_id_column_of_published_rows(settling):
    commit(settling, *range(0, 400, 2))
    poller = settling.poller(clock=FakeClock())
    poller.catch_up()

    def guarded_read_where(predicate):
        guarded_col = F.when(
            F.col("id") % 2 == 0, F.raise_error("fetched again")
        ).otherwise(F.col("activity_type"))
        # Without the shuffle, Spark evaluates every column of an in-memory table before column pruning.
        return (
            settling.read()
            .where(predicate)
            .repartition(1)
            .withColumn("activity_type", guarded_col)
        )

    settling.read_where = guarded_read_where
    files_before = sorted(settling.folder.rglob("*"))
    assert not poller.poll() and sorted(settling.folder.rglob("*")) == files_before

    commit(settling, 7, 201, 397, 401)
    poller.catch_up()
    assert settling.sent() == sorted(settling.rows)
    assert poller.open_gaps().count() == 200 - 3 + 1


@pytest.mark.parametrize("published", [False, True])
def test_row_committed_between_crash_and_retry_is_published_once(settling, published):
    class FailingTopic:
        def publish(self, messages, token):
            if published:
                settling.topic.publish(messages, token)
            raise ConnectionError

    commit(settling, 1, 3)
    with pytest.raises(ConnectionError):
        settling.poller(FailingTopic()).poll()
    commit(settling, 2)
    settling.poller().catch_up()
    assert settling.sent() == [1, 2, 3]


def test_heartbeats_follow_changes_and_lag_by_settle_window(vehicles, activities):
    vehicles.capture, clock = (
        replace(VEHICLE_CAPTURE, settle=timedelta(seconds=5)),
        FakeClock(),
    )
    vehicles.rows = {1: vehicle(at(seconds=-6)), 2: vehicle(at(seconds=-4))}
    poller = vehicles.poller(heartbeat=timedelta(seconds=30), clock=clock)
    for clock.seconds in (0, 29, 30):
        poller.catch_up()
    messages = [
        (key, json.loads(value))
        for _, key, value in rows(vehicles.topic.read(), "seq", "msg_key", "msg_value")
    ]
    assert [payload if key else payload["id"] for key, payload in messages] == [
        1,
        {"updated_at": ms(at(seconds=-5))},
        2,
        {"updated_at": ms(at(seconds=25))},
    ]
    with pytest.raises(ValueError, match="change time"):
        activities.poller(heartbeat=timedelta(seconds=30))
