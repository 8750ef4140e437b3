"""Tests that multi-partition topics have one total order, regardless of batch boundaries. All records are synthetic."""

from __future__ import annotations

import shutil
from functools import partial
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.sources.kafka import KafkaTopic, from_records
from kerbflow.sources.partitions import (
    RECORD_SCHEMA,
    ArchivedPartitions,
    PartitionClockStore,
    sequence_by_offset,
)
from kerbflow.streaming import alerts, spaces
from tests.helpers import (
    FakeTopic,
    activity_json,
    arrow,
    at,
    await_completion,
    frame,
    sensor_reading_json,
    rows,
    version,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def record(partition: int, offset: int, timestamp, value: str | None = None) -> tuple:
    return partition, offset, timestamp, None, value and value.encode()


def out_of_order_records(count: int = 120) -> list[list[tuple]]:
    """Build three partitions with different starting offsets and with duplicate and out-of-order timestamps."""
    rng = Random(2)
    return [
        [
            record(
                partition, start + 3 * n, at(minutes=n // 2 - rng.choice((0, 0, 1, 30)))
            )
            for n in range(count)
        ]
        for partition, start in enumerate((1_000_000, 0, 10))
    ]


@pytest.fixture
def data(spark, tmp_path) -> DataDir:
    sensors = [
        ("a", 7, True, None),
        ("b", 7, True, None),
        ("c", 8, True, None),
        ("off", 8, False, None),
    ]
    parking_spaces = [(id, 1, "out", None, None) for id in (7, 8, 9)]
    return DataDir(
        spark,
        str(
            write_tables(
                tmp_path / "data", sensors=sensors, parking_spaces=parking_spaces
            )
        ),
    )


@pytest.fixture
def work(spark, tmp_path) -> WorkDir:
    return WorkDir(spark, str(tmp_path / "work"))


@pytest.fixture
def topic(spark, tmp_path) -> ArchivedPartitions:
    return ArchivedPartitions(spark, str(tmp_path / "records"))


@pytest.fixture
def send(tmp_path):
    def send(*records: tuple) -> None:
        (folder := tmp_path / "records").mkdir(exist_ok=True)
        pq.write_table(
            arrow(records, RECORD_SCHEMA),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    return send


def test_log_time_is_running_max_timestamp_and_determines_seq_order(splitting):
    partitions = out_of_order_records()
    actual = rows(
        from_records(frame(splitting, sum(partitions, []), RECORD_SCHEMA)),
        "seq",
        "partition",
        "offset",
        "log_time",
    )
    for partition_id, records in enumerate(partitions):
        expected = zip(
            [offset for _, offset, *_ in records],
            accumulate([timestamp for _, _, timestamp, *_ in records], max),
        )
        assert [
            (offset, time)
            for _, partition, offset, time in actual
            if partition == partition_id
        ] == list(expected)
    assert [time for *_, time in actual] == sorted(time for *_, time in actual)


def test_offset_order_is_preserved_regardless_of_timestamps(spark):
    timestamps = {
        0: at(days=9000),
        4095: at(),
        4096: None,
        5000: at(days=-90_000),
        5001: at(days=10**6),
        2**46: at(),
    }
    records = [
        record(partition, offset, time)
        for offset, time in timestamps.items()
        for partition in (0, 1024)
    ]
    ordered = rows(from_records(frame(spark, records, RECORD_SCHEMA)), "seq", "offset")
    assert [offset for _, offset in ordered] == sorted([*timestamps, *timestamps])
    assert len({seq for seq, _ in ordered}) == len(records)
    with pytest.raises(SparkRuntimeException, match="2048 partitions"):
        sequence_by_offset(
            frame(spark, [record(2048, 0, at())], RECORD_SCHEMA)
        ).collect()


def test_seq_is_stable_across_batches_restarts_and_retries(splitting, tmp_path):
    partitions, actual = out_of_order_records(), []
    batch_bounds = [
        ((0, 50), (0, 0), (0, 1)),
        ((50, 51), (0, 100), (1, 1)),
        ((51, 120), (100, 120), (1, 120)),
    ]
    for batch_id, bounds in enumerate(batch_bounds):
        records = [
            row
            for records, (start, end) in zip(partitions, bounds)
            for row in records[start:end]
        ]
        batch_df = sequence_by_offset(frame(splitting, records, RECORD_SCHEMA))
        attempts = [
            rows(
                PartitionClockStore(splitting, str(tmp_path)).order(
                    batch_df, f"batch{batch_id}"
                )
            )
            for _ in range(2)
        ]
        assert attempts[0] == attempts[1]
        actual += attempts[0]
    assert sorted(actual) == rows(
        from_records(frame(splitting, sum(partitions, []), RECORD_SCHEMA))
    )


def test_later_reading_takes_precedence_despite_lower_offset(data, work, topic, send):
    lots = work.keyed("lots", spaces.AVAILABILITY_SCHEMA, ["parking_lot_id"])
    start_query = partial(
        spaces.start_availability,
        work.runner,
        topic,
        data.table("sensors"),
        data.table("parking_spaces"),
    )
    send(
        record(0, 1_000_000, at(), sensor_reading_json("a", "out", at())),
        record(1, 10, at(days=1), sensor_reading_json("b", "in", at())),
    )
    await_completion(start_query(lots))
    assert rows(lots.read(), "occupied_spaces") == [(1,)]
    send(record(1, 11, at(days=-5), sensor_reading_json("b", "out", at())))
    await_completion(start_query(lots))
    assert rows(lots.read(), "occupied_spaces") == [(0,)]


def test_lagging_partition_does_not_overwrite_newer_state_and_clocks_survive_crash(
    spark, data, work, topic, send, tmp_path
):
    table = spaces.load_spaces(
        spaces.open_space_table_with_provenance(spark, work.path("spaces")),
        data.read("parking_spaces"),
    )
    rejects = work.batches("rejects", spaces.REJECT_SCHEMA)
    start_query = partial(
        spaces.start_reading_updates,
        work.runner,
        topic,
        data.table("sensors"),
        table,
        rejects,
    )
    send(
        record(0, 0, at(hours=5), sensor_reading_json("a", "in", at(hours=5), 4)),
        record(0, 1, at(hours=9), "{"),
    )
    await_completion(start_query())
    shutil.rmtree(tmp_path / "work/progress/reading_updates/checkpoint/commits")
    send(
        record(1, 0, at(hours=1), sensor_reading_json("b", "out", at(hours=1))),
        record(1, 1, at(hours=8), sensor_reading_json("c", "out", at(hours=8))),
        record(0, 2, at(hours=2), sensor_reading_json("c", "in", at(hours=2))),
        record(2, 0, at(hours=23), sensor_reading_json("off", "out", at(hours=23))),
    )
    await_completion(start_query())
    assert rows(table.read()) == [
        (7, 1, "in", 4, at(hours=5), 0, 0, at(hours=5)),
        (8, 1, "in", None, at(hours=2), 0, 2, at(hours=9)),
        (9, 1, "out", None, None, None, None, None),
    ]
    assert rows(rejects.read(), "msg_value", "reason") == [("{", "not_object")]
    assert [
        clock[:2] for clock in work.runner.log_clocks("reading_updates").current()
    ] == [(0, 2), (1, 1), (2, 0)]


def test_alert_backlog_end_offset_is_tracked_per_partition(
    spark, work, topic, send, tmp_path
):
    vehicle_topic = FakeTopic(spark, tmp_path / "edits")
    alert_topic = work.topic("alerts")
    vehicle_topic.send(version(1, at(days=-1)), version(2, at()))
    batches = [
        [(0, 900, at(hours=-9)), (0, 901, at()), (1, 5, at())],
        [(1, 6, at(seconds=-5)), (2, 0, at(seconds=-5))],
    ]
    for batch in batches:
        send(
            *[
                record(partition, offset, time, activity_json(offset, "in", 1, time))
                for partition, offset, time in batch
            ]
        )
        await_completion(
            alerts.start_alerts(work.runner, topic, vehicle_topic, alert_topic)
        )
    assert sorted(int(key) for (key,) in rows(alert_topic.read(), "msg_key")) == [
        0,
        5,
        6,
        900,
        901,
    ]


def test_snapshot_of_recent_messages_avoids_full_topic_scan(spark):
    options = KafkaTopic(spark, "broker:9092", "sensors").snapshot_options(
        since=1_500_999
    )
    assert (
        options["startingTimestamp"],
        options["startingOffsetsByTimestampStrategy"],
    ) == ("1500", "latest")
