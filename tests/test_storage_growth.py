"""Tests that per-batch writes, reads and file listings do not grow with table or topic size."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbflow.plans.folders import WorkDir
from kerbflow.session import configure
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sinks.logged import CommitLogFolder
from kerbflow.sinks.ranges import RANGE_BYTES_CONF, RangePartitionedTable
from kerbflow.storage import get_java_class
from tests.helpers import at, frame, ms, rows, running

SCHEMA = "id long, value long"


@pytest.fixture
def small_ranges(spark):
    session = configure(spark.newSession())
    session.conf.set(RANGE_BYTES_CONF, str(100_000))
    return session


class BytesWrittenTracker:
    """Track the cumulative size of Parquet files seen in a folder, including files that are later deleted."""

    def __init__(self, folder):
        self.folder, self.sizes = folder, {}

    def written(self) -> int:
        previous_total = sum(self.sizes.values())
        self.sizes |= {
            path: path.stat().st_size for path in self.folder.rglob("*.parquet")
        }
        return sum(self.sizes.values()) - previous_total


def numbers(spark, start: int, end: int):
    return spark.range(start, end, 1, 1).withColumn("value", F.xxhash64("id"))


def test_bytes_written_by_small_upserts_do_not_grow_with_table_size(
    small_ranges, tmp_path
):
    bytes_written = {}
    for size in (60_000, 600_000):
        table, tracker = KeyedTable(
            small_ranges, str(tmp_path / str(size)), SCHEMA, ["id"]
        ), BytesWrittenTracker(tmp_path / str(size))
        table.replace(numbers(small_ranges, 0, size), "load")
        initial_bytes, expected, bytes_written[size] = tracker.written(), {}, 0
        for batch_id in range(50):
            changes = {size * (batch_id % 2) // 2 + batch_id % 7: batch_id}
            table.upsert(
                frame(small_ranges, changes.items(), SCHEMA), f"batch{batch_id}"
            )
            expected, bytes_written[size] = (
                expected | changes,
                bytes_written[size] + tracker.written(),
            )
        assert bytes_written[size] < initial_bytes / 5
        assert dict(rows(table.read().where(F.col("value").between(0, 50)))) == expected
        assert (
            max(len(key_range.parts) for key_range in table.ranges())
            <= table.compact_every
        )
    assert bytes_written[600_000] <= 1.05 * bytes_written[60_000]


def test_insert_only_table_has_bounded_write_amplification(small_ranges, tmp_path):
    table = KeyedTable(small_ranges, str(tmp_path), SCHEMA, ["id"], compact_every=3)
    tracker = BytesWrittenTracker(tmp_path)
    bytes_written = []
    for batch_id in range(24):
        table.upsert(
            numbers(small_ranges, 5000 * batch_id, 5000 * batch_id + 5000),
            f"batch{batch_id}",
        )
        bytes_written.append(tracker.written())
    assert sum(bytes_written[12:]) < 1.3 * sum(bytes_written[:12])
    assert rows(table.read().agg(F.count("*"), F.count_distinct("id"))) == [
        (120_000, 120_000)
    ]
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 1.3 * 24 * bytes_written[0]
    )


@pytest.mark.parametrize("kind", ["long", "string", "timestamp"])
def test_lookup_of_many_scattered_keys_reads_only_matching_ranges(
    small_ranges, tmp_path, kind
):
    def with_typed_key(df):
        return df.withColumn("id", (F.col("id") + 10**6).cast(kind))

    table = KeyedTable(small_ranges, str(tmp_path), f"id {kind}, value long", ["id"])
    table.replace(with_typed_key(numbers(small_ranges, 0, 200_000)), "load")
    lookup_df = with_typed_key(
        numbers(small_ranges, 0, 400).union(numbers(small_ranges, 199_600, 200_000))
    )
    result_df = table.read(among=lookup_df)
    assert len(result_df.inputFiles()) == 2 and len(table.ranges()) > 15
    assert rows(result_df) == rows(lookup_df)


def test_upserts_match_reference_dict_across_splits_compactions_and_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kerbflow.sinks.ranges.DEFAULT_RANGE_BYTES", 3000)
    rng = Random(4)
    schema = "name string, part long, value long"
    expected = {}
    for batch_id in range(10):
        names = [
            rng.choice(
                (None, "", "hot", "hot", f"é{rng.randrange(200)}", f"😀{batch_id}")
            )
            for _ in range(300)
        ]
        changes = {(name, rng.randrange(40)): rng.getrandbits(60) for name in names}
        table = KeyedTable(
            spark, str(tmp_path), schema, ["name", "part"], compact_every=2
        )
        table.upsert(
            frame(spark, [(*key, value) for key, value in changes.items()], schema),
            f"batch{batch_id}",
        )
        expected |= changes
    assert len(table.ranges()) > 2
    assert {(name, part): value for name, part, value in rows(table.read())} == expected
    assert table.read().count() == len(expected)


def test_range_table_keeps_duplicate_rows_and_reads_by_time_range(spark, tmp_path):
    table = RangePartitionedTable(
        spark, str(tmp_path), "time timestamp", ["time"], compact_every=1
    )
    timestamp_us = 1000 * ms(at())
    for token in "aabc":
        table.append(
            frame(spark, [(at(),), (at(),), (at(days=1),)], "time timestamp"), token
        )
    assert rows(table.read_between([(timestamp_us - 5, timestamp_us)])) == [(at(),)] * 6
    assert rows(table.read_between([])) == []


def test_expired_ranges_are_dropped_without_rewriting_data_or_deleting_previous_run_files(
    small_ranges, tmp_path
):
    def open_table() -> RangePartitionedTable:
        return RangePartitionedTable(small_ranges, str(tmp_path), SCHEMA, ["id"])

    open_table().replace(numbers(small_ranges, 0, 100_000), "load")
    tracker = BytesWrittenTracker(tmp_path)
    reopened_table = open_table()
    initial_range_count = len(open_table().ranges())
    tracker.written()
    for token, min_key in (("first", 40_000), ("second", 80_000), ("second", 100_000)):
        reopened_table.slide(numbers(small_ranges, 0, 10), token, min_key)
    retained_ids = [id for id, _ in rows(reopened_table.read_between([(0, 100_000)]))]
    assert 60_000 < retained_ids[0] <= 80_000 and retained_ids == list(
        range(retained_ids[0], 100_000)
    )
    assert tracker.written() == 0 and all(path.exists() for path in tracker.sizes)
    assert len(reopened_table.replaced_folders()) == initial_range_count - len(
        reopened_table.ranges()
    )


def test_files_listed_per_trigger_do_not_grow_with_batch_count(spark, tmp_path):
    work, received = WorkDir(spark, str(tmp_path)), []
    topic = work.topic("numbers")
    files_discovered = get_java_class(
        spark, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()

    def start_reader(runner):
        return runner.start(
            "reader",
            topic.stream(),
            lambda batch_df, _: received.extend(rows(batch_df, "seq")),
        )

    def count_files_listed(batch_ids: range) -> int:
        initial_count = files_discovered.getCount()
        for batch_id in batch_ids:
            topic.publish(
                frame(
                    spark,
                    [(batch_id, None, "")],
                    "seq long, msg_key string, msg_value string",
                ),
                str(batch_id),
            )
        query.processAllAvailable()
        return files_discovered.getCount() - initial_count

    with running(work, start_reader) as query:
        _, listed_after_few, _, listed_after_many = map(
            count_files_listed, [range(3), range(3, 4), range(4, 40), range(40, 41)]
        )
    assert 0 < listed_after_many <= listed_after_few
    assert received == [(batch_id,) for batch_id in range(41)]
    assert all(name.endswith(".parquet") for name in topic.batches.folder.names())


def test_commit_log_file_count_is_bounded(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.streaming.minBatchesToRetain", "2")
    folder = CommitLogFolder(session, str(tmp_path), "id long")
    for batch_id in range(25):
        folder.append(session.range(batch_id, batch_id + 1, 1, 1), str(batch_id))
    assert len((folder.folder / "_spark_metadata").names()) <= 12
    assert rows(folder.read()) == [(batch_id,) for batch_id in range(25)]


def test_commit_log_append_is_idempotent_and_failed_batch_is_not_committed(
    spark, tmp_path
):
    def open_folder() -> CommitLogFolder:
        return CommitLogFolder(spark, str(tmp_path), "id long")

    open_folder().append(spark.range(2), "first")
    with pytest.raises((Py4JJavaError, PySparkException)):
        open_folder().append(
            spark.range(9).select((1 / (F.col("id") - 8)).alias("id")), "second"
        )
    for count, token in ((50, "first"), (1, "other"), (3, "second"), (50, "other")):
        open_folder().append(spark.range(count), token)
    assert rows(open_folder().read()) == [(0,), (0,), (0,), (1,), (1,), (2,)]
    assert open_folder().batch_count() == 3


def test_concurrent_appends_to_same_folder_are_serialized(spark, tmp_path):
    def append(batch_id: int) -> None:
        CommitLogFolder(spark, str(tmp_path), "id long").append(
            spark.range(batch_id, batch_id + 1), str(batch_id)
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(8)))
    assert rows(spark.read.parquet(str(tmp_path))) == [
        (batch_id,) for batch_id in range(8)
    ]


def test_retention_expires_log_entries_without_deleting_data_files(spark, tmp_path):
    folder = CommitLogFolder(
        spark, str(tmp_path), "id long", retention=timedelta(milliseconds=1)
    )
    for batch_id in range(11):
        folder.append(spark.range(batch_id, batch_id + 1, 1, 1), str(batch_id))
    assert {(10,)} <= set(rows(folder.read())) <= {(9,), (10,)}
    assert len(folder.folder.names()) == 11


def test_append_fails_if_commit_log_would_hide_existing_files(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "old"))
    with pytest.raises(FileExistsError):
        CommitLogFolder(spark, str(tmp_path), "id long").append(spark.range(1), "new")
