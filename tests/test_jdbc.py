"""Tests for the JDBC source and sink, using the in-memory Derby database that ships with Spark.

Derby runs inside the session's JVM and opens no port, which is sufficient in local mode.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbflow.records.activities import ACTIVITY_CAPTURE
from kerbflow.records.sensors import SPACE_FIELDS, filter_active
from kerbflow.records.vehicles import VEHICLE_CAPTURE
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sinks import jdbc
from kerbflow.sinks.jdbc import JdbcUpdateTarget, execute
from kerbflow.sources.capture import Cursor, Poller
from kerbflow.sources.gaps import build_gap_predicate
from kerbflow.sources.tables import Database, JdbcTable, read_table
from kerbflow.sources.topics import FolderTopic
from tests.helpers import at, frame, ms, rows

CHANGES_SCHEMA = (
    "id long, state string, vehicle_id long, updated_at timestamp, seq long"
)
MICROSECOND_TIMESTAMP = at(hours=1, microseconds=147413)


@pytest.fixture
def database() -> Database:
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def load(spark, database, name, table_rows) -> JdbcTable:
    frame(spark, table_rows, TABLE_SCHEMAS[name]).write.jdbc(database.url, name)
    return JdbcTable(spark, database, name)


def scan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_read_returns_all_rows_and_pushes_down_filters(spark, database):
    sensors = [(f"s{n}", n if n else None, n % 2 == 0, None) for n in range(20)]
    load(spark, database, "sensors", sensors)
    df = JdbcTable(
        spark, database, "sensors", "parking_space_id", 4, {"id": "name"}
    ).read()
    assert df.rdd.getNumPartitions() == 4
    assert rows(df, "name") == sorted((name,) for name, *_ in sensors)
    assert (
        "is_active" in scan(filter_active(df).select("name")).split("PushedFilters")[1]
    )


def test_partitioned_read_handles_empty_table(spark, database):
    load(spark, database, "sensors", [])
    assert read_table(spark, database, "sensors", "parking_space_id").isEmpty()


def test_capture_pushes_down_cursor_filter_and_reads_incrementally(
    spark, database, tmp_path
):
    table = load(
        spark,
        database,
        "vehicles",
        [(id, "P", "car", at(days=id), None, True, 1) for id in (1, 2)],
    )
    cursor = Cursor(ms(at(days=1, hours=12)) * 1000, 1)
    assert "Filter" not in scan(
        table.read().where(VEHICLE_CAPTURE.beyond(cursor))
    ).replace("PushedFilters", "")

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    poller = Poller(
        spark, VEHICLE_CAPTURE, table, topic, str(tmp_path / "progress"), cursor
    )
    poller.catch_up()
    execute(
        spark,
        database,
        """UPDATE vehicles SET "updated_at" = '2025-04-01 00:00:00' WHERE "id" = 1""",
    )
    poller.catch_up()
    assert [value[:7] for _, value in rows(topic.read(), "seq", "msg_value")] == [
        '{"id":2',
        '{"id":1',
    ]


@pytest.mark.parametrize(
    "newer_by, expected",
    [
        (
            None,
            [(1, 7, "out", None, MICROSECOND_TIMESTAMP), (2, 7, "in", 5, at(days=-1))],
        ),
        ("updated_at", [(1, 7, "in", 3, at(hours=2)), (2, 7, "out", None, at())]),
    ],
)
def test_update_sets_nulls_never_inserts_and_is_idempotent(
    spark, database, newer_by, expected
):
    table = load(
        spark,
        database,
        "parking_spaces",
        [(1, 7, "in", 42, at()), (2, 7, "out", None, at())],
    )
    changes = [
        (1, "in", 3, at(hours=2), 1),
        (1, "out", None, MICROSECOND_TIMESTAMP, 2),
        (2, "in", 5, at(days=-1), 3),
    ]
    target = JdbcUpdateTarget(
        spark, database, "parking_spaces", ["id"], SPACE_FIELDS, newer_by
    )
    for _ in range(2):
        target.update(
            frame(spark, [*changes, (9, "in", 1, at(), 4)], CHANGES_SCHEMA), "token"
        )
        assert rows(table.read()) == expected
    tables_df = read_table(spark, database, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert rows(tables_df, "TABLENAME") == [("PARKING_SPACES",)]


def test_update_restages_changes_duplicated_by_task_retry(spark, database, monkeypatch):
    table = load(spark, database, "parking_spaces", [(1, 7, "in", 42, at())])
    copy_counts = iter([2, 1])
    original_staged = jdbc.staged

    def stage_with_duplicates(changes_df, *args):
        return original_staged(
            changes_df.union(changes_df) if next(copy_counts) == 2 else changes_df,
            *args,
        )

    monkeypatch.setattr(jdbc, "staged", stage_with_duplicates)
    target = JdbcUpdateTarget(spark, database, "parking_spaces", ["id"], SPACE_FIELDS)
    target.update(
        frame(spark, [(1, "out", None, MICROSECOND_TIMESTAMP, 1)], CHANGES_SCHEMA),
        "token",
    )
    assert rows(table.read()) == [(1, 7, "out", None, MICROSECOND_TIMESTAMP)]
    assert next(copy_counts, None) is None


def test_missing_target_table_raises(spark, database):
    with pytest.raises(Exception, match="(?i)parking_spaces"):
        JdbcUpdateTarget(
            spark, database, "parking_spaces", ["id"], SPACE_FIELDS
        ).require()


def test_incremental_read_balances_new_rows_across_partitions(spark, database):
    load(
        spark, database, "activity_logs", [(id, "in", 1, at(), 1) for id in range(1000)]
    )
    new_rows_df = JdbcTable(spark, database, "activity_logs", "id", 4).read_where(
        F.col("id") >= 960
    )
    partition_sizes = [
        size for _, size in rows(new_rows_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 40
        and len(partition_sizes) == 4
        and max(partition_sizes) <= 13
    )


def test_gap_predicate_is_pushed_down_and_captures_late_commits(
    spark, database, tmp_path
):
    table = load(
        spark, database, "activity_logs", [(id, "in", 1, at(), 1) for id in (1, 4, 6)]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    capture = replace(ACTIVITY_CAPTURE, settle=timedelta(hours=1))
    poller = Poller(
        spark, capture, replace(table, split_by="id"), topic, str(tmp_path / "progress")
    )
    poller.catch_up()
    assert "Filter" not in scan(
        table.read().where(build_gap_predicate(poller.open_gaps(), "id"))
    ).replace("PushedFilters", "")
    execute(spark, database, 'INSERT INTO activity_logs ("id") VALUES (3)')
    poller.catch_up()
    assert rows(topic.read(), "seq") == [(1,), (3,), (4,), (6,)]
