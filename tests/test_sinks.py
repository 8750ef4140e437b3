"""Tests for table and hash store sinks: retries are idempotent, and cleanup only deletes the current run's files."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbflow.session import configure, run_in_stages, materialize, get_shared_root
from kerbflow.sinks.archive import DailyArchive
from kerbflow.sinks.batches import BatchFolder
from kerbflow.sinks.hashes import RedisHashes, open_folder_hash_store, write_hashes
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sources.kafka import KafkaTopic, from_records, to_records
from kerbflow.storage import StoragePath
from tests.helpers import at, frame, rows

SCHEMA = "id long, note string, value string, seq long"
MESSAGES_SCHEMA = "seq long, msg_key string, msg_value string"


def keyed(spark, path, **options) -> KeyedTable:
    return KeyedTable(spark, str(path), SCHEMA, ["id"], **options)


def test_append_is_idempotent_and_uncommitted_batches_are_not_visible(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path / "table"), "id long")
    assert rows(folder.read()) == []
    folder.append(spark.range(2), "first")
    folder.append(spark.range(50), "first")
    spark.range(50).write.parquet(folder.folder.draft().path)
    folder.append(spark.range(1), "second")
    assert rows(folder.read()) == [(0,), (0,), (1,)]


def test_upsert_keeps_highest_order_value_across_batches_and_compactions(
    spark, tmp_path
):
    table = keyed(spark, tmp_path, order=["seq"], compact_every=2)
    for batch_id, seq in enumerate([5, 9, 7, 1, 8]):
        table.upsert(
            frame(
                spark, [(1, "", f"v{seq}", seq), (10 + batch_id, "", "x", 0)], SCHEMA
            ),
            f"t{batch_id}",
        )
    assert rows(table.read(), "id", "value") == [
        (1, "v9"),
        *[(10 + batch_id, "x") for batch_id in range(5)],
    ]
    assert rows(table.read(among=spark.range(2)), "id", "value") == [(1, "v9")]


def test_upsert_with_repeated_token_is_noop(spark, tmp_path):
    keyed(spark, tmp_path).upsert(frame(spark, [(1, "", "first", 0)], SCHEMA), "a-1")
    keyed(spark, tmp_path).upsert(frame(spark, [(1, "", "second", 0)], SCHEMA), "a-2")
    keyed(spark, tmp_path).upsert(frame(spark, [(1, "", "again", 0)], SCHEMA), "a-2")
    assert rows(keyed(spark, tmp_path).read(), "value") == [("second",)]


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    df = frame(spark, [(1, "", "x", 0)], SCHEMA)
    keyed(spark, tmp_path).replace(df, "earlier_run")
    table = keyed(spark, tmp_path)
    for token in "abcd":
        table.replace(df, token)
    assert [name.split("-")[-1] for name in table.folder.names()] == [
        "earlier_run",
        "c",
        "d",
    ]
    assert [folder.path.split("-")[-1] for folder in table.replaced_folders()] == [
        "earlier_run/key_range=0",
        "c/key_range=0",
    ]


def test_update_sets_nulls_preserves_other_columns_and_never_inserts(spark, tmp_path):
    table = keyed(spark, tmp_path, order=["seq"])
    updates_df = frame(
        spark,
        [(1, "first", 1), (1, None, 2), (3, "unknown", 3)],
        "id long, value string, seq long",
    )
    with pytest.raises(FileNotFoundError):
        table.update(updates_df, "early")
    table.replace(
        frame(spark, [(1, "kept", "old", None), (2, "kept", "old", None)], SCHEMA),
        "load",
    )
    table.update(updates_df, "batch")
    assert rows(table.read(), "id", "note", "value") == [
        (1, "kept", None),
        (2, "kept", "old"),
    ]


def test_replace_days_does_not_modify_existing_files(spark, tmp_path):
    schema = "id long, day date"
    days = [date(2025, 3, day) for day in (1, 2, 3)]
    archive = DailyArchive(spark, str(tmp_path), schema, "day")
    archive.create(frame(spark, [(1, days[0]), (2, days[1]), (3, days[1])], schema))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("day=*/*/*.parquet")
    }

    source_df = frame(spark, [(7, days[0]), (8, days[1]), (9, days[2])], schema)
    source_df.withColumn("revision", F.lit("999999-crashed")).write.mode(
        "append"
    ).partitionBy("day", "revision").parquet(str(tmp_path))
    for _ in range(2):
        archive.replace_days(source_df, days[1:])
        assert rows(archive.read()) == [(1, days[0]), (8, days[1]), (9, days[2])]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_unchanged_day_is_not_rewritten_and_only_current_run_folders_are_deleted(
    spark, tmp_path
):
    schema = "id long, day date"
    days = [date(2025, 3, 1), date(2025, 3, 2)]
    archive = DailyArchive(spark, str(tmp_path), schema, "day")
    archive.create(frame(spark, [(1, days[0]), (2, days[1])], schema))
    for _ in range(2):
        archive.replace_days(frame(spark, [(1, days[0]), (8, days[1])], schema), days)
        archive.retire()
        assert rows(spark.read.parquet(str(tmp_path)), "id") == [(1,), (8,)]
    assert len(list((tmp_path / "_revisions").glob("0*"))) == 2

    reopened_archive = DailyArchive(spark, str(tmp_path), schema, "day")
    reopened_archive.replace_days(frame(spark, [(9, days[1])], schema), days[1:])
    reopened_archive.retire()
    assert rows(reopened_archive.read(), "id") == [(1,), (9,)]
    assert [
        rows(spark.read.parquet(folder.path))
        for folder in reopened_archive.replaced_folders()
    ] == [[(8,)]]


def test_small_batch_reads_and_writes_small_fraction_of_large_table(spark, tmp_path):
    table = keyed(spark, tmp_path, order=["seq"])
    large_df = spark.range(1_000_000).select(
        F.col("id") * 7919 % 1_000_000, F.lit("note"), F.lit("old"), F.lit(0)
    )
    table.replace(large_df.toDF("id", "note", "value", "seq"), "load")
    updates_df = frame(
        spark, [(3, "new", 1), (5, "new", 1)], "id long, value string, seq long"
    )
    table.update(updates_df, "batch")
    assert spark.read.parquet(str(next(tmp_path.glob("*-batch")))).count() == 2

    no_aqe_session = configure(spark.newSession())
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = keyed(no_aqe_session, tmp_path, order=["seq"]).read(
        among=no_aqe_session.range(3, 6)
    )
    assert sorted((row.id, row.value) for row in result_df.collect()) == [
        (3, "new"),
        (4, "old"),
        (5, "new"),
    ]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 100_000


@pytest.mark.parametrize(
    ("kind", "count"), [("long", 3), ("long", 0), ("string", 900), ("timestamp", 3)]
)
def test_pruned_lookup_returns_all_matching_rows(
    spark, tmp_path, monkeypatch, kind, count
):
    monkeypatch.setattr("kerbflow.sinks.keyed._PRUNED_FROM_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), f"id {kind}, n long", ["id"])
    table.replace(
        spark.range(2000).select(F.col("id").cast(kind), F.col("id").alias("n")), "load"
    )
    keys_df = spark.range(0, 2 * count, 2).select(F.col("id").cast(kind))
    assert rows(table.read(among=keys_df), "n") == [(2 * n,) for n in range(count)]


def test_hash_fields_are_upserted_individually(spark, tmp_path):
    store = open_folder_hash_store(spark, str(tmp_path))
    first_batch = [(1, "h", '{"car":1,"truck":1,"bus":1}'), (2, None, '{"car":9}')]
    write_hashes(frame(spark, first_batch, MESSAGES_SCHEMA), "k", store, "a")
    write_hashes(
        frame(
            spark,
            [(3, "h", '{"car":"n/a","truck":null}'), (4, "h", "[]")],
            MESSAGES_SCHEMA,
        ),
        "k",
        store,
        "b",
    )
    assert rows(store.read().drop("seq")) == [
        ("k:h", "bus", "1"),
        ("k:h", "car", "n/a"),
        ("k:h", "truck", "1"),
    ]


def test_redis_receives_one_command_per_field_with_latest_value(spark, tmp_path):
    command_log = tmp_path / "commands"

    class FakeRedisClient:
        """Fake Redis client that logs executed commands to a file."""

        def __init__(self):
            self.pending = []

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            assert not self.pending

        def pipeline(self, transaction):
            return self

        def hset(self, *command):
            self.pending.append(command)

        def execute(self):
            with command_log.open("a") as file:
                file.writelines(f"{json.dumps(command)}\n" for command in self.pending)
            self.pending = []

    messages_df = frame(
        spark, [(2, "h", '{"a":2}'), (1, "h", '{"a":1,"b":1,"c":1}')], MESSAGES_SCHEMA
    )
    write_hashes(
        messages_df, "k", RedisHashes(FakeRedisClient, commands_per_trip=2), "token"
    )
    commands = sorted(map(json.loads, command_log.read_text().splitlines()))
    assert commands == [["k:h", "a", "2"], ["k:h", "b", "1"], ["k:h", "c", "1"]]


def test_each_key_is_sent_to_kafka_by_one_task_in_seq_order(spark):
    messages = [
        (seq, key, f"{seq} é") for seq in (5, -5, 2**62, 0) for key in ("a", "b", None)
    ]
    records_df = to_records(
        frame(spark, messages, MESSAGES_SCHEMA).repartition(3)
    ).withColumn("task", F.spark_partition_id())
    sent = records_df.select(
        F.col("key").cast("string"), F.col("value").cast("string"), "task"
    ).collect()
    assert len(sent) == len(messages)
    for key in "ab":
        assert [row.value for row in sent if row.key == key] == [
            f"{seq} é" for seq in (-5, 0, 5, 2**62)
        ]
        assert len({row.task for row in sent if row.key == key}) == 1


def test_kafka_records_are_ordered_by_full_offset_regardless_of_timestamp_or_producer(
    spark,
):
    timestamps = {
        0: at(days=9000),
        4095: at(),
        4096: at(),
        5000: at(seconds=5),
        5001: at(seconds=-5),
        2**46: at(),
    }
    records = [
        (str(offset), time, partition, offset)
        for offset, time in timestamps.items()
        for partition in (0, 1024)
    ]
    records_df = frame(
        spark, records, "key string, timestamp timestamp, partition int, offset long"
    )
    ordered = rows(
        from_records(records_df.withColumn("value", F.lit(None).cast("binary"))),
        "seq",
        "msg_key",
    )
    assert [int(key) for _, key in ordered] == sorted([*timestamps, *timestamps])
    assert len({seq for seq, _ in ordered}) == len(records)


def test_kafka_options_are_split_between_reader_and_writer(spark):
    topic = KafkaTopic(
        spark,
        "broker:9092",
        "sensors",
        {"kafka.client.id": "x", "maxOffsetsPerTrigger": "9"},
    )
    expected_read_options = {
        "subscribe": "sensors",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    assert expected_read_options.items() <= topic.read_options().items()
    expected_write_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "sensors",
        "kafka.client.id": "x",
    }
    assert topic.write_options() == expected_write_options


def test_scratch_tables_are_written_under_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_stages_remove_only_their_own_scratch_tables(spark):
    source_df, files = materialize(spark.range(1)), []

    def stage(df):
        materialized_df = materialize(df.selectExpr("id + 1 id"))
        files.extend([df.inputFiles()[0], materialized_df.inputFiles()[0]])
        return materialized_df

    assert rows(run_in_stages(source_df, [stage, stage])) == [(2,)]
    assert [StoragePath(spark, path).exists() for path in files] == [
        True,
        False,
        False,
        False,
    ]
