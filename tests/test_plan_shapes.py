"""Tests for physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbflow import configure
from kerbflow.functions.times import floor_div
from kerbflow.operators.skew import MIN_ROWS_PER_SPLIT_KEY
from kerbflow.plans import sql
from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.plans.traffic.volumes import top_vehicles_per_lot
from kerbflow.plans.vehicles import companions
from kerbflow.plans.vehicles.companions import tracked_vehicle_companions
from kerbflow.plans.vehicles.erasure import erase_deleted_vehicles
from kerbflow.records.activities import ACTIVITY_CAPTURE, decode_activities, pair_stays
from kerbflow.records.sensors import get_valid_space_readings
from kerbflow.records.vehicles import lookup_vehicles
from kerbflow.sources.capture import Cursor
from kerbflow.streaming.alerts import start_lossless_alerts
from kerbflow.streaming.cooldown import apply_cooldown
from kerbflow.streaming.spaces import (
    REJECT_SCHEMA,
    space_states,
    start_space_envelopes,
    start_space_states,
)
from tests.helpers import (
    FakeTopic,
    activity_json,
    assert_matches_sql,
    at,
    await_completion,
    frame,
    sensor_reading_json,
    rows,
    version,
    write_tables,
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data(spark, sample_dir) -> DataDir:
    return DataDir(spark, str(sample_dir))


def test_message_and_timestamp_are_parsed_once_in_jvm(data):
    messages_df = data.read("sensor_messages")
    sensors_df = data.read("sensors")
    readings_plan = plan(get_valid_space_readings(messages_df, sensors_df))
    states_plan = plan(space_states(messages_df, sensors_df))
    # The second from_json is a coalesce fallback, evaluated only for messages that the first one rejects.
    for plan_text in (readings_plan, states_plan):
        assert plan_text.count("from_json(") == 2
        assert re.search(
            r"coalesce\(CASE WHEN NOT RLIKE.*from_json\(.*from_json\(.*regexp_replace\(",
            plan_text,
        )
    # One regex detects fractional numbers in the message, and the other validates its timestamp.
    assert readings_plan.count("RLIKE") == 2
    assert "Python" not in readings_plan + states_plan


def test_erasure_extracts_vehicle_id_without_building_field_map(spark, tmp_path):
    values = [
        '{"vehicle_id":2}',
        '{"vehicle_id":"3"}',
        '{"vehicle_id":2,"vehicle_id":-4}',
        '{"x":[],"vehicle_id":"2"}',
    ]
    messages = [(seq, at(), None, value) for seq, value in enumerate(values)]
    data_path = write_tables(
        tmp_path,
        vehicle_messages=[(0, at(), None, version(2, at()))],
        sensor_messages=messages,
    )
    remaining_df = erase_deleted_vehicles(spark, str(data_path))
    assert rows(remaining_df) == [("sensor_messages", 1, 3), ("sensor_messages", 2, -4)]
    assert "map_from_entries" not in plan(remaining_df) and "regexp_extract" in plan(
        remaining_df
    )


def test_lookup_prunes_columns_and_capture_pushes_down_filter(data):
    enriched_df = lookup_vehicles(
        decode_activities(data.read("activity_messages")),
        data.read("vehicles"),
        ["vehicle_type"],
    )
    assert "ReadSchema: struct<id:bigint,vehicle_type:string>" in plan(enriched_df)
    assert "GreaterThan(id,7)" in plan(
        data.read("activity_logs").where(ACTIVITY_CAPTURE.beyond(Cursor(id=7)))
    )


def test_pair_stays_uses_single_shuffle(data):
    assert plan(pair_stays(data.read("activity_logs"))).count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, data):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(top_vehicles_per_lot(spark, data.folder))
    )


@pytest.fixture
def skew_prone(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and a skew join threshold of a few kilobytes."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


def test_lookup_too_large_to_broadcast_splits_skewed_partition(skew_prone):
    vehicle_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    activities_df = skew_prone.range(0, 60_000, 1, 8).select(
        vehicle_id.alias("vehicle_id"), F.xxhash64("id").alias("payload")
    )
    joined_df = (
        lookup_vehicles(activities_df, skew_prone.range(60_000), [])
        .groupBy("vehicle_id")
        .agg(F.max("payload"))
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_lossless_alerts_use_skew_join_for_hot_vehicle_in_batch(skew_prone, tmp_path):
    activity_topic = FakeTopic(skew_prone, tmp_path / "moves")
    vehicle_topic = FakeTopic(skew_prone, tmp_path / "edits")
    plans = []

    class SpySink:
        def publish(self, messages, token):
            plans.append((len(messages.collect()), plan(messages)))

    vehicle_topic.send(version(1, at()))
    for part in range(4):
        activity_topic.send(
            *[
                activity_json(id, "in", 1, at(seconds=id))
                for id in range(part, 20_000, 4)
            ]
        )
    await_completion(
        start_lossless_alerts(
            WorkDir(skew_prone, str(tmp_path / "work")).runner,
            activity_topic,
            vehicle_topic,
            SpySink(),
        )
    )
    assert [
        (alert_count, "skew=true" in plan_text) for alert_count, plan_text in plans
    ] == [(20_000, True)]


def test_hot_sensor_readings_are_distributed_across_tasks(skew_prone, tmp_path):
    skew_prone.conf.set(MIN_ROWS_PER_SPLIT_KEY, "50")
    skew_prone.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skew_prone.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    reading_topic = FakeTopic(skew_prone, tmp_path / "readings")
    published = []

    class SpySink:
        def publish(self, messages, token):
            published.extend(
                messages.select("seq", "msg_key", F.spark_partition_id()).collect()
            )

    sensor_ids = [i % 400 if i % 2 else 0 for i in range(8000)]
    reading_topic.send(
        *[sensor_reading_json(f"s{sensor_id}", "in", at()) for sensor_id in sensor_ids]
    )
    data_path = write_tables(
        tmp_path / "data",
        sensors=[(f"s{space}", space, True, None) for space in range(400)],
    )
    runner = WorkDir(skew_prone, str(tmp_path / "work")).runner
    sensors = DataDir(skew_prone, str(data_path)).table("sensors")
    await_completion(start_space_states(runner, reading_topic, sensors, SpySink()))
    assert sorted((seq, int(space)) for seq, space, _ in published) == list(
        enumerate(sensor_ids, start=1)
    )
    assert (
        max(Counter(partition_id for *_, partition_id in published).values())
        < len(sensor_ids) / 4
    )


def test_envelope_batch_is_not_cached(spark, tmp_path):
    state_topic = FakeTopic(spark, tmp_path / "states")
    work = WorkDir(spark, str(tmp_path / "work"))
    plans = []

    class SpySink:
        def publish(self, messages, token):
            plans.append((len(messages.collect()), plan(messages)))

    state_topic.send('{"state":"in"}', '{"state":"in",}', '["in"]', key="7")
    rejects = work.batches("rejects", REJECT_SCHEMA)
    await_completion(
        start_space_envelopes(work.runner, state_topic, SpySink(), rejects)
    )
    assert [
        (envelope_count, "InMemory" in plan_text) for envelope_count, plan_text in plans
    ] == [(2, False)]
    assert rows(rejects.read(), "seq", "reason") == [(2, "bad_value")]


def test_splitting_skewed_partition_preserves_per_vehicle_cooldown(skew_prone):
    skew_prone.conf.set(MIN_ROWS_PER_SPLIT_KEY, "1000")
    skew_prone.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    activities_df = skew_prone.range(0, 36_000, 1, 8).select(
        F.col("id").alias("seq"),
        floor_div(F.col("id"), 36_000).alias("vehicle_id"),
        F.timestamp_seconds(F.col("id") * 600).alias("event_time"),
    )
    cooldown_state_df = frame(
        skew_prone,
        [(2, at(), 0)],
        "vehicle_id long, event_time timestamp, suppressed long",
    )
    result_df = apply_cooldown(activities_df, cooldown_state_df, timedelta(hours=6))
    assert rows(result_df.dropna(), "seq") == [(seq,) for seq in range(0, 36_000, 36)]


def test_companions_avoid_join_explosion_for_simultaneous_entries(spark, tmp_path):
    """A naive self-join of these 40,000 vehicles would produce 1.6 billion rows."""
    vehicle_ids = range(40_000)
    logs = [(vehicle, "in", vehicle, at(), 1) for vehicle in vehicle_ids]
    logs += [
        (-1 - vehicle, "in", vehicle, at(days=1 + vehicle // 2 % 5), 2 + vehicle // 2)
        for vehicle in vehicle_ids
    ]
    vehicles = [
        (vehicle, None, None, None, None, True, None) for vehicle in vehicle_ids
    ]
    result_df = tracked_vehicle_companions(
        spark, str(write_tables(tmp_path, activity_logs=logs, vehicles=vehicles))
    )
    assert rows(result_df, "tracked_vehicle_id", "companion_id", "meeting_days") == [
        (v, v ^ 1, 2) for v in vehicle_ids
    ]


def test_companions_avoid_join_explosion_for_one_time_visitors(spark, tmp_path):
    """Joining 500 tracked vehicles to the one-time visitors on each of four days would produce 200 million rows."""
    tracked_ids, days = range(500), range(4)
    entries = [
        (vehicle, at(days=day, hours=12)) for day in days for vehicle in tracked_ids
    ]
    entries += [
        (10**6 * (day + 1) + i, at(days=day, hours=12))
        for day in days
        for i in range(100_000)
    ]
    logs = [(id, "in", vehicle, time, 1) for id, (vehicle, time) in enumerate(entries)]
    vehicles = [
        (vehicle, None, None, None, None, True, None) for vehicle in tracked_ids
    ]
    result_df = tracked_vehicle_companions(
        spark, str(write_tables(tmp_path, activity_logs=logs, vehicles=vehicles))
    )
    assert rows(result_df.groupBy("meeting_days").count()) == [(4, 500 * 499)]


def test_companions_avoid_join_explosion_for_returning_vehicles(
    spark, tmp_path, monkeypatch
):
    """The same vehicles form 101 groups on each of three days, and no two vehicles share more than one group."""
    group_size = 101
    candidate_counts = []
    original_met = companions._met
    entries = [
        (v, day, (v // group_size + day * v) % group_size)
        for v in range(group_size * group_size)
        for day in range(3)
    ]
    entries += [(-1, day, 0) for day in (0, 2)]
    logs = [
        (id, "in", vehicle, at(days=day, hours=12), lot)
        for id, (vehicle, day, lot) in enumerate(entries)
    ]
    vehicles = [
        (vehicle, None, None, None, None, True, None)
        for vehicle in range(group_size * group_size)
    ]
    monkeypatch.setattr(
        companions,
        "_met",
        lambda candidates: candidate_counts.append(candidates.count())
        or original_met(candidates),
    )
    session = configure(spark.newSession())
    session.conf.set(MIN_ROWS_PER_SPLIT_KEY, "2500")
    result_df = tracked_vehicle_companions(
        session, str(write_tables(tmp_path, activity_logs=logs, vehicles=vehicles))
    )
    assert rows(result_df, "tracked_vehicle_id", "companion_id", "meeting_days") == [
        (0, -1, 2)
    ]
    assert sum(candidate_counts) < 2 * len(logs)


def test_companions_match_sql_for_frequent_and_infrequent_visitors(
    splitting, awkward_dir, monkeypatch
):
    monkeypatch.setattr(companions, "_FEW_CROWDS", 4)
    result_df = tracked_vehicle_companions(splitting, str(awkward_dir))
    assert_matches_sql(
        result_df, awkward_dir, sql.load_statement("tracked_vehicle_companions")
    )
