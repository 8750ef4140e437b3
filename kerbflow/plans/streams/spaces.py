"""Streaming jobs that turn device messages and sensor readings into parking space table updates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.plans.folders import DataDir, WorkDir
from kerbflow.schemas import RAW_SPACE_TOPIC, SENSOR_TOPIC, SPACE_TOPIC
from kerbflow.sources.topics import FolderTopic, Source
from kerbflow.streaming import spaces


def route_device_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forward device messages according to the routing rules, and return the messages in each target topic."""
    work = WorkDir(spark, work_dir)
    device_messages = DataDir(spark, data_dir).log("device_messages", spread=False)
    spaces.start_routing(work.runner, device_messages, work.topic).awaitTermination()
    topic_dfs = [
        work.topic(name)
        .read()
        .select(
            "seq",
            F.col("msg_key").alias("device_topic"),
            F.lit(name).alias("topic"),
            "msg_value",
        )
        for name in sorted({name for _, name in spaces.ROUTES})
    ]
    return reduce(DataFrame.union, topic_dfs)


def space_state_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert each reading from an active sensor to a state message keyed by its parking space."""
    data = DataDir(spark, data_dir)
    return (
        _publish_states(data, WorkDir(spark, work_dir), data.log("sensor_messages"))
        .read()
        .drop("arrived_at")
    )


def space_state_envelopes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Wrap the key and value of each raw state message in a schema envelope for the table writer."""
    states = DataDir(spark, data_dir).log("space_state_messages")
    return (
        _publish_envelopes(WorkDir(spark, work_dir), states).read().drop("arrived_at")
    )


def current_spaces(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update a replica of the spaces table with the latest state by arrival order, ignoring event time."""
    data = DataDir(spark, data_dir)
    return _update_spaces(data, WorkDir(spark, work_dir), data.log("space_envelopes"))


def current_spaces_by_event_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update a replica of the spaces table by event time, so late messages never overwrite newer state."""
    data = DataDir(spark, data_dir)
    return _update_spaces(
        data, WorkDir(spark, work_dir), data.log("space_envelopes"), by_event_time=True
    )


def devices_to_space_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run device messages through routing, sensor lookup and envelope wrapping, then update the spaces table."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    spaces.start_routing(
        work.runner, data.log("device_messages"), work.topic
    ).awaitTermination()
    states = _publish_states(data, work, work.topic(SENSOR_TOPIC))
    return _update_spaces(data, work, _publish_envelopes(work, states))


def stream_space_state_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit only the readings that change a space's state or occupant."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    output = work.batches("state_changes", spaces.STATE_CHANGE_SCHEMA)
    query = spaces.start_state_changes(
        work.runner, data.log("sensor_messages"), data.table("sensors"), output
    )
    query.awaitTermination()
    return output.read()


def stream_lot_availability(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain live counts of free and occupied spaces per lot."""
    data = DataDir(spark, data_dir)
    work = WorkDir(spark, work_dir)
    table = work.keyed("availability", spaces.AVAILABILITY_SCHEMA, ["parking_lot_id"])
    spaces.start_availability(
        work.runner,
        data.log("sensor_messages"),
        data.table("sensors"),
        data.table("parking_spaces"),
        table,
    ).awaitTermination()
    return table.read()


def stream_sensor_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect bursts of ten or more messages from one sensor, each within a minute of the previous one."""
    work = WorkDir(spark, work_dir)
    table = work.keyed("bursts", spaces.BURST_SCHEMA, spaces.BURST_KEYS)
    spaces.start_bursts(
        work.runner, DataDir(spark, data_dir).log("sensor_messages"), table
    ).awaitTermination()
    return spaces.read_bursts(table)


def _publish_states(data: DataDir, work: WorkDir, readings: Source) -> FolderTopic:
    topic = work.topic(RAW_SPACE_TOPIC)
    spaces.start_space_states(
        work.runner, readings, data.table("sensors"), topic
    ).awaitTermination()
    return topic


def _publish_envelopes(work: WorkDir, states: Source) -> FolderTopic:
    topic = work.topic(SPACE_TOPIC)
    rejects = work.batches("rejects/space_envelopes", spaces.REJECT_SCHEMA)
    spaces.start_space_envelopes(work.runner, states, topic, rejects).awaitTermination()
    return topic


def _update_spaces(
    data: DataDir, work: WorkDir, envelopes: Source, by_event_time: bool = False
) -> DataFrame:
    table = spaces.open_space_table(
        data.spark, work.path("parking_spaces"), by_event_time
    )
    if not table.exists():
        spaces.load_spaces(table, data.read("parking_spaces"))
    rejects = work.batches("rejects/space_updates", spaces.REJECT_SCHEMA)
    spaces.start_space_updates(
        work.runner, envelopes, table, rejects
    ).awaitTermination()
    return table.read().drop("seq")
