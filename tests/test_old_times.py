"""Tests that the CDC pipelines preserve rows dated before 1970, as written by a gate whose clock was reset."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from kerbflow.plans import sql
from kerbflow.plans.streams.capture import database_to_alerts, database_to_hourly_hashes
from kerbflow.records.activities import decode_activities
from tests.helpers import (
    EPOCH,
    activity_json,
    assert_matches_sql,
    at,
    frame,
    rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

ONE_MICROSECOND = timedelta(microseconds=1)
PRE_EPOCH_UPDATE_TIMES = [
    datetime(1, 1, 1, 1),
    datetime(1582, 10, 1),
    datetime(1899, 12, 30),
    EPOCH - timedelta(days=30),
    EPOCH - ONE_MICROSECOND,
]


@pytest.mark.parametrize("job", [database_to_alerts, database_to_hourly_hashes])
def test_cdc_pipeline_preserves_pre_epoch_rows(spark, tmp_path, job):
    vehicles = [
        (id, "P", "car", None, time, True, 1)
        for id, time in enumerate([*PRE_EPOCH_UPDATE_TIMES, at()])
    ]
    offsets = [
        -ONE_MICROSECOND,
        timedelta(0),
        ONE_MICROSECOND,
        timedelta(days=9),
        timedelta(days=30),
        timedelta(days=30, seconds=1),
    ]
    events = [
        (vehicle[0], vehicle[4] + offset) for vehicle in vehicles for offset in offsets
    ]
    logs = [(id, "in", vehicle, time, 1) for id, (vehicle, time) in enumerate(events)]
    data_dir = write_tables(tmp_path, vehicles=vehicles, activity_logs=logs)
    result_df = job(spark, str(data_dir))
    assert result_df.count() > 3 * len(PRE_EPOCH_UPDATE_TIMES)
    assert_matches_sql(result_df, data_dir, sql.load_statement(job.__name__))


def test_pre_epoch_timestamp_decodes_to_null_unless_allowed(spark):
    messages_df = frame(
        spark,
        [(activity_json(1, "in", 1, EPOCH - ONE_MICROSECOND),)],
        "msg_value string",
    )
    assert rows(decode_activities(messages_df), "event_time") == [(None,)]
    assert rows(decode_activities(messages_df, before_1970=True), "event_time") == [
        (EPOCH - timedelta(seconds=1),)
    ]
