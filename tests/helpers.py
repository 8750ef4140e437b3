"""Helpers for building small test tables and message logs, and for comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.folders import WorkDir
from kerbflow.plans.sql import with_views
from kerbflow.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from kerbflow.sources.topics import FolderTopic

T0 = datetime(2025, 3, 3)
EPOCH = datetime(1970, 1, 1)

MESSAGE_LOGS = (
    "activity_messages",
    "vehicle_messages",
    "sensor_messages",
    "device_messages",
    "space_state_messages",
    "space_envelopes",
    "hourly_count_messages",
)
SCHEMAS = {
    **TABLE_SCHEMAS,
    **dict.fromkeys(MESSAGE_LOGS, MESSAGE_SCHEMA),
    "device_messages": MESSAGE_SCHEMA.replace("msg_key", "device_topic"),
}
_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return ``T0`` plus the given offset. All test timestamps are naive datetimes in UTC."""
    return T0 + timedelta(**offset)


def ms(time: datetime | None) -> int | None:
    return None if time is None else (time - EPOCH) // timedelta(milliseconds=1)


def format_timestamp(time: datetime) -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S.%f")


def activity_json(
    id: int | None,
    activity_type: str | None,
    vehicle_id: int | None,
    time: datetime | None,
    lot: int | None = 1,
) -> str:
    fields = {
        "id": id,
        "activity_type": activity_type,
        "vehicle_id": vehicle_id,
        "timestamp": ms(time),
        "parking_lot_id": lot,
    }
    return json.dumps(fields)


def version(
    id: int, updated_at: datetime | None, tracked: bool | None = True, owner: int = 1
) -> str:
    fields = {
        "id": id,
        "license_plate": f"P-{id}",
        "vehicle_type": "car",
        "created_at": 0,
    }
    return json.dumps(
        {
            **fields,
            "updated_at": ms(updated_at),
            "is_tracked": tracked,
            "owner_id": owner,
        }
    )


def sensor_reading_json(
    sensor_id: str, state: str | None, time: datetime, vehicle_id: int | None = None
) -> str:
    return json.dumps(
        {
            "id": sensor_id,
            "vehicle_id": vehicle_id,
            "state": state,
            "created_at": format_timestamp(time),
        }
    )


def arrow(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _TYPES[type_name])
            for name, type_name in (column.split() for column in schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema))


def write_tables(folder: Path, part: int = 0, **tables: Iterable[Sequence]) -> Path:
    """Write the tables as Parquet, creating empty ones for any omitted. A nonzero ``part`` appends rows instead."""
    for name in tables if part else SCHEMAS:
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow(tables.get(name, ()), SCHEMAS[name]), path / f"part-{part}.parquet"
        )
    return folder


class FakeTopic(FolderTopic):
    """A file-backed test topic. Each call to ``send`` writes one batch."""

    def __init__(self, spark: SparkSession, path: Path):
        super().__init__(spark, str(path))
        self.path, self.sent = path, 0

    def send(
        self,
        *values: str | None,
        key: str | None = None,
        arrived_at: datetime = at(days=400),
    ) -> None:
        messages = [
            (self.sent + index, arrived_at, key, value)
            for index, value in enumerate(values, start=1)
        ]
        self.sent += len(values)
        self.path.mkdir(parents=True, exist_ok=True)
        # Write then rename, so a running stream never reads a partially written file.
        pq.write_table(arrow(messages, MESSAGE_SCHEMA), self.path / "_draft")
        (self.path / "_draft").rename(self.path / f"{self.sent:06d}.parquet")


def await_completion(start_result):
    query, *rest = start_result if isinstance(start_result, tuple) else (start_result,)
    query.awaitTermination()
    return rest[0] if rest else query


@contextmanager
def running(work: WorkDir, start, *arguments):
    query = start(replace(work.runner, interval="0 seconds"), *arguments)
    try:
        yield query
    finally:
        query.stop()


def plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 7) if isinstance(value, float) else value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(
        *[[plain(value) for value in column.to_pylist()] for column in table.columns]
    )
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(folder: Path, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against a data directory. The query may reference the library's views."""
    return [
        tuple(map(plain, row))
        for row in connect_duckdb(folder).sql(with_views(sql)).fetchall()
    ]


def assert_matches_sql(df: DataFrame, folder: Path, sql: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    actual_rows = Counter(rows(df))
    expected_rows = Counter(tuple(map(plain, row)) for row in expected.fetchall())
    assert (
        not actual_rows - expected_rows
    ), f"unexpected rows, such as {list(actual_rows - expected_rows)[:3]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing rows, such as {list(expected_rows - actual_rows)[:3]}"


@contextmanager
def in_parallel(request, check: Callable[[str], None]) -> Iterator[dict[str, Future]]:
    """Submit ``check(job)`` to a thread pool for every selected test that uses the requesting fixture.

    On small tables, single-threaded query planning dominates a job's runtime, so several can run concurrently.
    """
    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(check, job)
            for job in (item.callspec.params["job"] for item in selected)
        }
        pool.shutdown(cancel_futures=True)
