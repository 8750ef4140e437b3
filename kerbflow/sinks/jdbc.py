"""JDBC sink that updates a database table by key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.aggregates import latest_per_key
from kerbflow.sources.tables import Database, read_table
from kerbflow.storage import get_java_class

# SQLSTATE raised when a MERGE matches multiple source rows to one target row.
_CARDINALITY_VIOLATION = "21000"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcUpdateTarget:
    """Updates ``fields`` on existing rows of a table. Never creates the table or inserts rows.

    Changes are deduplicated by key, keeping the highest ``seq``. If ``newer_by`` is set, that column
    takes precedence over ``seq``, and a change is skipped if the target row has a later value in it.
    The database must support ``MERGE`` (PostgreSQL 15 or later).
    """

    spark: SparkSession
    database: Database
    name: str
    keys: Sequence[str]
    fields: Sequence[str]
    newer_by: str | None = None
    connections: int = 16

    def require(self) -> None:
        read_table(self.spark, self.database, self.name).select(
            *self.keys, *self.fields
        )

    def update(self, changes_df: DataFrame, token: str) -> None:
        order_columns = [self.newer_by, "seq"] if self.newer_by else ["seq"]
        latest_df = latest_per_key(changes_df, self.keys, order_columns).select(
            *self.keys, *self.fields
        )
        update_table(
            latest_df,
            self.database,
            self.name,
            self.keys,
            self.newer_by,
            self.connections,
        )


def update_table(
    changes_df: DataFrame,
    database: Database,
    name: str,
    keys: Sequence[str],
    newer_by: str | None = None,
    connections: int = 16,
) -> None:
    """Merge changes into a table in a single transaction. Expects at most one change per key.

    The executors load the changes into a dedicated staging table, which the database then merges
    into the target. Values are overwritten, never incremented, so the update is idempotent. Losing an
    executor just after it loads its rows duplicates them; the load is then retried with a new staging table.
    """
    join_condition = " AND ".join(f't."{key}" = s."{key}"' for key in keys)
    recency_condition = (
        f' AND (t."{newer_by}" IS NULL OR t."{newer_by}" <= s."{newer_by}")'
        if newer_by
        else ""
    )
    set_clause = ", ".join(
        f'"{column}" = s."{column}"'
        for column in changes_df.columns
        if column not in keys
    )
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        with staged(changes_df, database, connections) as staging_table:
            merge_sql = f"MERGE INTO {name} t USING {staging_table} s ON {join_condition} WHEN MATCHED{recency_condition} THEN UPDATE SET {set_clause}"
            try:
                return execute(changes_df.sparkSession, database, merge_sql)
            except Py4JJavaError as error:
                if (
                    attempt == _MAX_ATTEMPTS
                    or error.java_exception.getSQLState() != _CARDINALITY_VIOLATION
                ):
                    raise


@contextmanager
def staged(rows: DataFrame, database: Database, connections: int) -> Iterator[str]:
    """Load ``rows`` into a new staging table, yield its name, and drop it on exit."""
    staging_table = f"staging_{uuid.uuid4().hex}"
    properties = {"numPartitions": str(connections), **database.properties}
    rows.limit(0).write.jdbc(database.url, staging_table, properties=properties)
    try:
        rows.write.jdbc(
            database.url, staging_table, mode="append", properties=properties
        )
        yield staging_table
    finally:
        execute(rows.sparkSession, database, f"DROP TABLE {staging_table}")


def execute(spark: SparkSession, database: Database, statement: str) -> None:
    """Execute a single SQL statement. Spark must have already connected to the database."""
    properties = get_java_class(spark, "java.util.Properties")()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = get_java_class(spark, "java.sql.DriverManager").getConnection(
        database.url, properties
    )
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()
