"""Parquet and JDBC table sources that are reloaded on every read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Table(Protocol):
    def read(self) -> DataFrame:
        """Read the current contents of the table."""


class PolledTable(Table, Protocol):
    def read_where(self, predicate: Column) -> DataFrame:
        """Read the rows matching ``predicate``, distributed across tasks as evenly as a full scan."""


@dataclass(frozen=True)
class ParquetTable:
    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_where(self, predicate: Column) -> DataFrame:
        return self.read().where(predicate)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as user and password."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, read in ``connections`` range partitions of the ``split_by`` column if one is given.

    ``renames`` maps database column names to the names used by jobs, where they differ.
    """

    spark: SparkSession
    database: Database
    name: str
    split_by: str | None = None
    connections: int = 16
    renames: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.read_where(None)

    def read_where(self, predicate: Column | None) -> DataFrame:
        """Read matching rows, partitioned by their own bounds so that new rows do not skew the last partition."""
        return read_table(
            self.spark,
            self.database,
            self.name,
            self.split_by,
            self.connections,
            self.renames,
            predicate,
        )


def read_table(
    spark: SparkSession,
    database: Database,
    name: str,
    partition_column: str | None = None,
    num_partitions: int = 16,
    renames: Mapping[str, str] | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Read a table over JDBC. Filters and column pruning are pushed down to the database."""
    properties = {"fetchsize": "10000", **database.properties}
    renames = dict(renames or {})

    def rename_and_filter(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(renames).where(
            F.lit(True) if predicate is None else predicate
        )

    unpartitioned_df = rename_and_filter(
        spark.read.jdbc(database.url, name, properties=properties)
    )
    if partition_column is None:
        return unpartitioned_df
    if predicate is None:
        bounds_query = f'(SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {name}) bounds'
        bounds_df = spark.read.jdbc(database.url, bounds_query, properties=properties)
    else:
        column = renames.get(partition_column, partition_column)
        bounds_df = unpartitioned_df.agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        )
    low, high = bounds_df.select(
        *[F.col(bound).cast("long") for bound in bounds_df.columns]
    ).first()
    if low is None:
        return unpartitioned_df
    return rename_and_filter(
        spark.read.jdbc(
            database.url,
            name,
            partition_column,
            low,
            high,
            num_partitions,
            properties=properties,
        )
    )
