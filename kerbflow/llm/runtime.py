"""Session configuration for corpus jobs, and helpers for operators that run Python on executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from kerbflow.session import configure

# These only affect memory and disk usage, so existing cluster settings take precedence.
PREFERRED_SETTINGS = {
    # Rows hold entire documents, so cap batches by bytes and keep row counts low.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Every step materializes its output, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Target size of each batch slice. Python objects use several times the memory of an Arrow array.
_ARRAY_SLICE_BYTES = 4 << 20
_VALUE_SLICE_BYTES = 1 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for corpus jobs. This function is idempotent."""
    configure(spark)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with the repository root on the workers' ``PYTHONPATH``, so an uninstalled checkout works."""
    environment = df.sparkSession.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
    return df.mapInArrow(func, schema)


def map_arrays(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    fields: str,
    slice_bytes: int = _ARRAY_SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with ``fields``, computed by applying ``func`` to slices of about ``slice_bytes``.

    Invalid UTF-8 in a string column is replaced with U+FFFD, since it would fail the whole batch in Python.
    """
    if isinstance(df.schema[column].dataType, StringType):
        df = df.withColumn(column, F.make_valid_utf8(column))
    result_schema = StructType.fromDDL(fields)
    passthrough_fields = [field for field in df.schema.fields if field.name != column]
    schema = StructType([*passthrough_fields, *result_schema.fields])
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, slice_bytes):
            results = [
                array.cast(arrow_type)
                for array, arrow_type in zip(func(batch.column(column)), arrow_types)
            ]
            yield pa.record_batch(
                [batch.column(field.name) for field in passthrough_fields] + results,
                names=schema.names,
            )

    return map_batches(df, process_batches, schema)


def map_values(
    df: DataFrame, column: str, func: Callable[[object], tuple], fields: str
) -> DataFrame:
    """Row-wise version of :func:`map_arrays`, where ``func`` maps one value to a tuple of output fields."""
    arrow_types = to_arrow_schema(StructType.fromDDL(fields)).types

    def apply_per_row(values: pa.Array) -> list[pa.Array]:
        return [
            pa.array(results, arrow_type)
            for results, arrow_type in zip(
                zip(*map(func, values.to_pylist())), arrow_types
            )
        ]

    return map_arrays(df, column, apply_per_row, fields, _VALUE_SLICE_BYTES)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * slice_bytes // max(1, batch.nbytes))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )
