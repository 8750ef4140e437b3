"""Serialize rows as messages and route messages to topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from kerbflow.functions.json import cast_to_string, encode_json
from kerbflow.functions.times import as_column


def project_fields(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Project ``df`` to the output names in ``mapping``, each from a column, nested field or expression."""
    return df.select(
        *[as_column(source).alias(name) for name, source in mapping.items()]
    )


def to_messages(
    df: DataFrame,
    key: Column | str,
    fields: Sequence[Column | str],
    seq: Column | str = "seq",
) -> DataFrame:
    """Serialize rows as messages with a string key and a JSON value that omits null fields."""
    return project_fields(
        df,
        {"seq": seq, "msg_key": cast_to_string(key), "msg_value": encode_json(*fields)},
    )


def rows_to_change_json(
    df: DataFrame, fields: Mapping[str, str], seq: Column
) -> DataFrame:
    """Serialize whole rows as keyless JSON messages, with explicit nulls and timestamps as epoch milliseconds.

    ``fields`` maps each JSON field name, in output order, to its source column.
    """

    def encode_column(column: str) -> Column:
        is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
        return F.unix_millis(column) if is_timestamp else F.col(column)

    value = encode_json(
        *[encode_column(column).alias(name) for name, column in fields.items()],
        keep_nulls=True,
    )
    return project_fields(
        df, {"seq": seq, "msg_key": cast_to_string(F.lit(None)), "msg_value": value}
    )


def route_messages(messages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the ``topic`` of the first ``(pattern, topic)`` rule that matches the whole key.

    Messages that match no rule are dropped.
    """
    topic_exprs = [
        F.when(F.col("msg_key").rlike(rf"\A(?:{pattern})\z"), topic)
        for pattern, topic in rules
    ]
    routed = messages.withColumn(
        "topic", F.coalesce(*topic_exprs, cast_to_string(F.lit(None)))
    )
    return routed.where(F.col("topic").isNotNull())
