"""Self-describing messages: ``{"schema": ..., "payload": ...}``, as table writers expect them."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from kerbflow.functions.json import decode_json, encode_json, is_json
from kerbflow.functions.times import as_column
from kerbflow.schemas import SPACE_KEY, SPACE_KEY_NAME, SPACE_VALUE, SPACE_VALUE_NAME

# What an envelope calls each field type.
ENVELOPE_TYPES = {LongType(): "int64", StringType(): "string", BooleanType(): "boolean"}


def wrap_envelope(payload: Column, schema: StructType, name: str) -> Column:
    """Put the JSON text ``payload``, untouched, under a description of ``schema``."""
    fields = [
        {
            "type": ENVELOPE_TYPES[field.dataType],
            "optional": field.nullable,
            "field": field.name,
        }
        for field in schema
    ]
    description = {"type": "struct", "fields": fields, "optional": False, "name": name}
    opening = f'{{"schema":{json.dumps(description, separators=(",", ":"))},"payload":'
    return F.concat(F.lit(opening), payload, F.lit("}"))


def wrap_key(key: Column | str) -> Column:
    """The envelope of a space id given as text; null unless that is a 64-bit integer."""
    key = as_column(key)
    space_id = F.when(key.rlike(r"\A-?[0-9]+\z"), key.try_cast("long"))
    payload = F.when(space_id.isNotNull(), encode_json(space_id.alias("id")))
    return wrap_envelope(payload, SPACE_KEY, SPACE_KEY_NAME)


def wrap_value(value: Column | str) -> Column:
    """The envelope of a space state; null unless that is JSON. Its fields are not checked."""
    value = as_column(value)
    return wrap_envelope(F.when(is_json(value), value), SPACE_VALUE, SPACE_VALUE_NAME)


def unwrap_envelope(
    rows: DataFrame, text: Column | str, schema: StructType, name: str
) -> DataFrame:
    """Add the typed payload of the envelope in ``text`` as column ``name``; null without one."""
    decoded = decode_json(rows, text, StructType().add("payload", schema), name)
    return decoded.withColumn(name, F.col(name)["payload"])
