"""Tests for decoding, encoding and time functions, using synthetic and deliberately malformed input."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions import times
from kerbflow.functions.envelopes import unwrap_envelope, wrap_key, wrap_value
from kerbflow.functions.json import (
    decode_json,
    encode_json,
    is_json,
    json_to_fields,
    json_type,
    parse_object,
)
from kerbflow.functions.plates import normal_plate
from kerbflow.schemas import SPACE_KEY, SPACE_VALUE
from tests.helpers import EPOCH, at, frame, rows

JSON_SCHEMA = (
    StructType().add("id", "long").add("name", "string").add("flag", "boolean")
)
JSON_TEXTS = [
    *(None, "", "  ", "ping", "null", "7", '"x"', "true", "[]", "{}", '[{"id":1}]'),
    '{"id":1,"name":"a","flag":true}',
    ' { "flag" : false , "extra" : {"id": [2]} , "id" : -3 } \n',
    '{"ID":1,"Name":"a"}',
    '{"id":"1","name":5,"flag":"true"}',
    '{"id":1.5,"name":true,"flag":1}',
    '{"id":1.0,"name":[1,{"a":null}]}',
    '{"id":1e2,"name":""}',
    '{"id":9223372036854775807,"name":"caf\\u00e9 车 \\"q\\" \\\\ \\n"}',
    '{"id":9223372036854775808,"name":"kept"}',
    '{"id":-9223372036854775808,"name":null}',
    '{"id":{"id":1},"flag":[true],"name":"kept"}',
    '{"id":1,"id":2,"name":"a","name":"b"}',
    '{"id":1,"id":"x","flag":true,"flag":0,"name":"a","name":null}',
    '{"id":"x","id":2}',
    '{"id":1,"damage":"x","closed":false,"items":[]}',
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":1}}',
        'x{"id":1}',
    ),
    *(
        '{"id":1',
        '{"id":1,"name":"a',
        '{"id":1,"extra":[{"a":1}',
        '{"id":1,}',
        "{'id':1}",
        "{id:1}",
    ),
    *(
        '{"id":1}],"x":[',
        '{"id":1}],"closed":true} junk',
        '1],"x":[2',
        '1],"items":[{"id":1}',
        '{"id":1}]}',
    ),
    *(
        '{"id":1},{"_mark":0}]}',
        '{"id":1,"_mark":"x"}',
        '{"id":1,1.5:2}',
        '{"id":1,"x":01.5}',
        '{"id":1,"x":1.}',
    ),
    *(
        '{"id":01}',
        '{"id":1,"x":NaN}',
        '{"id":1,"name":"a\tb"}',
        '{"id":1,"name":"a\\x}',
    ),
]
INVALID = object()


def parse_json_strict(text: str | None):
    """Parse the text with Python's JSON parser, returning INVALID if it is not strictly valid JSON."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def to_json_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def evaluate(spark, values, data_type, expression) -> list:
    df = frame(spark, enumerate(values), f"n long, value {data_type}")
    return [result for _, result in rows(df.select("n", expression(F.col("value"))))]


def test_decode_json_matches_strict_parser(spark):
    def expected(text):
        parsed = parse_json_strict(text)
        if not isinstance(parsed, dict):
            return None
        id, flag = parsed.get("id"), parsed.get("flag")
        return {
            "id": id if type(id) is int and -(2**63) <= id < 2**63 else None,
            "name": to_json_text(parsed.get("name")),
            "flag": flag if type(flag) is bool else None,
        }

    decoded_df = decode_json(
        frame(spark, enumerate(JSON_TEXTS), "n long, text string"),
        "text",
        JSON_SCHEMA,
        "body",
    )
    assert {JSON_TEXTS[n]: body for n, body in rows(decoded_df, "n", "body")} == {
        text: expected(text) for text in JSON_TEXTS
    }


def test_is_json_accepts_any_valid_json_value(spark):
    assert evaluate(spark, JSON_TEXTS, "string", is_json) == [
        parse_json_strict(text) is not INVALID for text in JSON_TEXTS
    ]


def test_json_to_fields_keeps_last_value_of_duplicate_keys(spark):
    texts = [text for text in JSON_TEXTS if "1e2" not in (text or "")]
    actual = [
        None if fields is None else dict(fields)
        for fields in evaluate(spark, texts, "string", json_to_fields)
    ]
    objects = [
        parse_json_strict(text) if isinstance(parse_json_strict(text), dict) else None
        for text in texts
    ]
    assert actual == [
        fields and {name: to_json_text(value) for name, value in fields.items()}
        for fields in objects
    ]


def test_number_literals_are_preserved_when_read_as_strings(spark):
    literals = [
        "1e2",
        "1.50",
        "-0",
        "-0.0",
        "12345678901234567890.123",
        "1e999",
        "-1E-7",
        '[1.10,{"a":2e0,"b":"3.0"}]',
    ]
    texts = [
        f'{{"note":"a\\": 1.0", "id": 7, "name" : {literal}}}' for literal in literals
    ]
    field_maps = [
        dict(fields) for fields in evaluate(spark, texts, "string", json_to_fields)
    ]
    assert field_maps == [
        {"note": 'a": 1.0', "id": "7", "name": literal} for literal in literals
    ]
    decoded_df = decode_json(
        frame(spark, enumerate(texts), "n long, text string"),
        "text",
        JSON_SCHEMA,
        "body",
    )
    assert rows(decoded_df, "n", "body.id", "body.name") == [
        (n, 7, literal) for n, literal in enumerate(literals)
    ]


def test_parse_object_and_wrap_value_match_strict_parser(spark):
    is_object = evaluate(
        spark, JSON_TEXTS, "string", lambda text: parse_object(text).isNotNull()
    )
    assert is_object == [
        isinstance(parse_json_strict(text), dict) for text in JSON_TEXTS
    ]
    for text, wrapped in zip(
        JSON_TEXTS, evaluate(spark, JSON_TEXTS, "string", wrap_value)
    ):
        assert (
            wrapped is None
            if parse_json_strict(text) is INVALID
            else parse_json_strict(wrapped)["payload"] == parse_json_strict(text)
        )


def test_json_types_of_unknown_fields(spark):
    def get_field_types(text):
        return F.transform_values(
            parse_object(text),
            lambda _, value: F.coalesce(json_type(value), F.lit("null")),
        )

    text = '{"a":1,"b":1.5,"c":"1","d":true,"e":null,"f":[],"g":{},"h":1,"h":"last","i":99999999999999999999}'
    field_types, *others = evaluate(
        spark, [text, "[]", '{"a":1} x', "{},{}", None], "string", get_field_types
    )
    expected = "integer number string boolean null array object string number".split()
    assert [type_name for _, type_name in sorted(field_types)] == expected
    assert others == [None] * 4


def test_encoding_is_compact_and_ordered(spark):
    df = frame(spark, [(None, 'é"\\\n', 1)], "a long, c string, b long")
    encoded_df = df.select(
        encode_json("a", "c", "b"), encode_json("b", "a", keep_nulls=True)
    )
    assert rows(encoded_df) == [('{"c":"é\\"\\\\\\n","b":1}', '{"b":1,"a":null}')]


def test_envelopes_round_trip_and_preserve_payload_text(spark):
    payload = '{"vehicle_id": null, "state": "in", "updated_at": "t", "extra": 1}'
    df = frame(spark, [("007", payload)], "key string, value string")
    wrapped_df = df.select(
        wrap_key("key").alias("key"), wrap_value("value").alias("value")
    )
    ((key, value),) = rows(wrapped_df)
    assert json.loads(key)["schema"]["fields"] == [
        {"type": "int64", "optional": False, "field": "id"}
    ]
    assert value.endswith(f'"payload":{payload}}}')

    unwrapped_df = unwrap_envelope(
        unwrap_envelope(wrapped_df, "key", SPACE_KEY, "k"), "value", SPACE_VALUE, "v"
    )
    assert rows(unwrapped_df, "k.id", "v.state", "v.vehicle_id", "v.updated_at") == [
        (7, "in", None, "t")
    ]


def test_wrapping_invalid_keys_and_values_returns_null(spark):
    keys = [None, "", "x", "+1", " 1", "1\n", "1.0", "٣", str(2**63)]
    assert evaluate(spark, keys, "string", wrap_key) == [None] * len(keys)
    assert evaluate(spark, [None, "", "{", "1 2"], "string", wrap_value) == [None] * 4


def test_epoch_milliseconds_are_truncated_and_range_checked(spark):
    values = [None, -1, 0, 1999, times.MAX_EPOCH_MS, times.MAX_EPOCH_MS + 1, 2**63 - 1]
    expected = [
        None,
        None,
        EPOCH,
        EPOCH + timedelta(seconds=1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
        None,
    ]
    assert evaluate(spark, values, "long", times.epoch_to_event_time) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01 10:00:00.147413", datetime(2024, 1, 1, 10, 0, 0, 147413)),
        ("2024-02-29 23:59:59.000000", datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-02-29 00:00:00.000000", None),
        ("2024-01-01 24:00:00.000000", None),
        ("2024-01-01 10:00:00.147", None),
        ("2024-01-01T10:00:00.147413", None),
        ("2024-01-01 10:00:00.147413\n", None),
    ],
)
def test_parse_time_requires_valid_timestamp_in_exact_format(spark, text, expected):
    assert evaluate(spark, [text], "string", times.parse_time) == [expected]


def test_parse_time_is_strict_with_custom_patterns(spark):
    texts = ["03.03.2025 06:00", "3.3.2025 6:00", "31.02.2025 06:00"]
    parsed = evaluate(
        spark, texts, "string", lambda text: times.parse_time(text, "dd.MM.yyyy HH:mm")
    )
    assert parsed == [at(hours=6), None, None]


def test_floor_div_rounds_down_without_precision_loss(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 1]
    assert evaluate(spark, values, "long", lambda n: times.floor_div(n, 1000)) == [
        n // 1000 for n in values
    ]


def test_only_ascii_letters_spaces_and_hyphens_are_normalised(spark):
    plates = ["ab-1 c", "é-ß\t😀", " - ", "", None]
    assert evaluate(spark, plates, "string", normal_plate) == [
        "AB1C",
        "éß\t😀",
        None,
        None,
        None,
    ]
