"""Fuzz tests comparing every JSON function with Python's strict parser.

All inputs are synthetic. They are built from fragments that parsers often mishandle, and a third are deliberately corrupted.
"""

from __future__ import annotations

import json
import re
import time
from dataclasses import dataclass
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from kerbflow.functions.envelopes import unwrap_envelope, wrap_value
from kerbflow.functions.json import (
    decode_id,
    decode_json,
    is_json,
    json_fields,
    json_items,
    json_text,
    json_to_fields,
    json_type,
    parse_object,
    peek_id,
    extract_integer_field,
    extract_string_field,
)
from tests.helpers import frame

FLAT_SCHEMA = (
    StructType().add("id", "long").add("name", "string").add("flag", "boolean")
)
NESTED_SCHEMA = StructType([*FLAT_SCHEMA]).add("payload", FLAT_SCHEMA)

FIELD_NAMES = (
    *("id", "name", "flag", "payload") * 4,
    *(
        "ID",
        " id",
        "id ",
        "\\u0069d",
        "",
        "?",
        "a.b",
        "$",
        "`",
        "_mark",
        "items",
        "damage",
        "1",
        "é",
    ),
    *(
        "\\ud83d",
        "\\ud83e",
        "\\uDC00",
        "\\ud83d\\ude00",
        "😀",
        "\\ufffd",
        "\\u0000",
        '\\"',
        "\\\\",
    ),
)
NUMBER_LITERALS = (
    *(
        "0",
        "-0",
        "7",
        "-12",
        "1.0",
        "1.50",
        "-0.0",
        "1e2",
        "1E+2",
        "2e-400",
        "1e999",
        "0e0",
    ),
    *(
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "9" * 40,
        "1" * 1200,
        "0." + "3" * 1200,
    ),
)
STRING_FRAGMENTS = (
    *(
        "a",
        "7",
        " ",
        "12 ",
        "1.5",
        "true",
        "null",
        "é",
        "😀",
        "\ufdd0",
        "\u2028",
        "\x7f",
        "$1",
        ":",
        ",",
        "{",
        "]",
    ),
    *(
        '\\"',
        "\\\\",
        "\\/",
        "\\n",
        "\\u0000",
        "\\ufdd0",
        "\\ud83d",
        "\\ude00",
        "\\uD83D\\uDE00",
        "\\\\ud83d",
    ),
    '{\\"id\\":1}',
)
CORRUPTION_FRAGMENTS = (
    *'"\\{}[],:-+.e01 \t\n\x0b\x00\ufeff',
    "",
    "",
    "",
    "\\u",
    "NaN",
    "//",
    '"x"',
    '],"items":[',
    "]}",
)
KNOWN_EDGE_CASES = (
    None,
    '{"id":1,"vehicle_id":"9","\\ud83d":1,"\\ud83e":2}',
    '{"id":"x","payload":{"id":2,"\\ud83d":1,"\\ud83e":2}}',
    '{"name":"\ufdd012\ufdd0","id":-0}',
    '{"name":"a\\1}',
    '{"name":"' + 'a\\"\\ud83d' * 50_000 + '","id":1}',
    "{"
    + ",".join(f'"{number}":{number}.0' for number in range(5000))
    + ',"id":1,"7":2}',
    '{"id":1,"flag":1,"x":' + "[" * 200 + "]" * 200 + "}",
)
INVALID = object()


@dataclass(frozen=True)
class JsonNumber:
    spelling: str

    @property
    def integer(self) -> int | None:
        is_int64 = (
            re.fullmatch(r"-?\d+", self.spelling)
            and -(2**63) <= int(self.spelling) < 2**63
        )
        return int(self.spelling) if is_int64 else None


def generate_json(rng: Random, depth: int = 0) -> str:
    def pad(token: str) -> str:
        return (
            rng.choice(("", "", "", " ", "\r\n\t"))
            + token
            + rng.choice(("", "", "", " "))
        )

    type_code = rng.choice(
        "o" * 30 + "ansl" if depth == 0 else "ooannnsssll" if depth < 3 else "nsl"
    )
    if type_code == "o":
        names = rng.choices(FIELD_NAMES, k=rng.randrange(7 - 2 * depth))
        return pad(
            "{"
            + ",".join(
                pad(f'"{name}"') + ":" + generate_json(rng, depth + 1) for name in names
            )
            + "}"
        )
    if type_code == "a":
        return pad(
            "["
            + ",".join(generate_json(rng, depth + 1) for _ in range(rng.randrange(4)))
            + "]"
        )
    if type_code == "s":
        return pad(
            '"' + "".join(rng.choices(STRING_FRAGMENTS, k=rng.randrange(4))) + '"'
        )
    return pad(
        rng.choice(NUMBER_LITERALS if type_code == "n" else ("true", "false", "null"))
    )


def corrupt_text(rng: Random, text: str) -> str:
    for _ in range(rng.randint(1, 2)):
        offset = rng.randint(0, len(text))
        text = (
            text[:offset]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + text[offset + rng.choice((0, 1, 1, len(text))) :]
        )
    return text


def parse_json_strict(text: str | None):
    """Parse the text with Python's JSON parser, preserving number literals and replacing lone surrogates."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def replace_surrogates(value):
        if isinstance(value, list):
            return [replace_surrogates(item) for item in value]
        return (
            re.sub("[\ud800-\udfff]", "\ufffd", value)
            if isinstance(value, str)
            else value
        )

    def build_object(pairs: list) -> dict:
        return {
            replace_surrogates(name): replace_surrogates(value) for name, value in pairs
        }

    try:
        number_hooks = {
            "parse_int": JsonNumber,
            "parse_float": JsonNumber,
            "parse_constant": reject_constant,
        }
        return replace_surrogates(
            json.loads(text, object_pairs_hook=build_object, **number_hooks)
        )
    except (TypeError, ValueError):
        return INVALID


def matches_reference(actual, reference, data_type) -> bool:
    if data_type == StringType():
        return (
            actual == reference
            if reference is None or isinstance(reference, str)
            else parse_json_strict(actual) == reference
        )
    if data_type == LongType():
        return actual == (
            reference.integer if isinstance(reference, JsonNumber) else None
        )
    if data_type == BooleanType():
        return actual is (reference if isinstance(reference, bool) else None)
    if not isinstance(reference, dict) or actual is None:
        return actual is None and not isinstance(reference, dict)
    if data_type is dict:
        return dict(actual).keys() == reference.keys() and all(
            matches_reference(text, reference[key], StringType())
            for key, text in actual
        )
    return all(
        matches_reference(actual[field.name], reference.get(field.name), field.dataType)
        for field in data_type
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(3)
    valid_texts = [generate_json(rng) for _ in range(20_000)]
    return [
        *KNOWN_EDGE_CASES,
        *valid_texts,
        *[corrupt_text(rng, text) for text in valid_texts[::2]],
    ]


@pytest.fixture(scope="module")
def table(spark, texts):
    return frame(spark, enumerate(texts), "n long, text string").repartition(4)


def collect_column(df, column) -> list:
    return df.select("n", column).toArrow().sort_by("n").column(1).to_pylist()


def assert_all_match(texts, results, predicate) -> None:
    mismatches = [
        (text, result)
        for text, result in zip(texts, results, strict=True)
        if not predicate(result, parse_json_strict(text))
    ]
    assert not mismatches, sorted(mismatches, key=lambda case: len(case[0]))[:3]


def test_corpus_mixes_valid_and_malformed_json(texts):
    assert (
        0.2
        < sum(parse_json_strict(text) is INVALID for text in texts) / len(texts)
        < 0.4
    )


def test_decode_json_matches_reference(texts, table):
    bodies = collect_column(decode_json(table, "text", NESTED_SCHEMA, "body"), "body")
    assert_all_match(
        texts,
        bodies,
        lambda body, reference: matches_reference(body, reference, NESTED_SCHEMA),
    )
    assert bodies[1] == {"id": 1, "name": None, "flag": None, "payload": None}
    assert (bodies[3]["name"], bodies[3]["id"]) == ("\ufdd012\ufdd0", 0)


def test_is_json_matches_reference(texts, table):
    assert_all_match(
        texts,
        collect_column(table, is_json("text")),
        lambda actual, reference: actual == (reference is not INVALID),
    )


def test_json_to_fields_matches_reference(texts, table):
    assert_all_match(
        texts,
        collect_column(table, json_to_fields("text")),
        lambda actual, reference: matches_reference(actual, reference, dict),
    )


def test_json_type_matches_reference(texts, table):
    def get_type_name(value) -> str:
        if isinstance(value, JsonNumber):
            return "number" if value.integer is None else "integer"
        return {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }[type(value)]

    def matches(actual, reference) -> bool:
        return (
            dict(actual) == {name: get_type_name(reference[name]) for name in reference}
            if isinstance(reference, dict)
            else actual is None
        )

    field_types = F.transform_values(
        parse_object("text"), lambda _, value: json_type(value)
    )
    assert_all_match(texts, collect_column(table, field_types), matches)


def test_nested_objects_and_arrays_match_reference(texts, table):
    def matches(actual, reference) -> bool:
        expected = reference.get("payload") if isinstance(reference, dict) else None
        if not isinstance(expected, list):
            return actual["items"] is None and matches_reference(
                actual["fields"], expected, dict
            )
        return all(
            matches_reference(text, item, StringType())
            for text, item in zip(actual["items"], expected, strict=True)
        )

    payload = parse_object("text")["payload"]
    fields = F.transform_values(json_fields(payload), lambda _, value: json_text(value))
    fields_and_items = F.struct(
        fields.alias("fields"),
        F.transform(json_items(payload), json_text).alias("items"),
    )
    assert_all_match(texts, collect_column(table, fields_and_items), matches)


def test_envelope_round_trip_matches_reference(texts, table):
    unwrapped_df = unwrap_envelope(
        table.withColumn("wrapped", wrap_value("text")), "wrapped", FLAT_SCHEMA, "body"
    )
    assert_all_match(
        texts,
        collect_column(unwrapped_df, "body"),
        lambda body, reference: matches_reference(body, reference, FLAT_SCHEMA),
    )


def test_pathological_input_does_not_raise(spark):
    deep_array = "[" * 100_000 + "]" * 100_000
    unclosed_string = '"' + "n😀\\u0041\\n" * 30_000
    fields = (
        f'"x":{deep_array}',
        f'"name":{deep_array}',
        f'{unclosed_string}":{unclosed_string}"',
        f'{unclosed_string}\\x":1',
    )
    pathological_texts = [f'{{"id":1,{field}}}' for field in fields]
    raw_messages = [
        *map(str.encode, pathological_texts),
        b'{"id":1,"\xff":1,"\xfe":2,"name":"\xc3"}',
    ]
    df = spark.createDataFrame(
        list(enumerate(raw_messages)), "n long, text binary"
    ).selectExpr("n", "string(text) text")
    assert collect_column(decode_json(df, "text", FLAT_SCHEMA, "body"), "body.id") == [
        1,
        None,
        1,
        None,
        1,
    ]
    field_maps = [
        fields and dict(fields) for fields in collect_column(df, json_to_fields("text"))
    ]
    assert [fields and fields["id"] for fields in field_maps] == [
        None,
        None,
        "1",
        None,
        "1",
    ]
    assert field_maps[2]["n😀A\n" * 6000] == "n😀A\n" * 30_000


def test_duplicate_key_keeps_position_of_last_occurrence(spark):
    df = frame(
        spark, [(0, '{"b":1,"a":2,"c":3,"b":4,"a":null,"":5}')], "n long, text string"
    )
    assert collect_column(df, json_to_fields("text")) == [
        [("c", "3"), ("b", "4"), ("a", None), ("", "5")]
    ]


def test_megabyte_messages_parse_within_time_limit(spark):
    fields = ",".join(f'"{number}":1' for number in range(100_000))
    fillers = (
        '\\"',
        '\\"a\\":1,',
        "\\\\",
        "\\ud83d",
        " ",
        "1",
        "1,",
        '"',
        "[",
        '{"a":',
    )
    texts = [
        f'{{"id":1,{fields},"id":2}}',
        '{"id":1.0,"name":"' + '\\"' * 500_000 + '"}',
    ]
    texts += [
        prefix + filler * (10**6 // len(filler))
        for prefix in ('{"name":', '{"name":"')
        for filler in fillers
    ]
    df = frame(spark, enumerate(texts), "n long, text string").repartition(4)
    start_time = time.monotonic()
    bodies = collect_column(decode_json(df, "text", FLAT_SCHEMA, "body"), "body")
    field_maps = collect_column(df, json_to_fields("text"))
    ids = collect_column(df, extract_integer_field("text", "id"))
    # Linear-time parsing takes seconds on these inputs; anything quadratic in the text length takes hours.
    assert time.monotonic() - start_time < 120
    assert (
        [body and body["id"] for body in bodies]
        == ids
        == [2] + [None] * (len(texts) - 1)
    )
    assert bodies[1]["name"] == '"' * 500_000
    assert [fields and len(fields) for fields in field_maps] == [100_001, 2] + [
        None
    ] * (len(texts) - 2)


def test_string_over_twenty_million_characters_is_not_truncated_at_any_depth(spark):
    length = 20_000_001
    flat_json = F.concat(
        F.lit('{"name":"'),
        F.repeat(F.col("id").cast("string"), length),
        F.lit('","id":7}'),
    )
    df = spark.range(0, 1, 1, 1).select(F.col("id").alias("n"), flat_json.alias("text"))
    wrapped_df = df.withColumn(
        "text", F.concat(F.lit('{"payload":'), "text", F.lit(',"ratio":1.0}'))
    )
    for decoded_df in (
        decode_json(df, "text", FLAT_SCHEMA, "body"),
        unwrap_envelope(wrapped_df, "text", FLAT_SCHEMA, "body"),
    ):
        assert collect_column(
            decoded_df, F.array("body.id", F.length("body.name"))
        ) == [[7, length]]


def test_extract_integer_field_accepts_only_integers(spark):
    texts = [
        '{"at" : 12 }',
        '{"flat":3,"at":4,"x":5}',
        '{"at":"12"}',
        '{"at":1.5}',
        '{"at":12',
        '{"at":-1}',
        None,
    ]
    df = frame(spark, enumerate(texts), "n long, text string")
    assert collect_column(df, extract_integer_field("text", "at")) == [
        12,
        4,
        None,
        None,
        None,
        -1,
        None,
    ]


def test_id_accepts_integer_or_string_of_up_to_eighteen_digits(spark, texts):
    def extract_id(value) -> int | None:
        field = value.get("id") if isinstance(value, dict) else None
        if isinstance(field, JsonNumber):
            return field.integer
        return (
            int(field)
            if isinstance(field, str) and re.fullmatch("[0-9]{1,18}", field)
            else None
        )

    def matches(actual, reference) -> bool:
        payload_id = extract_id(
            reference.get("payload") if isinstance(reference, dict) else None
        )
        return actual == [
            extract_id(reference),
            extract_id(reference),
            extract_id(reference) if payload_id is None else payload_id,
        ]

    quoted_values = [
        f'"{text}"'
        for text in (
            *NUMBER_LITERALS[:-3],
            "007",
            "9" * 18,
            " 7",
            "7\\n",
            "\\u0037",
            "٣",
            "",
        )
    ]
    values = [*NUMBER_LITERALS[:-3], *quoted_values, "null", "true", "[7]"]
    cases = [*texts, *[f'{{"id":1,"id":{value}}}' for value in values]]
    cases += [
        f'{{"payload":{{"id":{payload_id}}},"id":{outer_id}}}'
        for payload_id in values
        for outer_id in values
    ]
    ids = F.array(
        peek_id("text", "id"),
        decode_id("text", "id"),
        decode_id("text", "id", inside="payload"),
    )
    assert_all_match(
        cases,
        collect_column(
            frame(spark, enumerate(cases), "n long, text string").repartition(4), ids
        ),
        matches,
    )


def test_field_extraction_matches_full_decoding(texts, table):
    def matches(actual, reference) -> bool:
        fields = reference if isinstance(reference, dict) else {}
        return all(
            matches_reference(
                actual[name], fields.get(name), FLAT_SCHEMA[name].dataType
            )
            for name in actual
        )

    extracted = F.struct(
        extract_integer_field("text", "id").alias("id"),
        extract_string_field("text", "name").alias("name"),
    )
    assert_all_match(texts, collect_column(table, extracted), matches)
