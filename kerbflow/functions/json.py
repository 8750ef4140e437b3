"""Strict JSON parsing that never raises: an invalid field or message becomes null without affecting others.

Spark's parsers stop after the first value and ignore trailing content. To detect it, each input
is parsed inside a wrapper, ``{"items":[ <sentinel>, <text>, <sentinel> ]}``. The sentinel contains
a hash of the input, so the input can neither close the array nor inject a replacement. The input is
a single JSON value if and only if the array has three items, with a sentinel at each end.

Types are detected without conversion. Before parsing, every string gets a leading space and every
number becomes a string with a trailing space: ``{"a":["x",1.0]}`` is read as
``{" a":[" x","1.0 "]}``. Any value can then be read as a string whose first character identifies its
type, and numbers of any length keep their original representation. The ``json_`` functions take
these *tagged* values.

Two parser limits apply. Field names may be truncated to 24,000 characters, and a message cannot be
parsed if a value that has to be read is nested 1,000 levels deep.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from kerbflow.functions.times import as_column

# By default, the parser treats input containing a string of over 20 million characters as malformed.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    **_UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL = "_mark"
_STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Only tag numbers in value positions, so that tagging never makes malformed JSON valid.
# An escaped quote must not start a string, or an unterminated string would be rescanned for each one.
_SCALAR = rf'(?s)"(?<!\\")({_STRING_BODY})"|(?<![^\s,:\[])({_NUMBER})(?!\s*+:)'
_TAGGED_SCALAR = rf'(?s)(") ({_STRING_BODY}")|"([^" ]++) "'

_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_NEXT_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)

# The parser rejects field names of 50,000 UTF-16 code units, and one character can take two units.
_MAX_FIELD_NAME_LENGTH = 24_000
_FIELD_NAME_PREFIX = (
    rf'(?:[^"\\]|{_SURROGATE_PAIR}|\\u....|\\.){{0,{_MAX_FIELD_NAME_LENGTH}}}+'
)
_VALID_STRING_SUFFIX = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})++'
_NEXT_LONG_FIELD_NAME = rf'(?s)\G((?:[^"]++|"{_FIELD_NAME_PREFIX}"|"{_STRING_BODY}"(?!\s*+:))*+"{_FIELD_NAME_PREFIX}){_VALID_STRING_SUFFIX}'

# Matches input that the typed parser would silently alter: some number formats and lone surrogates.
_NEEDS_TAGS = r"""(?:"\s*+:|[,\[])\s*+(?:-?\d++[.eE]|-0)|\\u[dD]"""

# Regex fragments for a flat object without escapes, which covers nearly all messages.
_WHITESPACE = r"[ \t\n\r]*+"
_PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_VALUE = rf"{_PLAIN_STRING}|{_NUMBER}|true|false|null"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"
_PLAIN_MEMBER = f"{_PLAIN_STRING}{_COLON}(?:{_PLAIN_VALUE})"

# Maps the first character of a tagged value to its JSON type. Any other prefix is a number.
_JSON_TYPE_BY_PREFIX = {
    "{": "object",
    "[": "array",
    " ": "string",
    "t": "boolean",
    "f": "boolean",
}


def cast_to_string(value: Column | str) -> Column:
    """Cast to string: bytes as UTF-8, numbers as decimals, whole-second timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(value).cast("string")


def collection_literal(value: Any, data_type: str) -> Column:
    """Embed a list or dict of any size in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def parse_numeric_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long, for producers that quote their ids. Return null otherwise."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def encode_json(*fields: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize the fields as a compact JSON object, preserving their order."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()}
    )


def decode_json(
    df: DataFrame, text: Column | str, schema: StructType, name: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``name``, which is null unless ``text`` is a single JSON object.

    Missing and mistyped fields are null, unknown fields are ignored, and duplicate keys use the last value.
    A string field accepts any JSON value as its JSON text, preserving number formatting. Lone surrogates
    become U+FFFD. Supported field types are strings, booleans, numbers and structs of these types.

    Well-typed messages are parsed once. Only the rest are tagged and parsed a second time.
    """
    return with_column_once(
        df,
        name,
        (
            _decode_column(text, schema)
            if isinstance(text, str)
            else _decode_struct(text, schema)
        ),
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def extract_integer_field(column: str, name: str) -> Column:
    """Extract an integer field as :func:`decode_json` would. Flat messages without escapes skip the parser."""
    return _extract_field(
        column,
        name,
        lambda raw_value: raw_value.try_cast("long"),
        _decode_field(column, name, LongType()),
    )


def extract_string_field(column: str, name: str) -> Column:
    """Like :func:`extract_integer_field`, but for a string field."""

    def unquote(raw_value: Column) -> Column:
        return F.when(raw_value != "null", F.btrim(raw_value, F.lit('"')))

    return _extract_field(
        column, name, unquote, _decode_field(column, name, StringType())
    )


def peek_id(column: str, name: str) -> Column:
    """Extract an id field as :func:`decode_id` would. Flat messages without escapes skip the parser."""

    def parse_id(raw_value: Column) -> Column:
        return F.when(
            raw_value.startswith('"'), parse_numeric_id(F.btrim(raw_value, F.lit('"')))
        ).otherwise(F.when(raw_value != "null", raw_value.try_cast("long")))

    return _extract_field(column, name, parse_id, decode_id(column, name))


def decode_id(column: str, name: str, inside: str | None = None) -> Column:
    """Decode an id field: an integer, or a string accepted by :func:`parse_numeric_id`. Return null otherwise.

    A valid id in the same field of the nested object ``inside`` takes precedence. Fields are read as
    strings, and reparsed as integers only if they are not 1 to 18 digits, since quoting matters only then.
    """

    def decode_as(data_type: DataType) -> Column:
        id_schema = StructType().add(name, data_type)
        return _decode_column(
            column,
            StructType([*id_schema]).add(inside, id_schema) if inside else id_schema,
        )

    def extract_id(string_fields: Column, integer_fields: Column) -> Column:
        return F.when(
            string_fields[name].isNotNull(),
            F.coalesce(parse_numeric_id(string_fields[name]), integer_fields[name]),
        )

    def resolve_id(string_fields: Column) -> Column:
        integer_fields = decode_as(LongType())
        top_level_id = extract_id(string_fields, integer_fields)
        return (
            F.coalesce(
                extract_id(string_fields[inside], integer_fields[inside]), top_level_id
            )
            if inside
            else top_level_id
        )

    return _let(decode_as(StringType()), resolve_id)


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is a single JSON value. Never null. Flat objects without escapes skip the parser."""
    text = as_column(text)
    is_parsable = _parse_single_value(
        _tag_scalars(text), StringType(), lambda _: F.lit(True)
    )
    return F.coalesce(
        F.when(text.rlike(_flat_object_pattern(_PLAIN_MEMBER)), True),
        is_parsable,
        F.lit(False),
    )


def parse_object(text: Column | str) -> Column:
    """Parse a single JSON object into a map of field names to tagged values. Return null for other input."""
    return _normalize_map_keys(
        _parse_single_value(_tag_scalars(as_column(text)), _STRING_MAP_TYPE)
    )


def json_to_fields(text: Column | str) -> Column:
    """Parse a JSON object's top-level fields into a string map, preserving number formatting. Null if invalid."""
    return F.transform_values(parse_object(text), lambda _, value: json_text(value))


def json_type(value: Column) -> Column:
    """Return the type of a tagged value: object, array, string, boolean, null, integer (64-bit) or number."""
    type_by_prefix = F.create_map(
        *[F.lit(part) for pair in _JSON_TYPE_BY_PREFIX.items() for part in pair]
    )
    fallback_type = (
        F.when(value.isNull(), "null")
        .when(json_integer(value).isNull(), "number")
        .otherwise("integer")
    )
    return F.coalesce(
        F.try_element_at(type_by_prefix, F.left(value, F.lit(1))), fallback_type
    )


def json_text(value: Column) -> Column:
    """Return a tagged string unquoted, or any other tagged value as compact JSON."""
    return (
        F.when(value.startswith(" "), F.substr(value, F.lit(2)))
        .when(value.endswith(" "), F.rtrim(value))
        .otherwise(F.regexp_replace(value, _TAGGED_SCALAR, "$1$2$3"))
    )


def json_integer(value: Column) -> Column:
    """Cast a tagged value to long. Return null if it is not a 64-bit integer."""
    return _cast_tagged_number(value, "long")


def json_fields(value: Column) -> Column:
    """Parse a tagged object into a map, like :func:`parse_object`. Return null for other types."""
    return _normalize_map_keys(_parse_nested(value, "{", _STRING_MAP_TYPE))


def json_items(value: Column) -> Column:
    """Parse a tagged array into its tagged elements. Return null for other types."""
    return _parse_nested(value, "[", ArrayType(StringType()))


def _decode_struct(text: Column, schema: StructType) -> Column:
    typed_result = F.when(~text.rlike(_NEEDS_TAGS), _parse_single_value(text, schema))
    tagged_fallback = _let(
        _parse_single_value(_tag_scalars(text), _build_tagged_schema(schema)),
        lambda fields: _cast_tagged_fields(fields, schema),
    )
    return F.coalesce(typed_result, tagged_fallback)


@lru_cache(maxsize=64)
def _decode_column(column: str, schema: StructType) -> Column:
    """Build and cache the decode expression, so streams avoid hundreds of JVM calls in every micro-batch."""
    return _decode_struct(F.col(column), schema)


def _decode_field(column: str, name: str, data_type: DataType) -> Column:
    return _decode_column(column, StructType().add(name, data_type))[name]


def _extract_field(
    column: str, name: str, convert: Callable[[Column], Column], fallback: Column
) -> Column:
    """Extract a field by regex, or use ``fallback`` if there is no match.

    A repeated capture group keeps its last match, so duplicate keys use the last value, as in the parser.
    """
    pattern = _flat_object_pattern(
        rf'"\Q{name}\E"{_COLON}({_PLAIN_VALUE})|{_PLAIN_MEMBER}'
    )
    return _let(
        F.regexp_extract(column, pattern, 1),
        lambda raw_value: F.when(raw_value == "", fallback).otherwise(
            convert(raw_value)
        ),
    )


def _flat_object_pattern(member_pattern: str) -> str:
    return rf"\A{_WHITESPACE}\{{(?:{_WHITESPACE}(?:{member_pattern}){_WHITESPACE}(?:,(?!{_WHITESPACE}\}})|(?=\}})))++\}}{_WHITESPACE}\z"


def _tag_scalars(text: Column) -> Column:
    sanitized = F.regexp_replace(
        F.regexp_replace(text, _NEXT_LONE_SURROGATE, r"$1\\ufffd"),
        _NEXT_LONG_FIELD_NAME,
        "$1",
    )
    needs_sanitizing = text.contains("\\u") | (
        F.octet_length(text) > _MAX_FIELD_NAME_LENGTH
    )
    return F.regexp_replace(
        F.when(needs_sanitizing, sanitized).otherwise(text), _SCALAR, '"$2 $1"'
    )


def _build_tagged_schema(schema: StructType) -> StructType:
    return StructType([StructField(f" {name}", StringType()) for name in schema.names])


def _cast_tagged_fields(fields: Column, schema: StructType) -> Column:
    typed_fields = [
        _cast_tagged_value(fields[f" {field.name}"], field.dataType).alias(field.name)
        for field in schema
    ]
    return F.when(fields.isNotNull(), F.struct(*typed_fields))


def _cast_tagged_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return json_text(value)
    if isinstance(data_type, BooleanType):
        return F.when(value == "true", True).when(value == "false", False)
    if isinstance(data_type, StructType):
        return _let(
            _parse_nested(value, "{", _build_tagged_schema(data_type)),
            lambda fields: _cast_tagged_fields(fields, data_type),
        )
    return _cast_tagged_number(value, data_type)


def _cast_tagged_number(value: Column, data_type: DataType | str) -> Column:
    return F.when(~value.startswith(" "), value.try_cast(data_type))


def _parse_nested(value: Column, opening_bracket: str, data_type: DataType) -> Column:
    return F.when(
        value.startswith(opening_bracket),
        F.from_json(value, data_type, _UNLIMITED_STRING_OPTIONS),
    )


def _parse_single_value(
    text: Column,
    data_type: DataType,
    func: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse ``text`` and apply ``func``. Return null unless it is exactly one JSON value of ``data_type``."""
    is_struct = isinstance(data_type, StructType)
    item_type = (
        StructType([*data_type, StructField(_SENTINEL, StringType())])
        if is_struct
        else data_type
    )
    text_hash = cast_to_string(F.xxhash64(text))
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL}":"'), text_hash, F.lit('"}'))

    def unwrap(wrapper: Column) -> Column:
        items = wrapper["items"]
        first, value, last = (F.get(items, index) for index in range(3))
        sentinel_checks = [
            (
                item == sentinel
                if isinstance(data_type, StringType)
                else item[_SENTINEL] == text_hash
            )
            for item in (first, last)
        ]
        is_valid = (
            wrapper["damage"].isNull()
            & (F.array_size(items) == 3)
            & sentinel_checks[0]
            & sentinel_checks[1]
        )
        return F.when(
            is_valid, func(value.dropFields(_SENTINEL) if is_struct else value)
        )

    wrapped_text = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = StructType().add("items", ArrayType(item_type)).add("damage", StringType())
    return _let(F.from_json(wrapped_text, schema, _STRICT_JSON_OPTIONS), unwrap)


def _normalize_map_keys(fields: Column) -> Column:
    """Untag and deduplicate the keys of a parsed map, keeping the last entry for each key."""

    def get_last_positions(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, index: ~item["key"].eqNullSafe(
                F.get(sorted_keys, index + 1)["key"]
            ),
        )["place"]

    def deduplicate_entries(entries: Column) -> Column:
        indexed_keys = F.transform(
            entries["key"],
            lambda key, index: F.struct(key.alias("key"), index.alias("place")),
        )
        positions = F.sort_array(_let(F.sort_array(indexed_keys), get_last_positions))
        last_entries = F.transform(positions, lambda position: entries[position])
        return F.when(
            F.size(F.array_distinct(entries["key"])) == F.size(entries), entries
        ).otherwise(last_entries)

    deduplicated = F.map_from_entries(_let(F.map_entries(fields), deduplicate_entries))
    return F.transform_keys(deduplicated, lambda name, _: F.substr(name, F.lit(2)))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
