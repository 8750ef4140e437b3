"""Normalize chat records of different layouts to a common turn schema using schema fingerprints.

A path identifies a nested field, such as ``messages[].content``. A record's fingerprint is the hash of
its sorted paths. Each distinct fingerprint is matched against the known layouts once, and the result
is joined back to the records. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from kerbflow.functions.json import (
    with_column_once,
    collection_literal,
    json_fields,
    json_items,
    json_text,
    parse_object,
)
from kerbflow.llm.text import let
from kerbflow.session import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Maps dataset-specific speaker tags to the standard role names.
ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}


@dataclass(frozen=True)
class TurnSpec:
    """Spec for a single turn whose text is the non-empty values at the ``texts`` paths, joined by blank lines.

    The role is the constant ``role`` or the value at ``role_at``, mapped through ``aliases``. The first text
    path and the role path are required unless the turn is ``optional``. Empty optional turns are dropped.
    """

    texts: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    aliases: Mapping[str, str] | None = None
    optional: bool = False

    def needs(self) -> list[str]:
        return (
            []
            if self.optional
            else [path for path in (self.texts[0], self.role_at) if path]
        )

    def read(self, fields: Column) -> Column:
        texts = F.concat(
            *[
                _extract_texts(fields, path, takes_plain=i == 0)
                for i, path in enumerate(self.texts)
            ]
        )
        role = (
            F.lit(self.role)
            if self.role_at is None
            else F.get(_extract_texts(fields, self.role_at), 0)
        )
        if self.aliases:
            role = let(
                role,
                lambda name: F.coalesce(
                    collection_literal(self.aliases, "map<string,string>")[name], name
                ),
            )
        turns = F.array(
            F.struct(
                role.alias("role"),
                F.array_join(F.array_remove(texts, ""), "\n\n").alias("text"),
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnListSpec:
    """Spec that extracts ``turns`` from each object in the array ``field``, preserving order."""

    field: str
    turns: tuple[TurnSpec, ...]
    optional: bool = False

    def needs(self) -> list[str]:
        return (
            []
            if self.optional
            else [
                f"{self.field}[].{path}" for turn in self.turns for path in turn.needs()
            ]
        )

    def read(self, fields: Column) -> Column:
        objects = F.array_compact(
            F.transform(_as_array(fields[self.field]), json_fields)
        )
        return F.flatten(
            F.transform(
                objects, lambda obj: F.concat(*[turn.read(obj) for turn in self.turns])
            )
        )


@dataclass(frozen=True)
class ExchangeListSpec:
    """Spec that extracts turns from each nested array in the optional array ``field``, cycling through ``roles``."""

    field: str
    roles: tuple[str, ...] = (USER, ASSISTANT)

    def needs(self) -> list[str]:
        return []

    def read(self, fields: Column) -> Column:
        def build_turn(value: Column, index: Column) -> Column:
            role = F.get(F.lit(list(self.roles)), index % len(self.roles))
            return F.struct(
                role.alias("role"),
                F.coalesce(json_text(value), F.lit("")).alias("text"),
            )

        exchanges = F.array_compact(
            F.transform(_as_array(fields[self.field]), json_items)
        )
        return F.flatten(
            F.transform(exchanges, lambda texts: F.transform(texts, build_turn))
        )


Layout = Sequence[TurnSpec | TurnListSpec | ExchangeListSpec]
Layouts = Mapping[str, Layout]

_SYSTEM_PROMPT = TurnSpec(("system[].text", "system_prompt"), SYSTEM, optional=True)
_SYSTEM_PROMPT_PARTS = TurnSpec(
    ("systemInstruction.parts[].text", "system_instruction.parts[].text"),
    SYSTEM,
    optional=True,
)
# Tool calls are appended to the message text as JSON. Many tool call messages have no text of their own.
_TOOL_CALL_PATHS = ("tool_calls[]", "function_call")
_MESSAGE = TurnSpec(
    ("content", *_TOOL_CALL_PATHS), role_at="role", aliases=ROLE_ALIASES
)
_MESSAGE_PARTS = TurnSpec(
    ("content[].text", *_TOOL_CALL_PATHS), role_at="role", aliases=ROLE_ALIASES
)
_PARTS = TurnSpec(
    ("parts[].text", "parts[].functionCall", "parts[].functionResponse"),
    role_at="role",
    aliases=ROLE_ALIASES,
)

# Layouts of common instruction and chat datasets, in priority order. The first layout matching a record's
# paths is used, unless its fields are null in that record and those of a later match are populated.
LAYOUTS: Layouts = {
    "message_parts": (_SYSTEM_PROMPT, TurnListSpec("messages", (_MESSAGE_PARTS,))),
    "messages": (_SYSTEM_PROMPT, TurnListSpec("messages", (_MESSAGE,))),
    "conversation": (_SYSTEM_PROMPT, TurnListSpec("conversation", (_MESSAGE,))),
    "prompt_messages": (
        _SYSTEM_PROMPT,
        TurnListSpec("prompt", (_MESSAGE,)),
        TurnListSpec("completion", (_MESSAGE,)),
    ),
    "speakers": (
        _SYSTEM_PROMPT,
        TurnListSpec(
            "conversations",
            (TurnSpec(("value",), role_at="from", aliases=ROLE_ALIASES),),
        ),
    ),
    "conversations": (_SYSTEM_PROMPT, TurnListSpec("conversations", (_MESSAGE,))),
    "content_parts": (
        _SYSTEM_PROMPT,
        _SYSTEM_PROMPT_PARTS,
        TurnListSpec("contents", (_PARTS,)),
    ),
    "instruction_output": (
        _SYSTEM_PROMPT,
        ExchangeListSpec("history"),
        TurnSpec(("instruction", "input"), USER),
        TurnSpec(("output",), ASSISTANT),
    ),
    "instruction_response": (
        _SYSTEM_PROMPT,
        TurnSpec(("instruction", "context"), USER),
        TurnSpec(("response",), ASSISTANT),
    ),
    "prompt_completion": (
        _SYSTEM_PROMPT,
        TurnSpec(("prompt",), USER),
        TurnSpec(("completion",), ASSISTANT),
    ),
    "prompt_response": (
        _SYSTEM_PROMPT,
        TurnListSpec(
            "history",
            (TurnSpec(("prompt",), USER), TurnSpec(("response",), ASSISTANT)),
            optional=True,
        ),
        ExchangeListSpec("history"),
        TurnSpec(("prompt",), USER),
        TurnSpec(("response",), ASSISTANT),
    ),
    "question_answer": (
        _SYSTEM_PROMPT,
        TurnSpec(("question",), USER),
        TurnSpec(("answer",), ASSISTANT),
    ),
    "single_turn": (TurnSpec(("text",), role_at="role"),),
    "single_message": (_MESSAGE,),
}


def profile_layouts(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``fingerprint, paths, records, fitting, layout`` for each distinct schema of ``record``.

    ``fitting`` lists the layouts whose required paths are all present. ``layout`` is the first of them, or null.
    """
    data_type = records.schema["record"].dataType
    stripped = (
        F.col("record")
        if isinstance(data_type, StringType)
        else _strip_values(F.col("record"), data_type)
    )
    # Struct-typed records have few distinct shapes, so aggregate them before parsing any JSON.
    counts_df = records.select(
        _as_json(stripped, data_type).alias("record"), F.lit(1).alias("count")
    )
    counts_df = (
        counts_df
        if isinstance(data_type, StringType)
        else counts_df.groupBy("record").count()
    )
    by_schema = _with_schema_fingerprint(counts_df, layouts).groupBy(
        "fingerprint", "paths"
    )
    matches = [
        F.when(
            F.size(F.array_except(F.lit(_get_required_paths(specs)), "paths")) == 0,
            name,
        )
        for name, specs in layouts.items()
    ]
    profile_df = by_schema.agg(F.sum("count").alias("records")).withColumn(
        "fitting", F.array_compact(F.array(*matches))
    )
    return profile_df.withColumn("layout", F.get("fitting", 0))


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``conv_id, position, fingerprint, layout, turns`` for each row of ``records (conv_id, position, record)``.

    A record is a struct or a JSON object string holding either a whole conversation or the fragment at
    ``position``. ``turns`` is an array of ``role, text``; null texts become empty and null roles stay null.
    Null fields still contribute their paths, and unknown fields affect only the fingerprint. Rows from
    datasets merged into one table therefore share a fingerprint that matches several layouts. Each row uses
    the first match with all required top-level fields populated, falling back to the first with any
    populated, and then to the first match.

    Null, malformed and unrecognized records get a null layout and null turns. Texts are never truncated,
    duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    # Materialize the profile so Spark knows its size and can broadcast it if small, or split skewed partitions if not.
    lookup_df = materialize(
        profile_layouts(records, layouts)
        .dropna(subset=["layout"])
        .select("fingerprint", "fitting")
    )
    fields, layout = F.col("fields"), F.col("layout")
    matched_names = {
        name for (name,) in lookup_df.select(F.explode("fitting")).distinct().collect()
    }
    matched_layouts = {
        name: specs for name, specs in layouts.items() if name in matched_names
    }
    branches = [
        F.when(layout == name, F.concat(*[spec.read(fields) for spec in layouts[name]]))
        for name in matched_layouts
    ]
    turns = F.coalesce(
        *branches, F.lit(None).cast("array<struct<role string, text string>>")
    )
    parsed_df = _with_schema_fingerprint(
        records.select("conv_id", "position", "record"), layouts
    )
    joined_df = parsed_df.join(lookup_df, "fingerprint", "left").withColumn(
        "layout", _select_best_layout(fields, matched_layouts)
    )
    return joined_df.select(
        "conv_id", "position", "fingerprint", layout, turns.alias("turns")
    )


def _select_best_layout(fields: Column, layouts: Layouts) -> Column:
    """Select one of the record's ``fitting`` layouts, inspecting field values only if several match."""
    candidates = F.col("fitting")
    full_matches = []
    partial_matches = []
    for name, specs in layouts.items():
        root_fields = sorted(
            {
                path.partition(".")[0].removesuffix("[]")
                for path in _get_required_paths(specs)
            }
        )
        non_null_count = sum(
            (fields[field_name].isNotNull().cast("int") for field_name in root_fields),
            F.lit(0),
        )
        full_matches.append(
            F.when(
                F.array_contains(candidates, name)
                & (non_null_count == len(root_fields)),
                name,
            )
        )
        partial_matches.append(
            F.when(F.array_contains(candidates, name) & (non_null_count > 0), name)
        )
    first_match = F.get(candidates, 0)
    return F.when(
        F.size(candidates) > 1, F.coalesce(*full_matches, *partial_matches, first_match)
    ).otherwise(first_match)


def _with_schema_fingerprint(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Replace ``record`` with ``fields, paths, fingerprint``, truncating paths at the deepest level any layout requires."""
    max_depth = max(
        path.count(".") + path.count("[]")
        for specs in layouts.values()
        for path in _get_required_paths(specs)
    )
    record_json = _as_json(F.col("record"), records.schema["record"].dataType)
    parsed_df = with_column_once(
        records, "fields", let(record_json, parse_object)
    ).drop("record")
    paths_df = with_column_once(
        parsed_df,
        "paths",
        F.sort_array(_collect_object_paths(F.col("fields"), F.lit(""), max_depth)),
    )
    return paths_df.withColumn("fingerprint", F.xxhash64("paths"))


def _as_json(record: Column, data_type: DataType) -> Column:
    return (
        record
        if isinstance(data_type, StringType)
        else F.to_json(record, {"ignoreNullFields": "false"})
    )


def _strip_values(value: Column, data_type: DataType) -> Column:
    """Replace leaf values with a constant while preserving paths, so the scan can skip the text columns."""
    if isinstance(data_type, StructType):
        fields = [
            _strip_values(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _strip_values(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _strip_values(item, data_type.valueType)
        )
    return value if isinstance(data_type, VariantType) else F.lit(0)


def _collect_object_paths(fields: Column, prefix: Column, depth: int) -> Column:
    def collect_field_paths(entry: Column) -> Column:
        return _collect_value_paths(
            entry["value"], F.concat(prefix, entry["key"]), depth
        )

    return F.flatten(F.transform(F.map_entries(fields), collect_field_paths))


def _collect_value_paths(value: Column, path: Column, depth: int) -> Column:
    if depth == 0:
        return F.array(path)
    item_paths = F.transform(
        json_items(value),
        lambda item: _collect_value_paths(item, F.concat(path, F.lit("[]")), depth - 1),
    )
    return (
        F.when(
            value.startswith("{"),
            _collect_object_paths(
                json_fields(value), F.concat(path, F.lit(".")), depth - 1
            ),
        )
        .when(value.startswith("["), F.array_distinct(F.flatten(item_paths)))
        .otherwise(F.array(path))
    )


def _get_required_paths(specs: Layout) -> list[str]:
    return [path for spec in specs for path in spec.needs()]


def _as_array(value: Column) -> Column:
    """Return the items of a JSON array, or wrap any other value (e.g. a string in place of content parts) in an array."""
    return F.coalesce(json_items(value), F.array(value))


def _extract_texts(fields: Column, path: str, takes_plain: bool = True) -> Column:
    """Extract the values at ``path`` as strings. With ``takes_plain``, also accept a plain value in place of an object."""
    segment, _, subpath = path.partition(".")
    value = fields[segment.removesuffix("[]")]
    values = _as_array(value) if segment.endswith("[]") else F.array(value)
    if not subpath:
        return F.transform(values, json_text)

    def extract_nested(item: Column) -> Column:
        nested_texts = let(
            json_fields(item),
            lambda nested_fields: _extract_texts(nested_fields, subpath, takes_plain),
        )
        return F.when(item.startswith("{"), nested_texts).otherwise(
            F.array(json_text(item)) if takes_plain else F.array()
        )

    return F.flatten(F.transform(values, extract_nested))
