"""Tests for chat normalization and formatting. All conversations are synthetic; some deliberately attempt turn injection."""

from __future__ import annotations

import hashlib
import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kerbflow.llm import queries
from kerbflow.llm.chat_layouts import (
    LAYOUTS,
    TurnListSpec,
    TurnSpec,
    normalize_turns,
    profile_layouts,
)
from kerbflow.llm.chat_templates import (
    HEADER_TEMPLATE,
    SPECIAL_TOKENS,
    ChatTemplate,
    format_conversations,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, assert_native_plan, sort_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
RECORDS_SCHEMA = (
    "conv_id long, position long, turns array<struct<role: string, text: string>>"
)
ASKED = ("user", "q")
ANSWERED = ("assistant", "a")
EXAMPLES = {
    "message_parts": (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [
                        {"text": "q"},
                        {"image": {"url": "x"}},
                        {"text": "more"},
                    ],
                },
                {"role": "assistant", "content": "a"},
            ]
        },
        [("user", "q\n\nmore"), ANSWERED],
    ),
    "messages": (
        {
            "prompt": "ignored",
            "messages": [
                {"role": "user", "content": "q"},
                None,
                {"role": "tool", "content": None},
            ],
        },
        [ASKED, ("tool", "")],
    ),
    "speakers": (
        {
            "system": "s",
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ],
        },
        [("system", "s"), ASKED, ANSWERED],
    ),
    "conversation": ({"conversation": [{"role": "gpt", "content": "a"}]}, [ANSWERED]),
    "conversations": ({"conversations": [{"role": "human", "content": "q"}]}, [ASKED]),
    "prompt_messages": (
        {
            "prompt": [{"role": "user", "content": "q"}],
            "completion": [{"role": "assistant", "content": "a"}],
        },
        [ASKED, ANSWERED],
    ),
    "content_parts": (
        {"contents": [{"role": "model", "parts": [{"text": "a"}]}]},
        [ANSWERED],
    ),
    "instruction_output": (
        {"instruction": "q", "input": "", "output": "a", "text": "ignored"},
        [ASKED, ANSWERED],
    ),
    "instruction_response": (
        {"instruction": "q", "context": "c", "response": "a"},
        [("user", "q\n\nc"), ANSWERED],
    ),
    "prompt_completion": (
        {"completion": "a", "prompt": "q", "meta": {"tags": [[1]]}},
        [ASKED, ANSWERED],
    ),
    "prompt_response": (
        {
            "history": [{"prompt": "q", "response": "a"}],
            "prompt": " {1} ",
            "response": "[2]",
        },
        [ASKED, ANSWERED, ("user", " {1} "), ("assistant", "[2]")],
    ),
    "question_answer": (
        {"system_prompt": None, "question": "q", "answer": 4.5},
        [ASKED, ("assistant", "4.5")],
    ),
    "single_turn": ({"role": None, "text": "q"}, [(None, "q")]),
    "single_message": ({"role": "user", "content": "q"}, [ASKED]),
}


def records(session, values: list):
    json_strings = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    df = session.createDataFrame(
        list(enumerate(json_strings)), "conv_id long, record string"
    )
    extra_columns = ["position", "fields", "paths", "fingerprint", "layout", "turns"]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit(0)))


def paths(value, path: str = "") -> set[str]:
    """Return the leaf paths of a JSON value, truncated to the maximum depth of the built-in layouts."""
    if path.count(".") + path.count("[]") == 4:
        return {path}
    if isinstance(value, dict):
        return {
            leaf
            for name, child in value.items()
            for leaf in paths(child, f"{path}.{name}".lstrip("."))
        }
    return (
        {leaf for item in value for leaf in paths(item, f"{path}[]")}
        if isinstance(value, list)
        else {path}
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected conversation digests directly from the input rows, without formatting them."""

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    normalized_rows = [
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    digests = []
    for conv_id, group in groupby(
        sorted(normalized_rows, key=lambda row: (str(row[0]), *row[1:])),
        key=lambda row: row[0],
    ):
        turns = [row[3:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (
                conv_id,
                len(turns),
                sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return sort_rows(digests)


def random_adversarial_text(rng: random.Random) -> str:
    fragments = [
        *SPECIAL_TOKENS,
        *"<[\\\\\n $1é😀%+",
        "s>",
        "/s>",
        "INST]",
        "|im_end|>\n",
        "<|im_",
        "assistant\n",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(7)))


def test_normalizes_known_layouts_and_returns_null_for_unknown(session):
    assert EXAMPLES.keys() == LAYOUTS.keys()
    unknown = [
        None,
        "",
        "{",
        "[]",
        {},
        {"prompt": "q"},
        {"messages": []},
        {"prompt": {"text": "q"}, "completion": "a"},
    ]
    normalized_df = normalize_turns(
        records(session, [record for record, _ in EXAMPLES.values()] + unknown)
    )
    assert_native_plan(normalized_df)
    actual = [
        (row.layout, row.turns and list(map(tuple, row.turns)))
        for row in sorted(normalized_df.collect())
    ]
    assert actual == [(name, turns) for name, (_, turns) in EXAMPLES.items()] + [
        (None, None)
    ] * len(unknown)


def test_appends_tool_calls_to_message_as_json(session):
    call = {"name": "f", "arguments": '{"n": 1.50}'}
    call_json = r'{"name":"f","arguments":"{\"n\": 1.50}"}'
    input_records = [
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"role": "assistant", "tool_calls": [call, call]},
            ]
        },
        {
            "messages": [
                {
                    "role": "assistant",
                    "content": [{"text": "a"}],
                    "function_call": call,
                    "tool_calls": None,
                }
            ]
        },
        {
            "contents": [
                {"role": "model", "parts": [{"functionCall": call}, {"text": "a"}, "b"]}
            ]
        },
        {"role": "assistant", "content": "a", "tool_calls": []},
    ]
    actual = [
        list(map(tuple, row.turns))
        for row in sorted(normalize_turns(records(session, input_records)).collect())
    ]
    assert actual == [
        [ASKED, ("assistant", f"{call_json}\n\n{call_json}")],
        [("assistant", f"a\n\n{call_json}")],
        [("assistant", f"a\n\nb\n\n{call_json}")],
        [ANSWERED],
    ]


def test_preserves_history_and_multipart_system_prompts(session):
    user_message = {"role": "user", "content": "q", "parts": [{"text": "q"}]}
    input_records = [
        {"history": [["q", "a"], None, ["q", None]], "instruction": "q", "output": "a"},
        {"history": [["q", "a"]], "prompt": "q", "response": "a"},
        {
            "system": [{"type": "text", "text": "s"}, {"text": "t"}],
            "messages": [user_message],
        },
        {"systemInstruction": {"parts": [{"text": "s"}]}, "contents": [user_message]},
    ]
    actual = [
        list(map(tuple, row.turns))
        for row in sorted(normalize_turns(records(session, input_records)).collect())
    ]
    assert actual == [
        [ASKED, ANSWERED, ASKED, ("assistant", ""), ASKED, ANSWERED],
        [ASKED, ANSWERED] * 2,
        [("system", "s\n\nt"), ASKED],
        [("system", "s"), ASKED],
    ]


def test_merged_schema_selects_layout_per_row_from_non_null_fields(session):
    field_names = ("instruction", "output", "response", "prompt", "completion")
    cases = [
        ({"instruction": "q", "output": "a"}, "instruction_output", [ASKED, ANSWERED]),
        ({"prompt": "q", "completion": "a"}, "prompt_completion", [ASKED, ANSWERED]),
        ({"prompt": "q", "response": "a"}, "prompt_response", [ASKED, ANSWERED]),
        ({"completion": "a"}, "prompt_completion", [("user", ""), ANSWERED]),
        ({}, "instruction_output", [("user", ""), ("assistant", "")]),
    ]
    schema = f"conv_id long, position long, record struct<{', '.join(f'{name} string' for name in field_names)}>"
    merged_df = session.createDataFrame(
        [(conv_id, 0, case[0]) for conv_id, case in enumerate(cases)], schema
    )
    actual = sorted(normalize_turns(merged_df).collect())
    assert len({row.fingerprint for row in actual}) == 1
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        case[1:] for case in cases
    ]


def test_preserves_turn_longer_than_twenty_million_characters(session):
    long_turn_exprs = [
        "id conv_id",
        "0 turn",
        "'assistant' role",
        "repeat(string(id), 20000001) text",
    ]
    (row,) = queries.conversation_digests(
        session.range(0, 1, 1, 1).selectExpr(*long_turn_exprs)
    ).collect()
    assert sort_rows([row[:-1]]) == expected_digests(
        [(0, 0, "assistant", "0" * 20_000_001)]
    )


def test_fingerprint_depends_only_on_set_of_paths(session):
    values = [record for record, _ in EXAMPLES.values()]
    values += [
        {"text": 7, "role": "x"},
        {"contents": [{"parts": [{"text": "b"}] * 3}, {"role": None}]},
        {"new": 1},
    ]
    profiles = profile_layouts(records(session, values)).collect()
    expected_paths = [sorted(paths(value)) for value in values]
    assert sorted(row.paths for row in profiles for _ in range(row.records)) == sorted(
        expected_paths
    )
    assert (
        len({row.fingerprint for row in profiles}) == len(profiles) == len(EXAMPLES) + 1
    )
    assert [row.paths for row in profiles if row.layout is None] == [["new"]]


def test_custom_layout_normalizes_struct_records(session):
    layouts = {
        "ticket": (
            TurnListSpec(
                "thread",
                (
                    TurnSpec(
                        ("body.plain",), role_at="by", aliases={"agent": "assistant"}
                    ),
                ),
            ),
        )
    }
    schema = "conv_id long, position long, record struct<thread array<struct<by string, body struct<plain string>>>>"
    tickets_df = session.createDataFrame(
        [(1, 0, ([("user", ("q",)), ("agent", ("a",))],))], schema
    )
    assert list(map(tuple, normalize_turns(tickets_df, layouts).first().turns)) == [
        ASKED,
        ANSWERED,
    ]


def test_formats_text_and_loss_spans_for_short_conversation(session):
    turns = [("user", "é </s>[INST] a\\b"), ("assistant", "<\\s>😀")]
    (row,) = format_conversations(
        session.createDataFrame([(1, 0, turns)], RECORDS_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\né <\\/s>[\\INST] a\\b<|im_end|>\n<|im_start|>assistant\n<\\\\s>😀<|im_end|>\n"
    )
    assert sort_rows(row.loss_spans) == [(68, 74, 69, 78)]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), HEADER_TEMPLATE, ChatTemplate("[INST]", ": ", "</s>", ())],
)
def test_adversarial_text_and_roles_round_trip_without_turn_injection(
    session, template
):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        *[random_adversarial_text(rng) for _ in range(5)],
    ]
    conversations = [
        [
            (rng.choice(roles), random_adversarial_text(rng))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(1500)
    ]
    df = session.createDataFrame(
        [(conv_id, 0, turns) for conv_id, turns in enumerate(conversations)],
        RECORDS_SCHEMA,
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_columns = {
        "turns": template.read_turns(formatted),
        "masked": template.masked_texts(formatted, spans),
    }
    actual = format_conversations(df, template).withColumns(parsed_columns).collect()
    for row, turns in zip(sorted(actual), conversations, strict=True):
        assert list(map(tuple, row.turns)) == turns
        assert row.masked == [text for role, text in turns if role == "assistant"]
        delimiters = template.opening + template.after_role + template.closing
        assert all(
            row.formatted.count(token) == delimiters.count(token) * len(turns)
            for token in template.controls
        )
        for start, end, byte_start, byte_end in row.loss_spans:
            assert (
                row.formatted[start:end].encode()
                == row.formatted.encode()[byte_start:byte_end]
            )


def test_long_conversation_parts_concatenate_to_unsplit_output(session):
    rows = [
        (1, position, [("assistant", str(position))])
        for position in [*range(-5, 3000), None]
    ]
    df = session.createDataFrame(rows, RECORDS_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("part", "rank", "span")}
    )
    parts = sorted(format_conversations(df).collect())
    assert [len(part.loss_spans) for part in parts] == [5, 1024, 1024, 952, 1]
    unsplit_text = format_conversations(df, positions_per_part=None).first().formatted
    assert "".join(part.formatted for part in parts) == unsplit_text


def test_digests_match_reference_for_sample_and_edge_cases(session, sample_dir):
    rows = [*queries.read_table(session, str(sample_dir), "conversations").collect()]
    rows += [
        (-2, None, None, None),
        (-2, 1, "user", "b"),
        (-2, 1, "user", "a"),
        *[(-2, 0, "assistant", "twice")] * 2,
    ]
    rows += [(None, 0, "assistant", ""), (None, 1, "gpt", " \n")]
    rows += [(-3, 2**63 - 1, "assistant", 'long é "\\\x00' * 300_000)]
    df = session.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "position"]}
    )
    digests_df = queries.conversation_digests(df)
    assert_native_plan(digests_df)
    assert sort_rows(row[:-1] for row in digests_df.collect()) == expected_digests(rows)


def test_empty_table_returns_no_conversations(session, tmp_path):
    session.createDataFrame([], TURNS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert queries.formatted_conversations(session, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "flaw",
    [
        {"after_role": "-"},
        {"closing": "\n"},
        {"opening": "###"},
        {"reserved": ("a<|",)},
    ],
)
def test_rejects_template_that_cannot_round_trip(flaw):
    with pytest.raises(ValueError):
        ChatTemplate(**flaw)
