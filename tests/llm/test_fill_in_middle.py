from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.llm import queries
from kerbflow.llm.fill_in_middle import MultibyteIndex, FimConfig, apply_fim, invert_fim
from tests.llm.corpus import (
    sort_rows,
    frame,
    edge_case_rows,
    make_document_rows,
    write_corpus,
)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, config: FimConfig = FimConfig()
) -> tuple:
    text, (prefix_marker, middle_marker, suffix_marker) = text or "", config.markers
    units = {
        "token": re.findall("[A-Za-z]+|[^A-Za-z]", text),
        "character": text,
        "byte": text.encode(),
    }[config.unit]
    seeded_hash = digest(f"{config.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(seeded_hash[i : i + 8], 16) for i in range(0, 32, 8))
    if (
        not text
        or any(marker in text for marker in config.markers)
        or h3 % 100 >= config.rate
    ):
        return doc_id, len(units), "plain", None, None, text
    heads = [
        units[:offset] for offset in sorted(h % (len(units) + 1) for h in (h1, h2))
    ]
    start, end = (
        len(head.decode(errors="ignore") if config.unit == "byte" else "".join(head))
        for head in heads
    )
    prefix = prefix_marker + text[:start]
    middle = middle_marker + text[start:end]
    suffix = suffix_marker + text[end:]
    form, context = (
        ("spm", suffix + prefix)
        if h4 % 100 < config.spm_rate
        else ("psm", prefix + suffix)
    )
    return doc_id, len(units), form, start, end - start, context + middle


def mixed_rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [*"aZ@[`{ \n<>PSMé日😀\x00́", "word", "<P", "S>", "<M>"]
    return (
        make_document_rows(
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(800)
        )
        + edge_case_rows()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text(max_size=30))
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    utf8 = text.encode()
    index = MultibyteIndex(np.frombuffer(utf8, np.uint8))
    assert len(index.byte_starts) == sum(not character.isascii() for character in text)
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.arange(len(utf8) + 1)
    assert index.to_bytes(char_offsets).tolist() == [
        len(text[:offset].encode()) for offset in char_offsets
    ]
    assert index.to_chars(byte_offsets).tolist() == [
        len(utf8[:offset].decode(errors="ignore")) for offset in byte_offsets
    ]


@pytest.mark.parametrize(
    "recipe",
    [
        FimConfig(),
        FimConfig("x", 100, 50, "character", ("<|pre|>", "<|mid|>", "«suf»")),
        FimConfig(unit="byte"),
    ],
)
def test_fim_matches_reference_and_round_trips(session, recipe):
    rows = mixed_rows()
    result_df = apply_fim(frame(session, rows), recipe).withColumn(
        "text", invert_fim(F.col("output"), F.col("form"), recipe)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (*reference_fill_in_middle(doc_id, text, recipe), text or "")
        for doc_id, text, *_ in rows
    )


def test_digests_match_reference_across_batch_slices(session, sample_dir, tmp_path):
    rows = [
        *queries.read_table(session, str(sample_dir)).collect(),
        *make_document_rows(["é word 😀" * 400_000] * 3),
    ]
    digests_df = queries.infilling_digests(
        session, write_corpus(session, tmp_path, rows)
    )
    assert digests_df.columns[-2:] == ["output_sha256", "restored_sha256"]
    expected = [
        (reference_fill_in_middle(doc_id, text), text or "")
        for doc_id, text, *_ in rows
    ]
    assert sort_rows(digests_df.collect()) == sort_rows(
        (*fim_row[:-1], digest(fim_row[-1]), digest(text)) for fim_row, text in expected
    )


def test_handles_empty_table_null_text_and_invalid_utf8(session):
    assert apply_fim(frame(session, [])).collect() == []
    assert sort_rows(
        apply_fim(frame(session, make_document_rows([None]))).collect()
    ) == [(0, 0, "plain", None, None, "")]
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = frame(session, make_document_rows([""])).withColumn(
        "text", F.lit(b"a\xf0 b\x80").cast("string")
    )
    assert sort_rows(apply_fim(invalid_utf8_df).collect()) == [
        reference_fill_in_middle(0, "a� b�")
    ]


@pytest.mark.parametrize(
    "markers",
    [("a", "a", "b"), ("<P>", "<P>x", "<S>"), ("ab", "bc", "d"), ("", "b", "c")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        FimConfig(markers=markers)
