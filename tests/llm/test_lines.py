from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import lines, queries, segments
from kerbflow.llm.edit_distance import levenshtein_distance, is_within_edit_distance
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    sort_rows,
    components,
    frame,
    edge_case_rows,
    prose,
    make_document_rows,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "😀", f"y{line[pos : pos + 1]}"])
            + line[pos + 1 :]
        )
    return line


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        edit_distance(first, second) <= max_edits
    )
    assert levenshtein_distance(first, second) == edit_distance(first, second)


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(st.integers(1, 60), st.integers(0, 5), st.randoms(use_true_random=True))
def test_near_duplicate_lines_of_any_length_share_an_indexed_bucket(
    length, max_edits, rng
):
    line = "".join(rng.choices("abcdefghijklmnopqrstuvw", k=length))
    original_buckets, edited_buckets = (
        segments.segment_buckets(text, max_edits)
        for text in (line, apply_random_edits(rng, line, max_edits))
    )
    assert set(original_buckets[: max_edits + 1]) & set(edited_buckets) or set(
        edited_buckets[: max_edits + 1]
    ) & set(original_buckets)


def test_counts_edits_at_both_ends_of_long_line():
    middle = prose(1, 20_000)
    assert is_within_edit_distance(f"x{middle}", f"{middle}y", 2)
    assert not is_within_edit_distance(f"x{middle}", f"{middle}yz", 2)


@pytest.mark.parametrize(("max_edits", "block"), [(2, 512), (2, 3), (3, 512), (1, 4)])
def test_duplicate_lines_match_brute_force(session, max_edits, block):
    rng = random.Random(max_edits)
    originals = [prose(seed)[: 1 + seed] for seed in range(48)]
    originals += [
        f"{rng.getrandbits(8)} stands between two numbers {rng.getrandbits(4)}"
        for _ in range(20)
    ]
    originals += [
        f"https://example.org/{rng.getrandbits(bits)}" for bits in (8, 50) * 10
    ]
    all_lines = originals + [
        apply_random_edits(rng, line, max_edits + rng.randrange(2))
        for line in originals
        for _ in range(2)
    ]
    all_lines += [
        apply_random_edits(rng, originals[20], rng.randint(1, max_edits + 1))
        for _ in range(25)
    ]
    all_lines += originals[:5] + ["", " ", "ab", "ab", "ac"] * 2
    rng.shuffle(all_lines)
    line_by_position = {
        (i // 6, i % 6): line for i, line in enumerate(all_lines) if line.strip()
    }

    def is_near_duplicate(first: str, second: str) -> bool:
        return (
            abs(len(first) - len(second)) <= max_edits
            and edit_distance(first, second) <= max_edits
        )

    clusters = components(set(line_by_position.values()), is_near_duplicate)
    first_occurrences = {
        position: min(
            other
            for other, other_line in line_by_position.items()
            if other_line in clusters[line]
        )
        for position, line in line_by_position.items()
    }
    docs_df = frame(
        session,
        make_document_rows(
            "\n".join(all_lines[i : i + 6]) for i in range(0, len(all_lines), 6)
        ),
    )
    duplicates_df = lines.repeated_lines(docs_df, max_edits, block).select(
        "key.doc_id", "line_no", "first.key.doc_id", "first.line_no", "edits"
    )
    expected_pairs = [
        (position, first)
        for position, first in first_occurrences.items()
        if position != first
    ]
    assert sort_rows(duplicates_df.collect()) == sort_rows(
        (*a, *b, edit_distance(line_by_position[a], line_by_position[b]))
        for a, b in expected_pairs
    )


@pytest.mark.parametrize(
    "shape",
    [
        "https://www.example.org/archive/articles/2020/{}",
        "{} was signed off by the night shift under {}",
    ],
)
def test_intermediate_rows_scale_near_linearly_for_templated_lines(
    session, monkeypatch, shape
):
    rng = random.Random(1)
    row_counts = []
    original_shared_buckets = segments.shared_buckets
    original_bucket_links = lines.bucket_links

    def spy_shared_buckets(entries):
        row_counts[-1] += entries.count()
        return original_shared_buckets(entries)

    def spy_bucket_links(members, verifier, block):
        row_counts[-1] += members.selectExpr(f"sum(ceil(size / {block}))").first()[0]
        return original_bucket_links(members, verifier, block)

    monkeypatch.setattr(segments, "shared_buckets", spy_shared_buckets)
    monkeypatch.setattr(lines, "bucket_links", spy_bucket_links)
    for num_lines in (2000, 8000):
        row_counts.append(0)
        texts = [
            shape.format(rng.randbytes(7).hex(), rng.randbytes(7).hex())
            for _ in range(num_lines)
        ]
        duplicates_df = lines.repeated_lines(
            frame(
                session,
                make_document_rows([*texts, f"{texts[5][:-9]}!{texts[5][-8:-1]}"]),
            )
        )
        assert sort_rows(
            duplicates_df.select("key.doc_id", "first.key.doc_id", "edits").collect()
        ) == [(num_lines, 5, 2)]
    assert row_counts[1] <= 5 * row_counts[0]


def test_removes_duplicate_lines_and_drops_emptied_documents(session):
    footer, body = prose(1, 12), prose(2)
    texts = [
        f"{body}\n\n{footer}",
        f"{footer}!!\n\nnew\nnew\n",
        f"{body}\n \n{footer}",
        f"{footer}???\nold",
    ]
    deduplicated_df = lines.drop_repeated_lines(
        frame(session, make_document_rows(texts) + edge_case_rows())
    )
    assert deduplicated_df.columns[5:] == CONFLICTING_COLUMN_NAMES
    assert sort_rows(row[:5] for row in deduplicated_df.collect()) == sort_rows(
        [
            *make_document_rows(texts)[::3],
            (1, "\nnew\n", "en", "a", 5),
            *edge_case_rows(),
        ]
    )


def test_reports_first_occurrence_of_each_removed_line(session, tmp_path):
    rows = [
        (None, "same\nmine", None, None, None),
        (5, "other\nsame\nsame", None, None, None),
        (6, None, None, None, None),
    ]
    actual = queries.deduplicated_lines(
        session, write_corpus(session, tmp_path, rows)
    ).collect()
    expected = [
        (None, "mine", 1, [(0, 5, 1, 0)]),
        (5, "other\nsame", 1, [(2, 5, 1, 0)]),
        (6, None, 0, []),
    ]
    assert sort_rows((*row[:3], sort_rows(row.removed)) for row in actual) == sort_rows(
        expected
    )


def test_empty_table_deduplicates_to_no_rows(session):
    assert lines.drop_repeated_lines(frame(session, [])).collect() == []


def test_preserves_row_alignment_across_batch_slices(session):
    texts = [f"{number} {'é' * 20_000}\nsame" for number in range(0, 10**8, 1_001_001)]
    duplicates_df = lines.repeated_lines(
        frame(session, make_document_rows(texts)), max_edits=0
    ).select("key.doc_id", "line_no")
    assert sorted(map(tuple, duplicates_df.collect())) == [
        (doc_id, 1) for doc_id in range(1, len(texts))
    ]
