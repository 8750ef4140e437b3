from __future__ import annotations

import random
import re

import pytest
import xxhash

from kerbflow.llm import queries, simhash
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


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hashed >> bit & 1 for hashed in hashes) > len(hashes)
    )


def near_duplicate_texts() -> list[str]:
    texts = []
    for seed in range(4):
        words = prose(seed, 300).split()
        for edit in range(12):
            words[edit * 23] = f"edit{edit}"
            texts.append(" ".join(words))
    return [*texts, *[texts[0].upper()] * 30, "one", "one two three", "a b c d e"]


def test_components_match_brute_force(session, tmp_path):
    rows = make_document_rows(near_duplicate_texts()) + edge_case_rows()
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = components(
        {fp for _, fp in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert any(len(group) > 3 for group in groups.values())
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in groups[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    assert sort_rows(
        queries.simhash_components(
            session, write_corpus(session, tmp_path, rows)
        ).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "block"), [(4, 1024), (4, 8), (3, 8), (0, 8), (7, 16)]
)
def test_edges_match_brute_force_components_including_split_buckets(
    session, distance, block
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
            for _ in range(120)
        }
    for _ in range(100):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            ),
        }
    signed_df = session.createDataFrame(
        [(fp - (fp >> 63 << 64),) for fp in fingerprints], "item long"
    )
    edges = {
        frozenset(node % 2**64 for node in row)
        for row in simhash.find_near_duplicate_edges(
            signed_df, distance, block
        ).collect()
    }
    expected = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= distance)
    assert components(fingerprints, lambda a, b: frozenset((a, b)) in edges) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(session):
    deduped_df = simhash.drop_near_duplicates(
        frame(session, edge_case_rows() + [(1, prose(903).upper(), "en", "a", 1)])
    )
    assert deduped_df.columns[5:] == CONFLICTING_COLUMN_NAMES
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -906,
        1,
        900,
        904,
        904,
        907,
    ]


def test_drop_near_duplicates_handles_empty_input(session):
    assert simhash.drop_near_duplicates(frame(session, [])).collect() == []


def test_tie_break_on_equal_id_and_text_is_order_independent(session):
    rows = [(1, prose(1), "en", source, 1) for source in "cab"]
    for ordered_rows in (rows, rows[::-1]):
        assert [
            row.source
            for row in simhash.drop_near_duplicates(
                frame(session, ordered_rows)
            ).collect()
        ] == ["a"]


def test_trimmed_document_matches_via_its_original_but_not_via_id_collision(session):
    body = prose(1, 5000)
    originals_df = frame(
        session, make_document_rows([body, f"{body}\n{prose(2, 9)}", body])
    )
    trimmed_df = frame(session, make_document_rows([body, prose(2, 9), prose(3)]))
    assert sorted(
        row.doc_id
        for row in simhash.drop_near_duplicates(
            trimmed_df, originals=originals_df
        ).collect()
    ) == [0, 2]
