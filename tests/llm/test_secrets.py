"""Tests for secret detection. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from kerbflow.llm import queries, secrets
from tests.llm.corpus import (
    assert_native_plan,
    sort_rows,
    frame,
    edge_case_rows,
    prose,
    make_document_rows,
    write_corpus,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]
HEX_TOKEN = "0123456789abcdef" * 2


def reference_secret_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [
        sum(rank == target_rank for _, rank, _ in spans) for target_rank in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def models(session) -> secrets.MarkovModels:
    return secrets.train_models(
        secrets.generate_training_samples(
            frame(session, make_document_rows(map(prose, range(200))))
        )
    )


def test_known_patterns_match_brute_force(session, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    fragments += ["AKIA", "ABCDEF012345", HEX_TOKEN, HEX_TOKEN[:31], "short"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    texts += [
        f'token = "{HEX_TOKEN}"',
        "token=token: abcdefgh1",
        f"{HEX_TOKEN} é " * 5000,
        "a" * 200_000,
    ]
    rows = make_document_rows(texts) + edge_case_rows()
    findings_df = queries.secret_findings(
        session, write_corpus(session, tmp_path, rows)
    )
    assert_native_plan(findings_df)
    findings = findings_df.collect()
    assert sort_rows(row[:5] for row in findings) == sort_rows(
        (row[0], *reference_secret_scan(row[1])) for row in rows
    )
    assert (
        next(row.spans for row in findings if row.doc_id == 150)
        == "assign:0:41,hex:9:41"
    )
    for row in findings:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256


def test_assignment_span_includes_keyword_and_min_length_applies_to_value(
    session, models
):
    key = "Zx9Qk2Lm8Vb4Tr7Yw1Pd"
    texts = [
        "😀 Password: 'abcdefgh'",
        "password = abcdefg",
        f"token={key} {key}",
        f"{HEX_TOKEN[:31]}apikey={HEX_TOKEN}",
    ]
    scanned_df = secrets.scan_secrets(
        frame(session, make_document_rows(texts)), models, min_score=-100
    )
    assert [
        [tuple(span) for span in row.spans] for row in sorted(scanned_df.collect())
    ] == [
        [("assign", 2, 21), ("random", 2, 10)],
        [("random", 0, 8)],
        [("assign", 0, 26), ("random", 27, 47)],
        [("hex", 0, 32), ("random", 0, 37), ("assign", 31, 70), ("hex", 38, 70)],
    ]


def test_models_distinguish_unseen_keys_from_identifiers(session, models):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 44))
        )
        for _ in range(200)
    ]
    identifiers = [
        "calculateMonthlyInterestRate",
        "number_of_parking_spaces",
        "src/main/resources/templates",
        "MAXIMUM_RETRY_ATTEMPTS_ALLOWED",
        "internationalisation-guidelines",
        "AbstractSingletonProxyFactoryBean",
        *("_".join(prose(5000 + seed, 6)[:-1].split()) for seed in range(100)),
    ]
    scanned_df = secrets.scan_secrets(
        frame(
            session, make_document_rows(f"é {word} x" for word in keys + identifiers)
        ),
        models,
    )
    spans = {row.doc_id: sort_rows(row.spans) for row in scanned_df.collect()}
    assert (
        sum(
            spans[doc_id] == [("random", 2, 2 + len(key))]
            for doc_id, key in enumerate(keys)
        )
        >= 190
    )
    assert [
        identifier
        for doc_id, identifier in enumerate(identifiers, len(keys))
        if spans[doc_id]
    ] == []


def test_empty_table_trains_and_returns_no_findings(session, tmp_path):
    assert (
        queries.secret_findings(session, write_corpus(session, tmp_path, [])).collect()
        == []
    )


def test_score_is_mean_log_likelihood_ratio_of_reference_markov_chains(session):
    samples = [
        ("abab", True),
        ("aQ9z", True),
        ("abba", False),
        ("aa", False),
        ("é", True),
        (None, True),
        ("zz", None),
    ]
    models = secrets.train_models(
        session.createDataFrame(samples, "sample string, is_random boolean")
    )

    def transition_probability(is_random: bool, bigram: tuple[str, str]) -> float:
        bigram_counts = Counter(
            pair
            for text, label in samples[:4]
            if label == is_random
            for pair in pairwise(text)
        )
        return (bigram_counts[bigram] + 0.5) / (
            sum(count for pair, count in bigram_counts.items() if pair[0] == bigram[0])
            + 64
        )

    texts = ["ababab", "abbaa", "Q9zz", "x"]
    scores_df = session.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(models.score(F.col("text")))
    log_ratios = [
        sum(
            math.log(
                transition_probability(True, bigram)
                / transition_probability(False, bigram)
            )
            for bigram in pairwise(text)
        )
        for text in texts
    ]
    expected = [
        log_ratio / max(1, len(text) - 1) for log_ratio, text in zip(log_ratios, texts)
    ]
    assert [score for (score,) in scores_df.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_recall_and_false_positive_rate_across_key_lengths(session, models):
    rng = random.Random(3)
    lengths = (8, 12, 16, 20, 32)
    samples_per_length = 500
    texts = []
    for length in lengths:
        keys = (
            "".join(rng.choices(string.ascii_letters + string.digits, k=length))
            for _ in range(samples_per_length)
        )
        texts.append(" ".join(keys))
        identifiers = (
            rng.choice(("", "_", "-")).join(prose(9000 + seed, 12).split())[:length]
            for seed in range(samples_per_length)
        )
        texts.append(
            " ".join(
                [*identifiers, "2024-03-17", "555-0142-3377", "12345678", "01/02/2020"]
            )
        )
    scanned_df = secrets.scan_secrets(frame(session, make_document_rows(texts)), models)
    detection_rates = [
        len(row.spans) / samples_per_length for row in sorted(scanned_df.collect())
    ]
    assert (
        min(detection_rates[::2]) >= 0.9 and max(detection_rates[1::2]) == 0
    ), detection_rates
