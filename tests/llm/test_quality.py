from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kerbflow.llm import quality, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_native_plan,
    sort_rows,
    frame,
    edge_case_rows,
    prose,
    make_document_rows,
    write_corpus,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    non_blank_lines = [
        line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(non_blank_lines) - len(set(non_blank_lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_brute_force(session, tmp_path):
    rng = random.Random(6)
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "é", "<#", " ", " ", "\n", "\r", "\x0b"],
                k=rng.randrange(400),
            )
        )
        for _ in range(150)
    ]
    half_repeated_words = [f"w{i}" for i in range(15)] * 2 + [
        f"x{i}" for i in range(30)
    ]
    texts += [
        " ".join(half_repeated_words),
        " ".join(half_repeated_words[:-1]),
        prose(1, 49),
        prose(1, 50),
        "a b " * 100_000,
    ]
    rows = make_document_rows(texts) + edge_case_rows()
    result_df = queries.quality_verdicts(session, write_corpus(session, tmp_path, rows))
    assert_native_plan(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    actual = result_df.collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_flags_only_its_own_violation(session):
    """Each low-quality text is built to violate exactly one rule."""
    clean_text = prose(7, 200)
    clean_lines = [prose(seed, 20) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": prose(7, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": " ".join(
            word if len(word) < 4 else word * 3 for word in clean_text.split()
        ),
        "symbols": clean_text.replace("the", "the ###"),
        "words_without_letters": " ".join(
            f"{word} {number}" for number, word in enumerate(clean_text.split(), 1000)
        ),
        "shouting": " ".join(
            word if len(word) < 4 else word.upper() for word in clean_text.split()
        ),
        "no_stop_words": " ".join(word for word in clean_text.split() if len(word) > 3),
        "repeated_lines": clean_text + f"\n{'x' * 40}" * 40,
        "bullet_lines": "\n".join(f"  - {line}" for line in clean_lines),
        "cut_off_lines": "\n".join(f"{line}.. " for line in clean_lines),
    }
    actual = (
        quality.apply_rules(
            frame(
                session,
                make_document_rows([*failing_text_by_rule.values(), clean_text]),
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed for row in actual] == [[rule.name] for rule in quality.RULES] + [
        []
    ]


def test_pass_rates_agree_with_quality_labels(session, sample_dir):
    labels_df = session.read.parquet(str(sample_dir / "labels.parquet"))
    evaluated_df = (
        queries.quality_verdicts(session, str(sample_dir))
        .join(labels_df, "doc_id")
        .where(F.col("n_words") >= 50)
    )
    pass_rate_by_label = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05


def test_filter_preserves_all_columns_and_accepts_custom_rules(session):
    filtered_df = quality.filter_by_quality(
        frame(session, edge_case_rows()),
        [quality.QualityRule("empty", "n_words", at_least=1)],
    )
    assert filtered_df.columns[5:] == CONFLICTING_COLUMN_NAMES
    assert sort_rows(row[:5] for row in filtered_df.collect()) == sort_rows(
        row for row in edge_case_rows() if (row[1] or "").strip()
    )
    assert quality.filter_by_quality(frame(session, [])).collect() == []
