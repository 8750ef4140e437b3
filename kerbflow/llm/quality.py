"""Document quality filtering with threshold rules that compile to a single projection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.text import (
    WHITESPACE_DELIMITED_WORD,
    let,
    extract_matches,
    index_range,
    text_or_empty,
)


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that fails a document when the ratio ``measure / per`` is out of bounds.

    If ``per`` is not set, the raw count is compared. A ratio of 0/0 always passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def fails(self, counts: Column) -> Column:
        value = counts[self.measure]
        denominator = counts[self.per] if self.per else F.lit(1)
        too_low = (
            F.lit(False)
            if self.at_least is None
            else value < denominator * self.at_least
        )
        too_high = (
            F.lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return too_low | too_high


# Language-independent rules that reject text too short or too repetitive to train on.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("words_without_letters", "n_letterless_words", "n_words", at_most=0.25),
    QualityRule("shouting", "n_capitals", "word_chars", at_most=0.3),
    QualityRule("no_stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "dup_line_chars", "line_chars", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)

# The most common function words in English, German, French and Spanish. For other languages,
# pass a custom list or omit the "no_stop_words" rule.
STOP_WORDS = """
the be to of and that have with a in is it for was on as
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
de la le et les des en un du une que est pour qui dans
el la de que y en los del se las por un para con no una
""".split()

_BULLETS = "-*•‣●"


def assess_quality(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of ``counts`` (text statistics) and ``failed`` (names of the failed rules)."""

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = F.array(
            *[F.when(rule.fails(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(failed_rules).alias("failed")
        )

    return let(_compute_text_stats(text, stop_words), evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, ``failed`` and ``kept`` for every input row, including duplicates.

    Null text is treated as empty: all counts are 0 and it fails ``too_short``. There is no maximum length.
    Extra columns are ignored regardless of their names, and empty input produces empty output.
    """
    assessed_df = docs.select(
        "doc_id", assess_quality(text_or_empty(), rules, stop_words).alias("result")
    )
    return assessed_df.select(
        "doc_id",
        "result.counts.*",
        "result.failed",
        (F.size("result.failed") == 0).alias("kept"),
    )


def is_good(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    return F.size(assess_quality(text, rules, stop_words)["failed"]) == 0


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.where(is_good(text_or_empty(), rules, stop_words))


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_matching_chars(pattern: str) -> Column:
        return _count_chars(extract_matches(text, pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _count_chars(words),
            "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_letterless_words": F.size(
                extract_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)")
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "line_chars": _count_chars(lines),
            "dup_line_chars": _count_chars(lines)
            - _count_chars(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*_BULLETS)
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z"))
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        extract_matches(text, WHITESPACE_DELIMITED_WORD),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_chars(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent, so the cost is O(n log n) in the text length. The
    sort is skipped when all trigrams are distinct.
    """

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            trigram = entry["window"]
            return (F.get(sorted_trigrams, index - 1)["window"] == trigram) | (
                F.get(sorted_trigrams, index + 1)["window"] == trigram
            )

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda entry: F.sequence(entry["at"], entry["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_repeated_words(trigrams: Column) -> Column:
        indexed_trigrams = F.transform(
            trigrams,
            lambda trigram, i: F.struct(trigram.alias("window"), i.alias("at")),
        )
        has_duplicates = F.size(F.array_distinct(trigrams)) < F.size(trigrams)
        return F.when(
            has_duplicates, let(F.sort_array(indexed_trigrams), count_covered_words)
        ).otherwise(0)

    starts = index_range(F.size(words) - 2)
    return let(
        F.transform(
            starts, lambda i: F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
        ),
        count_repeated_words,
    )
