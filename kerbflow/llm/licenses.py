"""License detection using ordered signature rules, keyword prefiltering and overlap resolution."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbflow.llm.license_rules import RULES, LicenseSignature
from kerbflow.llm.runtime import map_values
from kerbflow.llm.text import text_or_empty

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD_AND_PLUS = re.compile(rb"[0-9A-Za-z\x80-\xff]+(\+?)")

_DETECTION_SCHEMA = "struct<label string, first_word long, end_word long, confidence double, pinned boolean>"


class Detection(NamedTuple):
    """A license match spanning the zero-based, half-open word range ``[first_word, end_word)``."""

    label: str
    first_word: int
    end_word: int
    confidence: float
    pinned: bool


class LicenseScanner:
    """Matches rules against normalized, space-separated words, so patterns need not handle case or punctuation."""

    def __init__(self, rules: Sequence[LicenseSignature]):
        self.rules = list(rules)
        # Require a word boundary on both sides. The trailing one is a lookahead, so it is not consumed.
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self.gates: dict[bytes, list[int]] = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                self.gates[keyword.encode()].append(rule_idx)
        self.keywords = frozenset(self.gates)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_rules = sorted(
            {
                rule_idx
                for keyword in self.keywords.intersection(words)
                for rule_idx in self.gates[keyword]
            }
        )
        normalized = b" ".join([b"", *words, b""]) if candidate_rules else b""
        detections, plus_suffixes = [], None
        for rule_idx in candidate_rules:
            rule = self.rules[rule_idx]
            first_word = 0
            byte_offset = 0
            for match in self.patterns[rule_idx].finditer(normalized):
                first_word = first_word + normalized.count(
                    b" ", byte_offset, match.start()
                )
                byte_offset = match.start()
                label = rule.label
                end_word = first_word + match[0].count(b" ")
                if (
                    rule.with_plus
                    and (
                        plus_suffixes := plus_suffixes or _WORD_AND_PLUS.findall(text)
                    )[end_word - 1]
                ):
                    label = rule.with_plus
                detections.append(
                    Detection(label, first_word, end_word, rule.confidence, rule.pinned)
                )
        return len(words), resolve(detections)


def resolve(detections: Sequence[Detection]) -> list[Detection]:
    """Resolve overlapping detections. The input must be in rule order; the result is in text order.

    A detection nested in a longer one is dropped, such as "General Public License" inside "Lesser
    General Public License". Remaining overlaps are resolved by highest confidence, then by rule
    order. Pinned detections are always kept and only suppress detections nested in them.
    """
    outermost, max_end = [], -1
    for detection in sorted(
        detections,
        key=lambda d: (d.first_word, -d.end_word, not d.pinned, -d.confidence),
    ):
        if detection.end_word > max_end and not detection.pinned:
            outermost.append(detection)
        max_end = max(max_end, detection.end_word)

    input_order = {d: i for i, d in reversed(list(enumerate(detections)))}
    starts = [d.first_word for d in outermost]
    selected = [False] * len(outermost)
    suppressed = [False] * len(outermost)
    for i in sorted(
        range(len(outermost)),
        key=lambda i: (-outermost[i].confidence, input_order[outermost[i]]),
    ):
        # No span contains another, so starts and ends are both sorted and overlapping spans have contiguous indices.
        overlapping = range(i + 1, bisect_right(starts, outermost[i].end_word - 1))
        if not suppressed[i] and not any(selected[j] for j in overlapping):
            selected[i] = True
            for j in overlapping:
                suppressed[j] = True
    return sorted(
        [d for d, is_selected in zip(outermost, selected) if is_selected]
        + [d for d in detections if d.pinned],
        key=lambda d: (d.first_word, d.end_word, d.label),
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseSignature] = RULES
) -> DataFrame:
    """Detect licenses and return ``doc_id, n_words, detections`` for every row, including duplicates.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A null
    text has no words. The full text is scanned regardless of length, but only by rules whose keywords
    it contains. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    texts_df = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return map_values(
        texts_df,
        "text",
        LicenseScanner(rules).scan,
        f"n_words long, detections array<{_DETECTION_SCHEMA}>",
    )
