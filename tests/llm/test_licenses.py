from __future__ import annotations

import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import queries
from kerbflow.llm.license_rules import RULES
from kerbflow.llm.licenses import Detection, LicenseScanner, resolve
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    prose,
    make_document_rows,
    write_corpus,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICE_LABELS = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc", "cc-by-nc-4"},
    "CC BY-NC-SA 3.0": {"cc-by-nc", "cc-by-nc-sa-3"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa-4"},
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": {"cc-by-nc-nd-4"},
    "under the GNU General Public License, version 3.": {"gpl-3"},
    "the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "GNU Affero General Public License": {"agpl"},
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version": {"gpl-2-or-later"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "SPDX-License-Identifier: MPL-2.0": {"mpl-2"},
    "GPLv2 or the Eclipse Public License - v 1.0": {"gpl-2", "epl-1"},
    "© 2020. Tous droits réservés. All Rights Reserved": {"all-rights-reserved"},
    "Er kam mit dem Apache 2 Stunden zu spät; a driving licence; thunder the mit licensed": {
        "mit"
    },
    "a summit license plate": set(),
    "Wir suchen einen Taxifahrer mit Lizenz; eine Software License mit 5 Nutzern": set(),
    "Veröffentlicht unter der MIT-Lizenz. License: MIT": {"mit"},
    "The director took some artistic license with an open software license dispute.": set(),
    "Une voiture au GPL; the new BSD kernel runs Apache 2.0; send me a cc by Friday": set(),
    "LGPLv2.1": {"lgpl-2.1"},
    "GPLv3 or later": {"gpl-3-or-later"},
    "SPDX-License-Identifier: GPL-2.0+": {"gpl-2-or-later"},
    "C++ é+ code under the GPL 2 + AGPLv3+": {"gpl-2", "agpl-3-or-later"},
    "shared under CC BY-NC": {"cc-by-nc"},
}

# Each line has the format "label: text". An unversioned label covers all versions of that license.
LICENSE_EXAMPLES = [
    line.split(": ", 1)
    for line in Path(__file__)
    .with_name("license_examples.txt")
    .read_text()
    .splitlines()
]


def get_examples(label: str) -> list[str]:
    examples = [
        text for example_label, text in LICENSE_EXAMPLES if example_label == label
    ]
    if version_match := re.fullmatch(r"(.+?)-([0-9.]+)(-or-later)?", label):
        name = version_match[1]
        version = version_match[2]
        suffix = " or later" if version_match[3] else ""
        examples += [
            f"{text}, version {version}{suffix}" for text in get_examples(name)
        ]
        examples += [
            f"{name.upper()}v{version}{suffix}",
            f"SPDX-License-Identifier: {name.upper()}-{version}",
        ]
    return examples


def labels(scanner: LicenseScanner, text: str) -> set[str]:
    return {detection.label for detection in scanner.scan(text.encode())[1]}


def reference_license_scan(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    joined_labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        joined_labels,
    )


@pytest.mark.parametrize(("notice", "expected"), NOTICE_LABELS.items())
def test_assigns_most_specific_label_to_notices(notice, expected):
    assert labels(LicenseScanner(RULES), f"{prose(1)} {notice} {prose(2)}") == expected


def test_every_rule_matches_an_example_alone_and_with_all_rules():
    def has_matching_example(rule) -> bool:
        single_rule_scanner = LicenseScanner([rule])
        return any(
            rule.label in labels(single_rule_scanner, text) & labels(full_scanner, text)
            for text in get_examples(rule.label)
        )

    full_scanner = LicenseScanner(RULES)
    assert [rule for rule in RULES if not has_matching_example(rule)] == []


def test_keyword_prefilter_does_not_drop_detections():
    prefiltered_scanner = LicenseScanner(RULES)
    unfiltered_scanner = LicenseScanner(
        [rule._replace(keywords="always") for rule in RULES]
    )
    for text in {
        *NOTICE_LABELS,
        *(text for rule in RULES for text in get_examples(rule.label)),
    }:
        assert prefiltered_scanner.scan(
            f"{text} always".encode()
        ) == unfiltered_scanner.scan(f"{text} always".encode())


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 12),
            st.integers(1, 5),
            st.sampled_from([0.5, 0.9]),
            st.integers(0, 5),
        )
    )
)
def test_resolve_matches_pairwise_brute_force(specs):
    detections = [
        Detection(str(n), start, start + length, confidence, not pin_draw)
        for n, (start, length, confidence, pin_draw) in enumerate(specs)
    ]
    spans = {
        detection: set(range(detection.first_word, detection.end_word))
        for detection in detections
    }
    ranked = sorted(
        detections, key=lambda detection: (not detection.pinned, -detection.confidence)
    )
    expected = []
    for rank, detection in enumerate(ranked):
        is_contained = any(
            spans[detection] < spans[other] for other in detections
        ) or spans[detection] in map(spans.get, ranked[:rank])
        if detection.pinned or not (
            is_contained
            or any(
                spans[detection] & spans[other]
                for other in expected
                if not other.pinned
            )
        ):
            expected.append(detection)
    assert sorted(resolve(detections)) == sorted(expected)


def test_resolve_applies_containment_before_confidence_and_keeps_pinned():
    outer = Detection("long", 0, 5, 0.5, False)
    inner = Detection("inner", 1, 3, 1.0, False)
    pinned = Detection("pinned", 2, 4, 0.1, True)
    weak = Detection("weak", 8, 11, 0.6, False)
    strong = Detection("strong", 10, 13, 0.9, False)
    duplicate = Detection("twin", 10, 13, 0.9, False)
    assert resolve([inner, pinned, weak, strong, duplicate, outer]) == [
        outer,
        pinned,
        strong,
    ]


def test_pinned_phrases_match_brute_force(session, tmp_path):
    texts = [
        *NOTICE_LABELS,
        " ".join(NOTICE_LABELS),
        "cc by nc cc BY\nnc" + " cc by nc" * 20_000,
        "écc by nc, cc by ncé",
    ]
    rows = make_document_rows(texts) + edge_case_rows()
    findings = queries.license_findings(
        session, write_corpus(session, tmp_path, rows)
    ).collect()
    assert sort_rows(row[:6] for row in findings) == sort_rows(
        (row[0], *reference_license_scan(row[1])) for row in rows
    )
    for row in findings:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_empty_table_returns_no_findings(session, tmp_path):
    assert (
        queries.license_findings(session, write_corpus(session, tmp_path, [])).collect()
        == []
    )
