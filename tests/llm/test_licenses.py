"""Tests for license scanning, using synthetic notices and a brute-force Python reference implementation."""

import re
from random import Random

import pytest

from demandyard.llm.license_rules import RULES, Rule
from demandyard.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    with_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "the GNU Lesser General\nPublic License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or": [
        "gpl-2.0-or-later"
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-3.0-or-later",
    ],
    "Text: CC BY-NC-SA 4.0. Photos: https://creativecommons.org/licenses/by/2.0/": [
        "cc-by-2.0",
        "cc-by-nc-sa-4.0",
    ],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "All rights reserved.\n\nRedistribution and use in source and binary forms": [
        "bsd"
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Please submit licenses; mit licenseé; an Apache helicopter.": [],
}


def make_matching_text(pattern):
    """Build a string that matches ``pattern`` by taking the first of each alternative and omitting optional parts."""
    text = re.sub(
        r"\(\?:\[\^ \]\+ \)\{(\d+)(,\d+)?\}", lambda gap: "x " * int(gap[1]), pattern
    )
    text = re.sub(r"\[(.)[^\]]*\]", r"\1", re.sub(r"\[\^ \]\+?", "x", text))
    while "(" in text:
        text = re.sub(
            r"\(\?:([^()|]*)[^()]*\)(\??)",
            lambda group: "" if group[2] else group[1],
            text,
        )
    return re.sub(r".\?", "", text).split("|")[0]


def brute_force_matches(text):
    normalized = f" {' '.join(re.findall(WORD_PATTERN, text.lower()))} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )
    outermost = [
        m
        for m in matches
        if not any(o[0] <= m[0] and m[1] <= o[1] and o[:2] != m[:2] for o in matches)
    ]
    top_priority = [
        m
        for m in outermost
        if not any(o[0] <= m[1] and m[0] <= o[1] and o[2] < m[2] for o in outermost)
    ]
    return matches, [match for match in top_priority if RULES[match[2]].label]


def test_rule_count_uniqueness_and_keywords():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 300
    for rule in RULES:
        example = make_matching_text(rule.pattern)
        assert (
            re.fullmatch(rule.pattern, example) and rule.keyword in example.split()
        ), rule


def test_notices_get_their_most_specific_labels(spark):
    rows = scan_licenses(documents(spark, NOTICES)).collect()
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert [row.score for row in rows][::3] == [0.8, 0.9, 0.6, 0]


def test_prefilter_and_overlap_resolution_match_brute_force(spark):
    rng = Random(0)
    examples = [make_matching_text(rule.pattern) for rule in RULES]
    texts = examples + [
        rng.choice([" ", ",\n"]).join(rng.choices(examples, k=25)) for _ in range(40)
    ]
    for row in scan_licenses(documents(spark, texts)).collect():
        actual = [match[:3] for match in row.matches], [
            match[:3] for match in row.detections
        ]
        assert actual == brute_force_matches(row.text)


@pytest.mark.parametrize(
    ("text", "labels"),
    [("a b c", ["first"]), ("b c", ["second"]), ("z a b c", ["long"])],
)
def test_containment_takes_precedence_over_rule_priority(spark, text, labels):
    patterns = {"first": "a b", "second": "b c", "twin": "b c", "long": "z a b c"}
    rules = [Rule(label, "b", pattern, 1.0) for label, pattern in patterns.items()]
    assert scan_licenses(documents(spark, [text]), rules).first().licenses == labels


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "GPLv3",
        "GPLv3",
        "word " * 300_000 + "MIT License " * 20_000,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None) for text in texts]),
        "Score matches",
    )
    *edge_rows, first, second, long_row = scan_licenses(docs).collect()
    assert [(row.licenses, row.score) for row in edge_rows] == [([], 0)] * len(
        EDGE_CASE_TEXTS
    ) and edge_rows[0].n_words == 0
    assert first == second and first.licenses == ["gpl-3.0"] and first["a.b"] == "own"
    assert (
        long_row.n_words,
        len(long_row.detections),
        long_row.detections[-1].first_word,
    ) == (340_000, 20_000, 339_998)
    assert scan_licenses(documents(spark, [])).collect() == []
