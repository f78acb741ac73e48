"""Detect license statements in text with prioritized rules, using only built-in Spark functions.

Each text is tokenized once, and rules are prefiltered by keyword, so most texts skip all of the hundreds of
patterns. The rules are embedded as data rather than as one expression each, which keeps the query plan small.
Overlaps are resolved by first dropping matches contained in a longer match, then preferring the earlier rule.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.llm.columns import (
    let,
    prevent_inlining,
    sanitize_text,
    with_struct_fields,
)
from demandyard.llm.license_rules import RULES, Rule

# Runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<rule: int, label: string, confidence: double, pattern: string>>>"


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``score`` columns.

    ``matches`` lists every rule match in text order, with zero-based ``first_word`` and ``last_word`` offsets, the
    ``rule`` index, ``label`` and ``confidence``. ``detections`` holds the unsuppressed matches, ``licenses`` their
    sorted distinct labels, and ``score`` their highest confidence. For identical spans, the earlier rule takes
    priority. Null or empty text has no words, no matches and a score of 0. Empty input yields empty output. All rows,
    including duplicates, are preserved, and only columns with these names are replaced. Does not shuffle.
    """

    def scan_words(words: Column) -> Column:
        return let(
            _find_matches(words, rules),
            lambda matches: let(
                _resolve_overlaps(matches),
                lambda detections: _summary(words, matches, detections),
            ),
        )

    return with_struct_fields(
        docs,
        prevent_inlining(
            let(
                F.regexp_extract_all(
                    F.lower(sanitize_text(text_col)), F.lit(WORD_PATTERN), 0
                ),
                scan_words,
            )
        ),
    )


def _summary(words: Column, matches: Column, detections: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        matches.alias("matches"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(detections["label"])).alias("licenses"),
        F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias("score"),
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            {**rule._asdict(), "rule": index, "pattern": f" ({rule.pattern})(?= )"}
        )
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA
    )
    candidate_rules = F.flatten(
        F.transform(
            F.array_intersect(words, F.map_keys(rule_map)),
            lambda keyword: rule_map[keyword],
        )
    )

    def apply_rules(padded_text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(padded_text, rule["pattern"])
        )
        return F.sort_array(
            F.flatten(
                F.transform(matching_rules, lambda rule: _places(padded_text, rule))
            )
        )

    return let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), apply_rules)


def _places(padded_text: Column, rule: Column) -> Column:
    """Return all matches of one rule with their word offsets.

    Matches are delimited with angle brackets, which never occur in a word, so all can be located in one pass.
    """

    def extract_spans(marked_words: Column) -> Column:
        starts, ends = (_find_word_positions(marked_words, bracket) for bracket in "<>")
        rule_fields = [
            rule[name].alias(name) for name in ("rule", "label", "confidence")
        ]
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("first_word"), end.alias("last_word"), *rule_fields
            ),
        )

    return let(
        F.split(
            F.trim(F.regexp_replace(padded_text, rule["pattern"], F.lit(" <$1>"))), " "
        ),
        extract_spans,
    )


def _find_word_positions(words: Column, marker: str) -> Column:
    return F.array_compact(
        F.transform(words, lambda word, index: F.when(word.contains(marker), index))
    )


def _resolve_overlaps(matches: Column) -> Column:
    outermost = _drop_dominated_matches(matches, _contains)
    return F.filter(
        let(
            outermost,
            lambda remaining: _drop_dominated_matches(
                remaining, _overlaps_with_higher_priority
            ),
        ),
        lambda match: match["label"].isNotNull(),
    )


def _drop_dominated_matches(
    matches: Column, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Drop each match that is dominated by an overlapping match.

    Overlapping matches start within the maximum match length of each other, and each rule starts at most one match
    per word. Comparisons are therefore limited to a window of that length times the number of matching rules on each
    side in text order, regardless of the total number of matches.
    """

    def filter_matches(window_radius: Column) -> Column:
        def is_undominated(match: Column, index: Column) -> Column:
            window_indices = F.sequence(
                F.greatest(index - window_radius, F.lit(0)),
                F.least(index + window_radius, F.size(matches) - 1),
            )
            return ~F.exists(
                window_indices, lambda other: dominates(matches[other], match)
            )

        return F.filter(matches, is_undominated)

    return let(
        F.array_max(F.transform(matches, _match_length))
        * F.size(F.array_distinct(matches["rule"])),
        filter_matches,
    )


def _match_length(match: Column) -> Column:
    return match["last_word"] - match["first_word"] + 1


def _contains(outer: Column, inner: Column) -> Column:
    covers = (outer["first_word"] <= inner["first_word"]) & (
        outer["last_word"] >= inner["last_word"]
    )
    return covers & (_match_length(outer) > _match_length(inner))


def _overlaps_with_higher_priority(one: Column, other: Column) -> Column:
    overlaps = (one["first_word"] <= other["last_word"]) & (
        other["first_word"] <= one["last_word"]
    )
    return overlaps & (one["rule"] < other["rule"])
