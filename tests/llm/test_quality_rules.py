"""Test boilerplate removal and text statistics against hand-computed results and a Python reference."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from demandyard.llm.columns import sanitize_text
from demandyard.llm.quality_rules import QualityThresholds, apply_quality_rules
from demandyard.llm.text_statistics import compute_text_statistics
from tests.comparing import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    prose,
    with_conflicting_columns,
)


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("aab<é👩   \n\r", k=rng.randrange(60))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "a b c x a b c",
        f"{prose(0, 40_000)}\n" * 2,
    ]
    stats_df = (
        documents(spark, texts)
        .repartition(4)
        .select("text", compute_text_statistics(sanitize_text("text")))
    )
    for text, (counts, words_per_line) in stats_df.collect():
        assert counts == reference_statistics(text or "")
        assert words_per_line == [
            len(line.split()) for line in (text or "").encode().split(b"\n")
        ]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_removes_only_lines_above_per_host_threshold(request, session):
    boilerplate = prose(99, 200)
    rows = [
        (n, f"Share this page! ({n})\n{prose(n)}\n---\n  SHARE this PAGE", "busy")
        for n in range(6)
    ]
    rows += [
        (n, f"Share this page\nShare this page\n{prose(n)}", "quiet")
        for n in range(10, 15)
    ]
    rows += [
        (n, f"{boilerplate}\n{prose(n, 20 if n == 20 else 100)}", None)
        for n in range(20, 26)
    ]
    rows += [(30, prose(30), "busy")] * 9 + [
        (None, None, None),
        (31, "spam and eggs " * 40, "busy"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(request.getfixturevalue(session), rows),
        "host document removed own Kept",
    )

    results = apply_quality_rules(docs_df).collect()

    assert len(results) == len(rows) and {row.host for row in results} == {"own"}
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[0].clean_text,
        by_id[0].n_removed_lines,
        by_id[0].n_removed_words,
    ) == (f"{prose(0)}\n---", 2, 7)
    assert all(by_id[n].clean_text == by_id[n].text for n in (10, 30))
    assert (by_id[21].clean_text, by_id[None].clean_text) == (prose(21, 100), "")
    rejected = {
        row.doc_id: (row.base_failed, row.depleted) for row in results if not row.kept
    }
    assert rejected == {20: (False, True), 31: (True, False), None: (True, False)}


@pytest.mark.parametrize("unrelated", [0, 7000])
def test_unrelated_documents_on_same_host_do_not_affect_line_removal(spark, unrelated):
    above_threshold, at_threshold = (
        prose(seed, 100).replace("\n", " ") for seed in (98, 99)
    )
    texts = [
        f"{above_threshold if n < 6 else at_threshold}\n{prose(n, 10)}"
        for n in range(11)
    ]
    texts += [prose(100 + n, 10) for n in range(unrelated)]
    result_df = apply_quality_rules(documents(spark, texts)).where(
        (F.col("n_removed_lines") > 0) | F.col("kept")
    )
    expected = [(n, 1, False) for n in range(6)] + [(n, 0, True) for n in range(6, 11)]
    assert collect_tuples(result_df, "doc_id n_removed_lines kept") == expected


def test_removes_all_lines_above_custom_threshold(spark):
    texts = [
        f"{'common' if n < 5 else 'rare' if n < 9 else ''}\n{prose(n, 20)}"
        for n in range(16)
    ]
    result_df = apply_quality_rules(
        documents(spark, texts), QualityThresholds(max_line_documents=1)
    )
    assert collect_tuples(
        result_df.where(F.col("n_removed_lines") > 0), "doc_id"
    ) == list(zip(range(9)))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_quality_filter_avoids_text_shuffle_and_computes_statistics_once(
    shuffling_spark, tmp_path, capsys
):
    documents(shuffling_spark, [prose(0)]).write.parquet(str(tmp_path / "docs"))
    result_df = apply_quality_rules(
        shuffling_spark.read.parquet(str(tmp_path / "docs"))
    )
    result_df.where("kept").select(
        "doc_id", "n_words", "n_removed_words", "depleted"
    ).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = " ".join(re.findall(r"Exchange\nInput.*", plan))
    assert (
        "document#" in shuffle_inputs
        and not re.search("text#|input_1#", shuffle_inputs)
        and plan.count("crc32") == 1
    )
