"""Test block-max search against brute-force search and the classifier on unseen texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from demandyard.llm.block_max import BlockMaxIndex, SparseRows
from demandyard.llm.toxicity import ANY_WORD, fit_toxicity_model, score_toxicity
from demandyard.operators.frames import literal_dataframe
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    insulting,
    prose,
    with_conflicting_columns,
)

LABELLED = [insulting(seed) if seed % 5 == 0 else prose(seed) for seed in range(200)]
UNLABELLED = ["a dolt"] * 30


def make_labels_df(spark, rows):
    return literal_dataframe(spark, rows, "doc_id long, toxic int")


def to_sparse_rows(matrix):
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(200)]
    )
    return fit_toxicity_model(
        with_conflicting_columns(
            documents(spark, LABELLED + UNLABELLED), "toxic label"
        ),
        labels_df,
    )


@pytest.mark.parametrize("k", [1, 9, 700])
def test_search_matches_brute_force_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (650, 30)) * (rng.random((650, 30)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix[:600]), 30, block_rows=8)
    for query in matrix[600:]:
        dot_products = matrix[:600] @ query
        expected_ids = [
            example_id
            for example_id in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[example_id] > 0
        ]
        actual_ids, scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def test_search_prunes_blocks_with_low_upper_bounds(monkeypatch):
    matrix = np.eye(50).repeat(8, axis=0) + 0.01
    index = BlockMaxIndex(to_sparse_rows(matrix), 50, block_rows=8)
    scanned_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scanned_blocks.extend(args[2]) or score_blocks(*args),
    )
    assert index.search(np.array([7]), np.array([1.0]), 3)[0].tolist() == [56, 57, 58]
    assert len(scanned_blocks) <= 4


def test_classifies_unseen_texts_regardless_of_insult_position(model):
    toxic = [*map(insulting, range(1000, 1030)), f"{prose(0, 100_000)} «DOLT»—nitwit!"]
    clean = [*map(prose, range(1000, 1030)), prose(0, 100_000)]
    assert min(model.assess(pa.array(toxic)).field("score").to_pylist()) > 0.5
    assert max(model.assess(pa.array(clean)).field("score").to_pylist()) < 0.3


def test_one_rare_word_in_long_text_scores_lower_than_several_in_short_text(spark):
    # Synthetic slurs that are also rare benign words: toxic texts contain several, long clean texts one by chance.
    def make_text(seed):
        slurs = np.random.default_rng(seed).choice(
            [f"slur{n}" for n in range(30)], 4, replace=False
        )
        n_words, n_slurs = {0: (60, 4), 1: (2000, 1)}.get(seed % 6, (120, 0))
        return " ".join([prose(seed, n_words), *slurs[:n_slurs]])

    labels_df = make_labels_df(
        spark, [(seed, int(seed % 6 == 0)) for seed in range(600)]
    )
    model = fit_toxicity_model(documents(spark, map(make_text, range(600))), labels_df)
    scores = (
        model.assess(pa.array(map(make_text, range(600, 720))))
        .field("score")
        .to_pylist()
    )
    assert [score >= 0.3 for score in scores] == [
        seed % 6 == 0 for seed in range(600, 720)
    ]


def test_selects_predictive_word_that_always_cooccurs_with_stronger_ones(spark):
    # The insults are synthetic test data. The last one always co-occurs with four more frequent ones.
    toxic = [" ".join([prose(seed), *INSULTS[: 4 + seed % 2]]) for seed in range(40)]
    labels_df = make_labels_df(spark, [(seed, int(seed < 40)) for seed in range(200)])
    model = fit_toxicity_model(
        documents(spark, [*toxic, *map(prose, range(40, 200))]), labels_df
    )
    toxic_result, clean_result = model.assess(
        pa.array([f"{prose(999)} {INSULTS[4]}", prose(999)])
    ).to_pylist()
    assert set(toxic_result["matched_words"]) - set(clean_result["matched_words"]) == {
        INSULTS[4]
    }


def test_feature_selection_counts_near_duplicates_once(spark):
    # Synthetic data: 30 near-duplicates of one toxic text whose benign words appear in no other document.
    benign_words = [f"plain{n}" for n in range(60)]
    near_duplicates = [
        " ".join([*benign_words[:position], "dolt", *benign_words[position + 1 :]])
        for position in range(0, 60, 2)
    ]
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 5 == 0 or seed >= 200)) for seed in range(230)]
    )
    model = fit_toxicity_model(documents(spark, LABELLED + near_duplicates), labels_df)
    clean_result, toxic_result = model.assess(
        pa.array([" ".join(benign_words), " ".join(INSULTS)])
    ).to_pylist()
    assert clean_result["matched_words"] == [] and clean_result["score"] < 0.3
    assert toxic_result["matched_words"] == sorted(INSULTS) and len(model.ids) == 230


def test_evidence_has_highest_cosine_similarity_using_corpus_wide_idf(model):
    vocabulary = {
        word.decode()
        for word, idf in zip(model.vocabulary.to_pylist(), model.idf)
        if idf
    }
    doc_term_counts = [
        Counter(re.findall(r"\w+", text.lower()))
        for text in [*LABELLED, *UNLABELLED, insulting(999)]
    ]
    doc_freq = Counter(word for counts in doc_term_counts[:-1] for word in counts)
    toxic_freq, labelled_freq = (
        Counter(word for counts in doc_term_counts[:200:step] for word in ["", *counts])
        for step in (5, 1)
    )
    base_rate = max(
        41 / 202,
        (toxic_freq.total() + 1)
        / (sum(labelled_freq[word] for word in toxic_freq) + 2),
    )

    def compute_confidence(word):
        cells = [
            (toxic_freq[word], base_rate),
            (labelled_freq[word] - toxic_freq[word], 1 - base_rate),
        ]
        g_statistic = 2 * sum(
            observed * math.log(observed / (rate * labelled_freq[word]))
            for observed, rate in cells
            if observed
        )
        is_predictive = (
            g_statistic >= 8 and toxic_freq[word] > base_rate * labelled_freq[word]
        )
        return (
            min(1, g_statistic / (2 * math.log(len(toxic_freq))))
            if is_predictive
            else 0
        )

    def vectorize(counts):
        weights = {
            word: compute_confidence(word)
            * (1 + math.log(counts[word]))
            * (1 + math.log(len(doc_term_counts) / (1 + doc_freq[word])))
            for word in vocabulary & counts.keys()
        } | {"": (1 + math.log(counts.total())) * model.idf[ANY_WORD]}
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
            }
        )

    query = vectorize(doc_term_counts[-1])
    similarities = [
        sum(weight * query[word] for word, weight in vectorize(counts).items())
        for counts in doc_term_counts[:200]
    ]
    [result] = model.assess(pa.array([insulting(999)])).to_pylist()
    assert vocabulary == {"", *filter(compute_confidence, toxic_freq)}
    assert set(INSULTS) <= vocabulary and result["matched_words"] == sorted(query)[1:]
    assert [neighbor["cosine"] for neighbor in result["evidence"]] == pytest.approx(
        sorted(similarities, reverse=True)[: model.k]
    )
    assert all(
        neighbor["cosine"] == pytest.approx(similarities[neighbor["example_id"]])
        for neighbor in result["evidence"]
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, insulting(1), insulting(1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None) for text in texts]),
        "Score evidence",
    )
    *edge_cases, first, second = score_toxicity(docs_df, model).collect()
    assert len(edge_cases) == len(EDGE_CASE_TEXTS) and all(
        0 < row.score < 0.1 and row.matched_words == [] for row in edge_cases
    )
    assert edge_cases[0].evidence == edge_cases[1].evidence == [] and {
        neighbor.label for neighbor in edge_cases[-1].evidence
    } == {0}
    assert (
        first == second
        and first.score > 0.7
        and {neighbor.label for neighbor in first.evidence} == {1}
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0), ([(0, 0), (1, None), (7, 1)], 1 / 3), ([(0, 1), (1, 1)], 0.75)],
)
def test_missing_class_falls_back_to_smoothed_prior(spark, labels, share):
    docs_df = documents(spark, ["a dolt", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 2)
