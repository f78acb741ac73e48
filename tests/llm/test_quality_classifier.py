"""Test the byte network against a reference implementation and the classifier on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from demandyard.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    Weights,
    compute_loss_and_gradient,
)
from demandyard.llm.labelled import sample_labelled_docs, sigmoid
from demandyard.llm.quality_classifier import fit_quality_model, score_quality
from demandyard.operators.frames import literal_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return literal_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(seed) if seed % 4 == 0 else prose(seed) for seed in range(240)]
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(240)]
    )
    return fit_quality_model(
        with_conflicting_columns(documents(spark, texts), "quality label draw"),
        labels_df,
        steps=200,
    )


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return Weights(
        *(rng.normal(size=layer.shape) / 2 for layer in Weights.initial(6, rng))
    )


def test_optimized_scoring_matches_naive_convolution(weights):
    def reference_score(text):
        data = (text or "").encode()
        logits = []
        for start in range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES // 2):
            chunk = np.frombuffer(
                data[start:].ljust(2 * CHUNK_BYTES, b"\xff"), np.uint8
            )
            feature_maps = sum(
                weights.filters[offset][chunk[offset : offset + CHUNK_BYTES]]
                for offset in range(FILTER_BYTES)
            )
            logits.append(
                weights.activations(feature_maps.max(axis=0)) @ weights.output
            )
        return sigmoid(np.mean(logits) + weights.output_bias[0])

    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(1)[:size] for size in range(30, 100)),
        prose(2, 9000),
    ]
    assert ByteNetwork(weights).probabilities(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-6
    )


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    chunks = rng.integers(256, size=(5, 3, CHUNK_BYTES + FILTER_BYTES - 1))
    labels = np.array([0, 1, 1, 0, 1])
    loss, gradient = compute_loss_and_gradient(weights, chunks, labels)
    for name, layer_grad in gradient._asdict().items():
        delta = rng.normal(size=layer_grad.shape) * 1e-7
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        assert compute_loss_and_gradient(perturbed, chunks, labels)[
            0
        ] - loss == pytest.approx((layer_grad * delta).sum(), rel=1e-3)


def test_classifies_unseen_documents_using_full_text(model):
    high_quality = [
        *map(prose, range(1000, 1030)),
        f"{junk(0, 50)} {prose(0, 100_000)}",
    ]
    low_quality = [
        *map(junk, range(1000, 1030)),
        f"{prose(0, 2000)} {junk(0, 100_000)}",
    ]
    assert (
        model.probabilities(pa.array(high_quality)).min() > 0.7
        and model.probabilities(pa.array(low_quality)).max() < 0.3
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None) for text in texts]), "Score"
    )
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert scores == pytest.approx(model.probabilities(pa.array(texts)), abs=1e-9)
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] == scores[-2]
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([(0, 1), (1, None), (None, 0), (7, 0)], 0.75)]
)
def test_missing_class_falls_back_to_smoothed_prior(spark, labels, share):
    model = fit_quality_model(
        documents(spark, ["a", "b"]), make_labels_df(spark, labels)
    )
    assert model.probabilities(pa.array(["", prose(0)])) == pytest.approx([share] * 2)


def test_sampling_respects_limits_and_deduplicates(spark):
    texts = [f"text {doc_id:03}" for doc_id in range(60)] + ["a copy"] * 100
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 60 or doc_id % 10 == 0)) for doc_id in range(160)]
    )
    sample = sample_labelled_docs(
        documents(spark, texts), labels_df, "quality", 40, 160, "doc_id", "text"
    )
    assert sorted(zip(sample.labels, sample.weights)) == [(0, 1), *[(1, 6)] * 10]
    assert [
        texts[doc_id] for doc_id in sample.ids.to_pylist()
    ] == sample.texts.to_pylist()
