"""Toxicity scoring with a k-nearest-neighbour (kNN) classifier.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. A toxic text differs from a clean one in only
a few words out of hundreds, a signal that is lost over the full vocabulary. Feature selection therefore keeps only the
words associated with the label, as is standard for kNN on text (Yang and Pedersen, 1997). One extra term encodes text
length. It makes clean texts neighbours of each other, and down-weights a single predictive word in a long text, where
it may occur by chance. Its count saturates, so padding cannot dilute toxic words any further. Neighbours cast
distance-weighted votes, which Platt scaling, fitted on held-out examples, converts to a probability (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from demandyard.llm.arrays import (
    flatten_bytes,
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    split_words,
)
from demandyard.llm.block_max import BlockMaxIndex, SparseRows
from demandyard.llm.columns import sanitize_text, with_struct_fields
from demandyard.llm.labelled import sample_labelled_docs, sigmoid
from demandyard.llm.workers import prepare_workers

# The first term of every vocabulary is the empty string, a length feature that counts all words in a text.
ANY_WORD = 0
# It has the weight of a typical predictive word in a text of TYPICAL_WORDS words, and saturates at SATURATING_WORDS.
TYPICAL_WORDS, SATURATING_WORDS = 500, 2000
_NUM_FOLDS = 5
_TEXTS_PER_BATCH = 500
# Near-duplicates match on at least half of their MinHashes, computed over shingles of _SHINGLE_WORDS words.
_MIN_HASHES, _SHINGLE_WORDS = 64, 3
# Added to each distance so that an identical example gets a large but finite vote.
_DISTANCE_FLOOR = 0.25
_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"


@dataclass(frozen=True)
class Neighbours:
    """Indices and cosine similarities of each text's nearest examples, nearest first and zero-padded."""

    examples: np.ndarray
    cosines: np.ndarray

    @classmethod
    def find(cls, index: BlockMaxIndex, vectors: SparseRows, k: int) -> Neighbours:
        """Find the ``k`` nearest examples for each vector, searching the index once per distinct vector."""
        examples = np.zeros((vectors.n_rows, k), np.int64)
        cosines = np.zeros((vectors.n_rows, k))
        cache = {}
        for row, (start, end) in enumerate(pairwise(vectors.offsets().tolist())):
            terms = vectors.terms[start:end]
            weights = vectors.values[start:end]
            if (key := (terms.tobytes(), weights.tobytes())) not in cache:
                cache[key] = index.search(terms, weights, k)
            matches, similarities = cache[key]
            examples[row, : len(matches)], cosines[row, : len(matches)] = (
                matches,
                similarities,
            )
        return cls(examples, cosines)

    def toxic_share(self, labels: np.ndarray) -> np.ndarray:
        """Return the weighted vote share of toxic examples. One clean vote is always added, so no votes yield 0."""
        votes = self.cosines / (1 - self.cosines + _DISTANCE_FLOOR)
        return (votes * np.append(labels, 0)[self.examples]).sum(axis=1) / (
            votes.sum(axis=1) + 1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kNN model: the indexed examples, vocabulary, term weights and Platt scaling coefficients."""

    vocabulary: pa.Array
    idf: np.ndarray
    weak: np.ndarray
    index: BlockMaxIndex
    ids: pa.Array
    labels: np.ndarray
    k: int
    slope: float
    intercept: float

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score, with the nearest examples and matched words that explain it."""
        vectors = compute_tfidf_vectors(
            count_terms(texts, self.vocabulary), self.idf, self.weak
        )
        neighbours = Neighbours.find(self.index, vectors, self.k)
        is_match = neighbours.cosines > 0
        matched_words = vectors.where(vectors.terms != ANY_WORD)
        examples = neighbours.examples[is_match]
        evidence = [
            self.ids.take(examples),
            pa.array(self.labels[examples], pa.int32()),
            neighbours.cosines[is_match],
        ]
        fields = {
            "score": sigmoid(
                self.slope * neighbours.toxic_share(self.labels) + self.intercept
            ),
            "evidence": lists(
                lengths_to_offsets(is_match.sum(axis=1)),
                pa.StructArray.from_arrays(evidence, ["example_id", "label", "cosine"]),
            ),
            "matched_words": lists(
                matched_words.offsets(),
                self.vocabulary.take(matched_words.terms).cast(pa.string()),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    k: int = 15,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    min_association: float = 8.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a kNN model on the documents that ``labels`` marks as toxic (1) or clean (0).

    Examples are drawn by ``sample_labelled_docs``, up to ``max_examples`` texts and ``max_bytes`` bytes. The vocabulary
    contains every word whose likelihood-ratio statistic against the label is at least ``min_association``.
    Near-duplicates with the same label count once in that statistic, so repetition cannot get all their words selected,
    but each remains an example. Words that may have been selected by chance are down-weighted. Document frequencies are
    computed over all of ``docs``.

    If the sample lacks either class, every text scores the smoothed toxic base rate, or 0 if there are no labels.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, max_bytes, id_col, text_col
    )
    is_toxic = sample.labels == 1
    vocabulary = _words(sample.texts.filter(is_toxic))[0].unique()
    vocabulary = pa.concat_arrays([pa.array([b""], vocabulary.type), vocabulary]).sort()
    counts = _sample_term_counts(sample.texts, vocabulary)

    # The first set of word weights is fitted on all examples. Each of the others holds out one fold for validation.
    folds = np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) % _NUM_FOLDS
    train_masks = [folds != fold for fold in range(-1, _NUM_FOLDS)]
    clusters = _cluster_near_duplicates(sample.texts, is_toxic)
    word_weights = np.array(
        [
            _fit_word_weights(counts, is_toxic, clusters, mask, min_association)
            for mask in train_masks
        ]
    )
    is_selected = word_weights.any(axis=0)
    counts = counts.where(is_selected[counts.terms])
    counts = counts._replace(terms=is_selected.cumsum()[counts.terms] - 1)
    vocabulary = vocabulary.filter(is_selected)
    word_weights = word_weights[:, is_selected]
    idf = _inverse_document_frequencies(docs, vocabulary, text_col)
    if len(vocabulary) > 1:
        idf[ANY_WORD] = idf[counts.terms[counts.terms != ANY_WORD]].mean() / (
            1 + np.log(TYPICAL_WORDS)
        )

    vote_shares = np.zeros(len(is_toxic))
    for train_mask, fold_weights in zip(train_masks[1:], word_weights[1:]):
        vectors = compute_tfidf_vectors(counts, idf * fold_weights, fold_weights < 1)
        index = BlockMaxIndex(vectors.where(train_mask[vectors.rows]), len(vocabulary))
        vote_shares += Neighbours.find(
            index, vectors.where(~train_mask[vectors.rows]), k
        ).toxic_share(sample.labels)

    idf = idf * word_weights[0]
    is_weak = word_weights[0] < 1
    index = BlockMaxIndex(compute_tfidf_vectors(counts, idf, is_weak), len(vocabulary))
    coefficients = _fit_platt_scaling(vote_shares, is_toxic, sample.weights)
    return ToxicityModel(
        vocabulary, idf, is_weak, index, sample.ids, sample.labels, k, *coefficients
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, along with ``evidence`` and ``matched_words``.

    The evidence lists the nearest examples with their ``example_id``, ``label`` and ``cosine``. Ties are ordered
    deterministically based on the example texts. A text without words, such as a null or empty one, gets no evidence
    and the lowest score. Identical texts get identical scores, and empty input produces empty output. All input rows
    and columns are preserved, except that existing columns with these names are replaced. No shuffle is required.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    example_type = f"struct<example_id: {from_arrow_type(model.ids.type).simpleString()}, label: int, cosine: double>"

    @F.arrow_udf(
        f"score double, evidence array<{example_type}>, matched_words array<string>"
    )
    def toxicity(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.assess(texts)

    return with_struct_fields(docs, toxicity(sanitize_text(text_col)))


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text. Words are lowercased runs of letters and digits."""
    words, offsets = _words(texts)
    terms = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    in_vocab, n_terms = terms >= 0, len(vocabulary)
    keys = [
        offsets_to_segment_ids(offsets)[in_vocab] * n_terms + terms[in_vocab],
        np.flatnonzero(np.diff(offsets)) * n_terms + ANY_WORD,
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, terms = np.divmod(unique_keys, n_terms)
    counts = np.where(terms == ANY_WORD, np.diff(offsets)[rows], counts)
    return SparseRows(
        len(texts), *(array.astype(np.int32) for array in (rows, terms, counts))
    )


def compute_tfidf_vectors(
    counts: SparseRows, idf: np.ndarray, is_weak: np.ndarray
) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency, ``1 + log(count)``.

    A word flagged in ``is_weak`` may be an ordinary word whose count grows with text length. In long texts its count,
    like that of ``ANY_WORD``, is rescaled to occurrences per ``SATURATING_WORDS`` words, with a minimum of 1.
    """
    lengths = np.bincount(counts.rows, counts.values * (counts.terms == ANY_WORD))
    counts = counts.where(idf[counts.terms] > 0)
    saturated = np.clip(
        SATURATING_WORDS * (counts.values / lengths[counts.rows]), 1, counts.values
    )
    term_frequencies = np.where(
        is_weak[counts.terms] | (counts.terms == ANY_WORD), saturated, counts.values
    )
    values = (1 + np.log(term_frequencies)) * idf[counts.terms]
    return counts._replace(
        values=values / np.sqrt(np.bincount(counts.rows, values**2))[counts.rows]
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    return split_words(data, offsets, _IS_WORD_BYTE[data])


def _sample_term_counts(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Run ``count_terms`` in batches to avoid holding the words of all texts in memory at once."""
    starts = range(0, max(1, len(texts)), _TEXTS_PER_BATCH)
    batches = (
        count_terms(texts[start : start + _TEXTS_PER_BATCH], vocabulary)
        for start in starts
    )
    entries = [
        (batch.rows + start, batch.terms, batch.values)
        for start, batch in zip(starts, batches)
    ]
    return SparseRows(len(texts), *map(np.concatenate, zip(*entries)))


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Compute a MinHash signature per text (Broder, 1997). Every word ends a shingle, so short texts are covered."""
    words, offsets = _words(texts)
    encoded = words.dictionary_encode()
    hashes = np.array(
        list(map(xxh64_intdigest, encoded.dictionary.to_pylist())), np.uint64
    )[encoded.indices.to_numpy()]
    factors = [np.uint64(xxh64_intdigest(b"", seed) | 1) for seed in range(_MIN_HASHES)]
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    starts, shingles = offsets[nonempty_rows], hashes
    for _ in range(1, _SHINGLE_WORDS):
        previous = np.roll(shingles, 1)
        previous[starts] = 0
        shingles = previous * factors[0] + hashes
    signatures = np.zeros((len(texts), _MIN_HASHES), np.uint64)
    signatures[nonempty_rows] = np.column_stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
    )
    return signatures


def _cluster_near_duplicates(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return each text's cluster id: the lowest index in its connected component of same-label near-duplicates."""
    signatures = np.zeros((len(texts), _MIN_HASHES), np.uint64)
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        signatures[start : start + _TEXTS_PER_BATCH] = _minhash_signatures(
            texts[start : start + _TEXTS_PER_BATCH]
        )
    clusters = np.arange(len(texts))
    for row in range(len(texts)):
        n_matches = np.count_nonzero(signatures[: row + 1] == signatures[row], axis=1)
        linked = clusters[: row + 1][
            (2 * n_matches >= _MIN_HASHES) & (is_toxic[: row + 1] == is_toxic[row])
        ]
        clusters[np.isin(clusters, linked)] = linked.min()
    return clusters


def _fit_word_weights(
    counts: SparseRows,
    is_toxic: np.ndarray,
    clusters: np.ndarray,
    train_mask: np.ndarray,
    min_association: float,
) -> np.ndarray:
    """Fit word weights on the examples in ``train_mask``, counting each near-duplicate cluster once.

    Words with a G statistic below ``min_association`` get weight 0. Among ``n`` words, chance alone produces statistics
    up to about ``2 log(n)`` (Foster and George, 1994). Words above that get weight 1; weaker ones scale proportionally.
    """
    n_words = counts.terms.max(initial=ANY_WORD) + 1

    def count_clusters_per_word(example_mask: np.ndarray) -> np.ndarray:
        entries = counts.where(example_mask[counts.rows])
        pairs = np.sort(clusters[entries.rows] * n_words + entries.terms)
        return np.bincount(
            pairs[find_run_offsets(pairs)[:-1]] % n_words, minlength=n_words
        )

    g_scores = _g_statistic(
        count_clusters_per_word(train_mask & is_toxic),
        count_clusters_per_word(train_mask & ~is_toxic),
    )
    weights = (g_scores >= min_association) * np.minimum(
        1, g_scores / (2 * np.log(max(2, n_words)))
    )
    weights[ANY_WORD] = 1
    return weights


def _g_statistic(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return the G statistic of each word's toxic rate against the base rate, or 0 if it does not exceed that rate.

    Under the null hypothesis, a rare word has the toxic rate of all words and a common word that of all texts. These
    differ when toxic texts are shorter or longer than clean ones, so the higher of the two is used as the base rate.
    """
    totals = [
        (toxic_counts.sum(), clean_counts.sum()),
        (toxic_counts[ANY_WORD], clean_counts[ANY_WORD]),
    ]
    base_rate = max(
        (n_toxic + 1) / (n_toxic + n_clean + 2) for n_toxic, n_clean in totals
    )
    rates = np.clip(
        toxic_counts / np.maximum(1, toxic_counts + clean_counts), 1e-12, 1 - 1e-12
    )
    statistic = 2 * (
        toxic_counts * np.log(rates / base_rate)
        + clean_counts * np.log((1 - rates) / (1 - base_rate))
    )
    return np.where(rates > base_rate, statistic, 0)


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: pa.Array, text_col: str
) -> np.ndarray:
    """Compute the smoothed IDF, ``1 + log((1 + n_docs) / (1 + doc_frequency))``. Each task emits one count per word."""
    prepare_workers(docs.sparkSession)
    total_index = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_index + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                count_terms(batch[0], vocabulary).terms, minlength=len(counts)
            )
            counts[total_index] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    counts_df = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_doc_frequencies, "term long, docs long"
    )
    frequencies = np.zeros(total_index + 1)
    for term, frequency in counts_df.groupBy("term").agg(F.sum("docs")).collect():
        frequencies[term] = frequency
    return 1 + np.log((1 + frequencies[total_index]) / (1 + frequencies[:total_index]))


def _fit_platt_scaling(
    vote_shares: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the toxic log-odds, using damped Newton steps on smoothed labels."""
    if not len(vote_shares):
        return 0.0, -np.inf
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([vote_shares, np.ones(len(vote_shares))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - predicted)))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
