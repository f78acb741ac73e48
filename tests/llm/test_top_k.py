"""Test tiled top-k search against a brute-force Python reference."""

import math
from random import Random

import pytest

from demandyard.llm.top_k import top_k
from demandyard.operators.frames import literal_dataframe
from tests.comparing import collect_tuples
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows, element_type="long"):
    return literal_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, candidates, k, exclude_own=True):
    results = []
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_own
        ]
        top_matches = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return results


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 24 * 20, "tile": (4, 6), "fan_in": 3}],
    ids=["one block", "many tiles and merges"],
)
def test_matches_brute_force_with_ties_and_dominant_vector(spark, sizes):
    rng = Random(0)
    rows = [
        (n, [2, 2, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(-20, 180)
    ]
    result_df = top_k(
        make_vectors_df(spark, rows[::8]), make_vectors_df(spark, rows), 7, **sizes
    )
    assert collect_tuples(result_df) == brute_force_top_k(rows[::8], rows, 7)


def test_handles_invalid_ragged_and_duplicate_vectors_with_conflicting_columns(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, *[4.0] * 5000]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [-math.inf]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + invalid_rows, "double"),
        "vector shard block score",
    )
    assert collect_tuples(top_k(vectors_df, vectors_df, 20)) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 20
    )


@pytest.mark.parametrize(
    "size", [2**30 + 1, 2**31 - 1], ids=["beyond doubles", "near the limit of longs"]
)
def test_large_integer_dot_products_are_exact(spark, size):
    rows = [(1, [size, size]), (2, [size, 1 - size]), (3, [size, size - 1])]
    result_df = top_k(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3, exclude_own=False
    )
    assert collect_tuples(result_df) == brute_force_top_k(
        rows, rows, 3, exclude_own=False
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert top_k(queries_df, candidates_df, 3).collect() == []
