"""Test SimHash fingerprints, edges and connected components against a brute-force Python reference."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from demandyard.llm import queries
from demandyard.llm.components import EDGE_SCHEMA, find_connected_components
from demandyard.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    link_fingerprints,
    find_near_duplicate_groups,
)
from demandyard.operators.frames import literal_dataframe
from tests.comparing import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    prose,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each fingerprint's ID to the smallest ID in its connected component."""
    roots = {node: node for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and roots[left] != roots[right]:
            low, high = sorted((roots[left], roots[right]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbÉ \n\t\x1c\xa0", max_size=25) | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=6,
    ),
    st.integers(1, 5),
)
def test_fingerprints_match_reference_for_any_batch(texts, shingle_size):
    actual = compute_fingerprints(pa.array(texts, pa.string()), shingle_size)
    assert actual.tolist() == [
        to_signed_int64(reference_fingerprint(text, shingle_size)) for text in texts
    ]


def test_fingerprint_matches_reference_for_very_long_text():
    texts = ["short", prose(0, 70_000), "after it"]
    assert compute_fingerprints(pa.array(texts), 4).tolist() == [
        to_signed_int64(reference_fingerprint(text)) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, max_distance):
    rng = Random(max_distance)
    fingerprints = {0, 15, -1}

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    for _ in range(30):
        bits = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(bits := flip_bits(bits, rng.randint(1, 5)))
            for _ in range(10)
        }
    fingerprints |= {
        to_signed_int64(flip_bits(2**63 + 5, rng.randint(0, 7), range(44, 64)))
        for _ in range(200)
    }

    edges_df = link_fingerprints(
        literal_dataframe(spark, zip(fingerprints), "fingerprint long"), max_distance
    )

    expected = reference_connected_components(
        dict(zip(fingerprints, fingerprints)), max_distance
    )
    assert dict(find_connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_finds_chain_and_star_components_across_partitions(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    chain = Random(0).sample(range(60), 60)
    edges = [
        *(sorted(pair, reverse=True) for pair in zip(chain, chain[1:])),
        *((n, 100) for n in range(101, 3000)),
    ]
    roots = dict(
        find_connected_components(
            literal_dataframe(session, edges * 2, EDGE_SCHEMA)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 3000), 100
    )


@pytest.fixture
def odd_rows(spark):
    text, other_text = prose(1, 4000), prose(2)
    rows = [
        (9, text),
        (4, text.upper().replace("É", "é")),
        (7, f"{text} more"),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    rows += [
        (5, text),
        (None, prose(3)),
        (None, prose(4)),
        (3, None),
        (2, " "),
        (8, ""),
    ]
    return with_conflicting_columns(
        make_documents_df(spark, [(*row, None) for row in rows]),
        "fingerprint root component_id copy",
    )


def test_near_duplicate_grouping_handles_edge_cases(odd_rows):
    assert collect_tuples(
        find_near_duplicate_groups(odd_rows), "doc_id component_id"
    ) == [
        *[(2, 2), (3, 2), (4, 4), (5, 4), (5, 5), (5, 5), (7, 4), (8, 2), (9, 4)],
        *[(None, 4), (None, None), (None, None)],
    ]


def test_deduplication_keeps_one_complete_row_per_group(odd_rows):
    deduplicated_df = drop_near_duplicates(odd_rows)
    rows = collect_tuples(deduplicated_df)
    assert deduplicated_df.columns == odd_rows.columns and set(rows) <= set(
        collect_tuples(odd_rows)
    )
    assert [row[0] for row in rows] == [2, 4, 5, None, None] and rows[2][1] == prose(2)


def test_texts_are_shuffled_once(shuffling_spark, capsys):
    drop_near_duplicates(documents(shuffling_spark, ["a", "b"])).explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*row#", capsys.readouterr().out)) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_on_sample_data(spark, sample_dir):
    docs = collect_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    roots = reference_connected_components(fingerprints, 4)
    assert len(set(roots.values())) < len(set(fingerprints.values())) < len(docs)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert collect_tuples(queries.near_duplicates(spark, sample_dir)) == expected
