"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import os
import struct
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from demandyard.llm import bpe, queries
from demandyard.operators.frames import literal_dataframe
from tests.comparing import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    prose,
    with_conflicting_columns,
)

# The vocabulary's pre-tokenization regex.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "   \n\t\r\x0b\x1c\x85\xa0 　'sdltreaA1٣.,-é商👩́", max_size=30
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text() | st.none(), max_size=8))
def test_batch_encoding_matches_reference_and_round_trips(
    vocabulary, expected_ids, texts
):
    encoded = vocabulary.encode(pa.array(texts, pa.string()), with_offsets=True)
    for text, tokens in zip(texts, encoded.to_pylist(), strict=True):
        assert tokens["token_ids"] == expected_ids(text)
        spans = list(zip(tokens["token_starts"], tokens["token_ends"]))
        assert spans == vocabulary.tokenizer.encode(text or "").offsets
    assert vocabulary.decode(encoded.field("token_ids")).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_encoding_matches_reference_across_unicode_range(vocabulary, expected_ids):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 97) if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    assert vocabulary.encode(pa.array(texts), False).field(
        "token_ids"
    ).to_pylist() == list(map(expected_ids, texts))


def test_fragment_cache_eviction_does_not_change_encoding(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_FRAGMENTS", 10)
    for seed in range(3):
        assert vocabulary.encode(pa.array([prose(seed)]), False)[0][
            "token_ids"
        ].as_py() == expected_ids(prose(seed))


def test_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, vocabulary, expected_ids
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), "same", "same"]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text, None) for text in texts]),
        "Token_Ids decoded_bytes",
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).toArrow().to_pylist()
    assert [row["token_ids"] for row in rows] == list(map(expected_ids, texts))
    assert [row["decoded_text"] for row in rows] == [text or "" for text in texts]
    assert {row["result"] for row in rows} == {"own"}


def test_decode_handles_partial_characters_and_unknown_ids(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a\U0001f9ec")
    assert len(ids) > 2
    sequences = [ids[:2], ids[2:], [ids[0], -1, None, 10**6], None]
    decoded = bpe.decode(
        literal_dataframe(spark, enumerate(sequences), "n int, token_ids array<int>"),
        vocabulary,
    )
    head, tail, unknown, missing = collect_tuples(
        decoded, "n decoded_bytes decoded_text"
    )
    assert (head[1] + tail[1]).decode() == "a\U0001f9ec" and head[2] == "a�"
    assert unknown[2] == "a" + "�" * 3 and missing[1:] == (b"", "")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="each single byte"):
        bpe.ByteBpe.from_ranks({b"a": 0})


def test_sample_digests_match_reference(spark, sample_dir, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
            len(text),
        )

    docs = collect_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id text"
    )
    assert collect_tuples(queries.token_round_trip(spark, sample_dir)) == [
        compute_digests(*doc) for doc in docs
    ]
