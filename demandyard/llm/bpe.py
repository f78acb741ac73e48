"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library operates on characters, so a lookup table maps each of the 256 bytes to a printable character. Decoding
inverts the mapping and concatenates all token bytes before decoding UTF-8, since a token may end mid-character.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping
from functools import cache, cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from demandyard.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lists,
    lengths_to_offsets,
)
from demandyard.llm.columns import sanitize_text, with_struct_fields
from demandyard.llm.workers import prepare_workers

# Limits of the per-worker token ID cache: approximate entry count and maximum fragment length in characters.
REMEMBERED_FRAGMENTS = 500_000
_REMEMBERED_LENGTH = 32
_FRAGMENTS_PER_CALL = 512
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_to_unicode_table() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all other bytes to consecutive code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


CHARACTER_OF_BYTE = _build_byte_to_unicode_table()
BYTE_OF_CHARACTER = {
    character: byte for byte, character in enumerate(CHARACTER_OF_BYTE)
}

_IS_BLANK = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# Bytes that cannot start a whitespace character. All non-ASCII whitespace starts with one of four lead bytes.
_BEGINS_VISIBLE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class ByteBpe:
    """A byte-level BPE tokenizer with GPT-2 pre-tokenization and no special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._remembered: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return ByteBpe, (self._definition,)

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteBpe:
        """Build a tokenizer that always merges the adjacent pair whose concatenated bytes have the lowest rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (_token_to_unicode(split[0]), _token_to_unicode(split[1]))
            for split in splits
            if len(split) == 2
        ]
        vocabulary = {_token_to_unicode(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because Spark gives each task one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array, with_offsets: bool) -> pa.StructArray:
        """Return the token IDs of each text and, optionally, each token's character offsets."""
        data, text_offsets = flatten_bytes(texts)
        fragments = unflatten_bytes(
            data, _find_fragment_offsets(data, text_offsets)
        ).dictionary_encode()
        ids_by_fragment = self._ids_of(
            fragments.dictionary.cast(pa.large_string()).to_numpy(False).tolist()
        )
        ids = flatten_bytes(ids_by_fragment.take(fragments.indices))[0].view(np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._byte_counts[ids]), text_offsets
        )
        fields = {"token_ids": ids}
        if with_offsets:
            fields["token_starts"], fields["token_ends"] = self._character_spans(
                ids, offsets
            )
        return pa.StructArray.from_arrays(
            [lists(offsets, values) for values in fields.values()], list(fields)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        unk_id = len(self._token_bytes) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, token_offsets = flatten_bytes(
            self._token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return unflatten_bytes(data, token_offsets[offsets]).cast(pa.binary())

    def round_trip(self, texts: pa.Array, with_offsets: bool) -> pa.StructArray:
        """Return the ``encode`` fields, followed by the packed token IDs and the decoded bytes."""
        encoded = self.encode(texts, with_offsets)
        ids = encoded.field("token_ids")
        packed = unflatten_bytes(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        ).cast(pa.binary())
        names = [*encoded.type.names, "packed_ids", "decoded_bytes"]
        return pa.StructArray.from_arrays(
            [*encoded.flatten(), packed, self.decode(ids)], names
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by ID, with a final replacement entry for unknown IDs."""
        vocabulary = self.tokenizer.get_vocab()
        tokens = [_REPLACEMENT] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            tokens[token_id] = bytes(map(BYTE_OF_CHARACTER.get, token))
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        return np.diff(flatten_bytes(self._token_bytes)[1])

    def _character_spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, token_offsets = flatten_bytes(self._token_bytes)
        is_continuation = (data & 0xC0) == 0x80
        lead_byte_counts = np.diff(lengths_to_offsets(~is_continuation)[token_offsets])[
            ids
        ]
        char_offsets = lengths_to_offsets(lead_byte_counts)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[offsets[:-1]], np.diff(offsets)
        )
        starts = ends - lead_byte_counts - is_continuation[token_offsets[:-1]][ids]
        return starts.astype(np.int32), ends.astype(np.int32)

    def _ids_of(self, fragments: list[str]) -> pa.Array:
        """Return each fragment's token IDs as packed 32-bit integers, tokenizing only cache misses."""
        if len(self._remembered) > REMEMBERED_FRAGMENTS:
            self._remembered.clear()
        packed = list(map(self._remembered.get, fragments))
        for miss_indices in batched(
            [i for i, ids in enumerate(packed) if ids is None], _FRAGMENTS_PER_CALL
        ):
            misses = [fragments[i] for i in miss_indices]
            [encoding] = self.tokenizer.encode_batch_fast(
                [misses], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            offsets = np.searchsorted(
                lengths_to_offsets(self._byte_counts[ids]),
                flatten_bytes(pa.array(misses))[1],
            )
            for i, fragment, id_bytes in zip(
                miss_indices, misses, unflatten_bytes(ids, 4 * offsets).to_numpy(False)
            ):
                packed[i] = id_bytes
                if len(fragment) <= _REMEMBERED_LENGTH:
                    self._remembered[fragment] = id_bytes
        return pa.array(packed, pa.large_binary())


@cache
def read_ranks(path: str) -> ByteBpe:
    """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return ByteBpe.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def encode(
    docs: DataFrame,
    vocabulary: ByteBpe,
    text_col: str = "text",
    with_offsets: bool = True,
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation or special tokens. Null or empty text yields no tokens.

    With offsets, ``token_starts`` and ``token_ends`` give each token's zero-based, end-exclusive code point span.
    A character split across tokens is included in each of their spans. Encoding is deterministic, accepts empty input
    and requires no shuffle. All rows and columns are preserved, except that columns with these names are replaced.
    """
    return _with_tokens(docs, vocabulary, ByteBpe.encode, text_col, with_offsets)


def round_trip(
    docs: DataFrame,
    vocabulary: ByteBpe,
    text_col: str = "text",
    with_offsets: bool = True,
) -> DataFrame:
    """Encode and decode in a single pass, using one Python worker per task instead of two.

    Adds the ``encode`` columns, ``packed_ids`` (the IDs as little-endian 32-bit integers for training data loaders)
    and ``decoded_bytes`` (the result of decoding the IDs).
    """
    extra_fields = "packed_ids binary", "decoded_bytes binary"
    return _with_tokens(
        docs, vocabulary, ByteBpe.round_trip, text_col, with_offsets, *extra_fields
    )


def decode(
    rows: DataFrame, vocabulary: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token IDs, adding ``decoded_bytes`` (the exact bytes) and ``decoded_text``.

    Null lists are treated as empty, and null or unknown IDs decode to U+FFFD. If a list starts or ends mid-character,
    the partial sequence is preserved in the bytes and replaced with U+FFFD in the text.
    """
    prepare_workers(rows.sparkSession)
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    decoded_df = rows.withColumn("decoded_bytes", decode_tokens(ids_col))
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def _with_tokens(
    docs: DataFrame,
    vocabulary: ByteBpe,
    encode_fn: Callable[[ByteBpe, pa.Array, bool], pa.StructArray],
    text_col: str,
    with_offsets: bool,
    *extra_fields: str,
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = (
        ["token_ids", "token_starts", "token_ends"] if with_offsets else ["token_ids"]
    )

    @F.arrow_udf(", ".join([*(f"{name} array<int>" for name in names), *extra_fields]))
    def tokenize(texts: pa.Array) -> pa.Array:
        return encode_fn(broadcast_vocab.value, texts, with_offsets)

    return with_struct_fields(docs, tokenize(sanitize_text(text_col)))


def _token_to_unicode(token: bytes) -> str:
    return "".join(CHARACTER_OF_BYTE[byte] for byte in token)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the final pair merged to form ``token``, or more parts if merging by rank cannot produce it.

    Merges within a token are independent of the surrounding text, so no other pair can form it.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merges = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not merges:
            break
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _find_fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split texts into independently encodable fragments, so they can be deduplicated.

    The pre-tokenizer always splits before the last whitespace character of a run, after it unless it is a space, and
    between an ASCII alphanumeric and any other ASCII character. Remaining boundaries are left to the tokenizer.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_last_whitespace = _IS_BLANK[data[:-1]] & _BEGINS_VISIBLE[data[1:]]
    is_alnum = _IS_ALPHANUMERIC[data]
    is_split[1:-1] = (is_last_whitespace & (data[:-1] != 32)) | (
        is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 128)
    )
    is_split[:-2] |= is_last_whitespace
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
