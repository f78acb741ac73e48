"""Per-document statistics that indicate low quality: few words, many symbols, duplicate lines and repeated n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandyard.llm.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
NGRAM_SIZE = 3


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of five document-level ``counts`` and ``line_words``, the word count of each line.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by any repeated trigram.
    ``text`` must not be null.
    """
    lines = F.split(text, "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                non_blank_lines,
                lambda items: F.size(items) - F.size(F.array_distinct(items)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > NGRAM_SIZE, _count_repeated_ngram_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def build_statistics(words_by_line: Column) -> Column:
        line_word_counts = F.transform(words_by_line, F.size).alias("line_words")
        return F.struct(
            let(F.flatten(words_by_line), build_counts).alias("counts"),
            line_word_counts,
        )

    return let(
        F.transform(
            lines, lambda line: F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
        ),
        build_statistics,
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n) time, by sorting so that equal n-grams are adjacent.

    Integers sort much faster than strings, so each n-gram is first packed into a long with a short hash in the high
    bits and its start index in the low bits. Only n-grams that share a hash are then sorted by their text.
    """

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(NGRAM_SIZE))
        )

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(get_ngram(start).alias("phrase"), start.alias("start"))

    starts = F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.crc32(get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = F.transform(
        _find_duplicates(packed_keys, lambda packed_key: F.shiftright(packed_key, 32)),
        unpack_ngram,
    )
    return let(
        F.sort_array(
            _find_duplicates(candidates, lambda candidate: candidate["phrase"])["start"]
        ),
        _count_covered_words,
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. The items' natural sort order must be by key first."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        pair_starts = F.sequence(
            F.lit(0), F.greatest(F.size(sorted_items) - 2, F.lit(0))
        )
        match_starts = F.filter(
            pair_starts,
            lambda i: key(F.get(sorted_items, i)) == key(F.get(sorted_items, i + 1)),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(match_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(duplicate_indices, lambda i: sorted_items[i])

    return let(F.sort_array(items), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(NGRAM_SIZE)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
