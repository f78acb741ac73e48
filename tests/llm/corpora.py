"""Builders for small test corpora. All text is synthetic, including the toxic and low-quality samples."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.operators.frames import literal_dataframe

SYLLABLES = "ta re mi lo su an el or ké ni".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
INSULTS = ["dolt", "nitwit", "dunce", "oaf", "ninny"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "a\x00b \x1c c d e\u0085f",
    "ÉCOLE İstanbul K ß 商店 👩‍👩‍👧 é",
    "it's   they'll\n\n\n  I'M x'd 12,345.6 <|endoftext|>\r\n",
    "x" * 20_000,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, twenty words per line, with higher weights for shorter words."""
    rng = Random(seed)
    sampled_words = rng.choices(
        WORDS, [1 / (rank + 10) for rank in range(len(WORDS))], k=words
    )
    return "\n".join(
        " ".join(sampled_words[i : i + 20]).capitalize() + "."
        for i in range(0, words, 20)
    )


def insulting(seed: int, words: int = 120) -> str:
    """Generate prose with three insults inserted at random positions."""
    rng = Random(seed)
    tokens = prose(seed, words).split(" ")
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text with excess symbols, all caps or repeated words."""
    corrupt = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 12),
    ][seed % 3]
    return " ".join(map(corrupt, prose(seed, words).split()))


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "web"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` rows."""
    return literal_dataframe(spark, rows, "doc_id long, text string, source string")


def with_conflicting_columns(df: DataFrame, columns: str) -> DataFrame:
    """Add the space-separated ``columns``, plus columns whose names commonly collide or need quoting."""
    return df.withColumns(
        {
            name: F.lit("own")
            for name in [*columns.split(), "row", "result", "id", "a.b"]
        }
    )
