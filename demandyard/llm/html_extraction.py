"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

Each page is flattened into text blocks. A decision tree classifies each block as content or boilerplate using the
word counts and link densities of the block and its neighbours, plus a few features of its position on the page.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandyard.llm.columns import sanitize_text
from demandyard.llm.decision_tree import DecisionTree
from demandyard.llm.html_blocks import BlockFeatures, page_blocks
from demandyard.llm.html_examples import generate_example_pages
from demandyard.llm.workers import prepare_workers

MAX_DEPTH = 10
MIN_LEAF_BLOCKS = 8


def extract_main_text(
    pages: DataFrame, tree: DecisionTree | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full page, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed to a single space. Null, empty and
    boilerplate-only pages yield an empty string. Extraction is deterministic, and empty input yields empty output.
    All rows and columns are preserved, except that an existing ``text`` column is replaced. Does not shuffle.
    """
    prepare_workers(pages.sparkSession)
    tree = tree or default_tree()

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(extract_main_text_batch(htmls.to_pylist(), tree), pa.string())

    return pages.withColumn("text", extract_text_udf(sanitize_text(html_col)))


def fit_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    html_col: str = "html",
    text_col: str = "main_text",
) -> DecisionTree:
    """Train a tree on a sample of at most ``max_pages`` pages labelled with their main text, one block per line."""
    pages = labelled_pages.select(
        sanitize_text(html_col).alias("html"), sanitize_text(text_col).alias("text")
    )
    return _fit(pages.orderBy(F.xxhash64("html"), "text").head(max_pages))


@cache
def default_tree() -> DecisionTree:
    """Return the tree trained on the built-in synthetic pages."""
    return _fit(generate_example_pages())


def extract_main_text_batch(htmls: Iterable[str], tree: DecisionTree) -> list[str]:
    """Return the main text of each page, classifying the blocks of all pages in a single batch."""
    pages = list(map(page_blocks, htmls))
    predictions = iter(
        tree.predict(
            _build_feature_matrix(
                [block for _, features in pages for block in features]
            )
        ).tolist()
    )
    return [
        "\n".join(compress(texts, list(islice(predictions, len(texts)))))
        for texts, _ in pages
    ]


def _fit(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    blocks, labels = [], []
    for html, main_text in pages:
        texts, features = page_blocks(html)
        content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        blocks += features
        labels += [text in content_lines for text in texts]
    return DecisionTree.fit(
        _build_feature_matrix(blocks),
        np.array(labels, bool),
        MAX_DEPTH,
        MIN_LEAF_BLOCKS,
    )


def _build_feature_matrix(blocks: list[BlockFeatures]) -> np.ndarray:
    return np.array(blocks, np.float64).reshape(-1, len(BlockFeatures._fields))
