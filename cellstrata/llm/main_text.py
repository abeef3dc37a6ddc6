"""Main text extraction for web pages, using a decision tree to classify flat text blocks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.llm.batches import map_sub_batches
from cellstrata.llm.block_features import BlockFeatures, extract_block_features
from cellstrata.llm.decision_tree import Tree, fit_tree, predict
from cellstrata.llm.html_blocks import parse_page
from cellstrata.llm.labelled_pages import generate_labelled_pages


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the article's blocks in page order, one per line.

    The default classifier is trained on the output of :func:`generate_labelled_pages`. The text is empty if a page
    is null, is empty or has no article. Rows are processed independently. Other columns are preserved, except for
    an existing ``text`` column.
    """
    tree = (
        fit_classifier(generate_labelled_pages()) if classifier is None else classifier
    )

    def extract_batch(batch: pa.Array) -> list:
        raw_pages = batch.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            [
                extract_page_text(raw_page.decode(errors="replace"), tree)
                for raw_page in raw_pages
            ]
        ]

    return map_sub_batches(pages, ["html"], extract_batch, "text string")


def train_classifier(labelled_pages: DataFrame, max_pages: int = 2_000) -> Tree:
    """Fit a decision tree on up to ``max_pages`` rows of ``html`` and ground-truth ``text``, sampled by hash."""
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
    )
    return fit_classifier(sample.collect())


def fit_classifier(
    examples: Iterable[tuple[str, str]], max_depth: int = 9, min_leaf: int = 5
) -> Tree:
    """Fit a block classifier, labelling a block as content if it matches a line of its page's main text."""
    features, labels = [], []
    for html, text in examples:
        page, content_lines = parse_page(html), set(text.split("\n"))
        features += extract_block_features(page)
        labels += [block.text in content_lines for block in page.blocks]
    feature_matrix = np.array(features, float).reshape(-1, len(BlockFeatures._fields))
    return fit_tree(feature_matrix, np.array(labels, bool), max_depth, min_leaf)


def extract_page_text(html: str, classifier: Tree) -> str:
    page = parse_page(html)
    blocks_with_features = zip(page.blocks, extract_block_features(page), strict=True)
    return "\n".join(
        block.text
        for block, features in blocks_with_features
        if predict(classifier, features)
    )
