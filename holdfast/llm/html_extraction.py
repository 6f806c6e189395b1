"""Extract the main text of web pages with a recurrent block labeller.

Each page is represented as a sequence of text blocks. A bidirectional LSTM over their tag paths and
hashed words classifies each block using full-page context (based on Leonhardt et al., "Boilerplate
Removal using a Neural Sequence Labeling Model", 2020). The model is trained on a bounded sample and
its weights take about 100 kB. Extraction is a single pass over the pages with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from holdfast.llm import bilstm, html_features
from holdfast.llm.html_blocks import extract_leaf_blocks
from holdfast.llm.html_examples import (
    Example,
    generate_synthetic_examples,
    label_by_markup,
)
from holdfast.llm.staging import bounded_sample
from holdfast.llm.tasks import Columns, apply_text_udf, encode_utf8

SAMPLE_PAGES = 300
SYNTHETIC_PAGES = 2000
MAX_SAMPLE_PAGE_SIZE = 1 << 17

_EMBEDDING, _HIDDEN = 48, 24
_EPOCHS = 5
_SEED = 11


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = SYNTHETIC_PAGES,
) -> bilstm.Weights:
    """Train the labeller on an unlabelled, possibly empty crawl; see ``html_examples``.

    Collects up to ``sample_pages`` pages, sampled by hash from those of at most
    ``MAX_SAMPLE_PAGE_SIZE`` bytes. Their text is used to generate ``composed_pages`` additional
    synthetic pages.
    """
    eligible_pages = pages.select(encode_utf8("html")).filter(
        length("html").between(1, MAX_SAMPLE_PAGE_SIZE)
    )
    sample = bounded_sample(eligible_pages, "html", sample_pages).collect()
    parsed_pages = [
        extract_leaf_blocks(html.decode(errors="replace")) for (html,) in sample
    ]
    texts = [
        block.text
        for blocks in parsed_pages
        for block in blocks
        if not block.link_share
    ]
    markup_examples = [
        example for blocks in parsed_pages if (example := label_by_markup(blocks))
    ]
    return train_block_labeller(
        markup_examples + generate_synthetic_examples(texts, composed_pages, _SEED)
    )


def train_block_labeller(
    examples: Sequence[Example], epochs: int = _EPOCHS
) -> bilstm.Weights:
    """Train on per-page ``(blocks, labels)`` pairs, where True marks article content."""
    features, lengths = html_features.vectorize_blocks(
        [blocks for blocks, _ in examples]
    )
    labels = np.array([label for _, labels in examples for label in labels], np.float32)
    weights = bilstm.init_weights(
        html_features.NUM_FEATURES, _EMBEDDING, _HIDDEN, _SEED
    )
    return bilstm.train(weights, features, lengths, labels, epochs, _SEED)


def extract_main_text(pages: DataFrame, weights: bilstm.Weights) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars``, ``n_blocks`` and ``n_kept`` per row.

    ``text`` is the article's blocks in document order, joined by single spaces. It is empty if
    ``html`` is null or empty, or if the page has no article. Every block is classified; long pages
    are not truncated.
    """

    def extract_batch(html_pages: list[bytes]) -> Columns:
        parsed_pages = [
            extract_leaf_blocks(html.decode(errors="replace")) for html in html_pages
        ]
        features, lengths = html_features.vectorize_blocks(parsed_pages)
        labels = np.split(
            bilstm.logits(weights, features, lengths) > 0, np.cumsum(lengths)[:-1]
        )
        content_blocks = [
            [block.text for block in compress(*page)]
            for page in zip(parsed_pages, labels)
        ]
        texts = [" ".join(blocks) for blocks in content_blocks]
        return {
            "text": texts,
            "n_chars": [len(text) for text in texts],
            "n_blocks": lengths,
            "n_kept": [len(blocks) for blocks in content_blocks],
        }

    schema = "text string, n_chars bigint, n_blocks bigint, n_kept bigint"
    extracted = apply_text_udf(
        pages.sparkSession, lambda: extract_batch, schema, "html"
    ).alias("extracted")
    return pages.select("page_id", "url", extracted).select(
        "page_id", "url", "extracted.*"
    )
