"""Build the block labeller's feature vectors from tag paths, hashed words and shape features."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from holdfast.llm.html_blocks import CUES, PATH_TAGS, PATH_WIDTH, Block, Element
from holdfast.llm.words import NON_ALPHANUMERIC, TokenizedTexts

_WORD_HASH_BUCKETS = 32
_NUM_SHAPE_FEATURES = 13
NUM_FEATURES = PATH_WIDTH + len(CUES) + _WORD_HASH_BUCKETS + _NUM_SHAPE_FEATURES

# Elements that structure their parent's text rather than act as layout containers.
_TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dd dt blockquote pre".split())


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return an ``(n_blocks, NUM_FEATURES)`` feature matrix and the block count of each page."""
    blocks = [block for page in pages for block in page]
    paths = np.array([block.element.path for block in blocks], np.int64)
    cues = np.array([block.element.cues for block in blocks], np.int64) >> len(
        PATH_TAGS
    )
    shape_features = [
        features for page in pages if page for features in _iter_shape_features(page)
    ]
    feature_groups = [
        paths[:, None] >> np.arange(PATH_WIDTH) & 1,
        cues[:, None] >> np.arange(len(CUES)) & 1,
        _hashed_term_frequencies(blocks),
        np.reshape(shape_features, (-1, _NUM_SHAPE_FEATURES)),
    ]
    return np.hstack(feature_groups, dtype=np.float32), np.array(
        [len(page) for page in pages], np.int64
    )


def _hashed_term_frequencies(blocks: Sequence[Block]) -> np.ndarray:
    words = TokenizedTexts([block.text.encode() for block in blocks], NON_ALPHANUMERIC)
    flat_indices = words.text_of * _WORD_HASH_BUCKETS + (
        words.hashes % _WORD_HASH_BUCKETS
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_HASH_BUCKETS)
    return counts.reshape(-1, _WORD_HASH_BUCKETS) / (words.counts[:, None] + 4)


def _iter_shape_features(blocks: Sequence[Block]) -> Iterator[tuple]:
    """Yield length, link density and layout features for each block of a page.

    These include the block's position relative to the container with the most non-link text.
    """
    containers = [_find_container(block.element) for block in blocks]
    non_link_chars = Counter()
    for block, container in zip(blocks, containers):
        non_link_chars[container] += len(block.text) * (1 - block.link_share)
    ((main_container, max_chars),), total_chars = (
        non_link_chars.most_common(1),
        non_link_chars.total() + 1,
    )
    block_counts = Counter(containers)
    for index, (block, container) in enumerate(zip(blocks, containers)):
        prev_container = containers[max(index - 1, 0)]
        yield (
            math.log(len(block.text)) / 2 - 2,
            block.link_share,
            block.text[-1] in ".!?",
            "©" in block.text,
            non_link_chars[container] / total_chars,
            non_link_chars[container] / (max_chars + 1),
            math.log(block_counts[container]) / 3,
            container is main_container,
            container.parent is main_container,
            container is main_container.parent
            or container.parent is main_container.parent,
            container is prev_container,
            math.tanh((container.depth - prev_container.depth) / 2),
            index / len(blocks),
        )


def _find_container(element: Element) -> Element:
    """Return a text element's enclosing layout container, searching at most four levels up."""
    for _ in range(4):
        if element.tag in _TEXT_TAGS:
            element = element.parent
    return element
