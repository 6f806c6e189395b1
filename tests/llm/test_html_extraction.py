"""Test the block parser on hand-written HTML and the block labeller on held-out pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from holdfast.llm import bilstm, html_extraction, html_features, queries
from holdfast.llm.html_blocks import extract_leaf_blocks
from holdfast.llm.html_examples import generate_synthetic_examples, label_by_markup
from holdfast.llm.inputs import read_table
from holdfast.session import create_small_df
from tests.llm.corpus import read_table_rows

# A synthetic article and three synthetic page layouts that embed it.
TITLE = "River levels fall after a dry spring"
PARAGRAPHS = [
    "The river stood lower this week than at any time since records began, and barges have had "
    "to carry half loads between the upper locks. Farmers along the valley say that their wells "
    "are failing too, and that the first cut of hay was the thinnest in many years.",
    "Nobody expects rain.",
    "The water board will meet on Monday to decide whether gardens may still be watered. Its "
    "chair said that the reservoirs hold enough for ninety days, but that it would be unwise to "
    "wait until they are empty before asking people to use less.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
NAV_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
READER_COMMENT = "<p>I have lived here for forty years and never saw the old ford dry before now.</p>"
PAGE_LAYOUTS = [
    f"""<header><h1>The Valley Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}
    <section id=comments><h2>Comments</h2><article>{READER_COMMENT}</article></section></article>
    <aside><h3>About us</h3>{READER_COMMENT}</aside></main><footer><p>Printed weekly.</p></footer>""",
    f"""<body class=has-sidebar><div id=cookieBanner>We use cookies. <button>OK</button></div>
    <div class=top-menu>{NAV_LINKS}</div><div class=row><div class=post-content>{ARTICLE}</div>
    <div class=ad-slot>Buy two rain barrels and get a third one free.</div>
    <form><p>Sign up for our letter.</p><input></form><div class=comment-list>{READER_COMMENT * 6}</div>""",
    f"""<div>{NAV_LINKS}</div><table><tr><td><div>Sections</div>{NAV_LINKS}<td><div>{ARTICLE}</div></table>
    <div>&copy; The Valley Post. <a href=/c>Contact</a></div>""",
]


def make_pages_df(spark, sources):
    rows = [
        {"page_id": n // 2 or None, "html": s, "text": "extra"}
        for n, s in enumerate(sources)
    ]
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )


def extract_article_text(source):
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return html_extraction.fit_block_labeller(read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#233;&nbsp;f", ["ab c d", "e &lt; é f"]),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>x<!-- <p>y -->z',
            ["xz"],
        ),
        ("<DIV title='a>b'>1 < 2</DIV></span></div>end<p", ["1 < 2", "end"]),
        (
            "<div hidden><p>a</div>b<span style='display: none'>c<span>d</span>e</span>f",
            ["bf"],
        ),
        ("<svg/>a<noscript><p>b</p></noscript>c<script>never closed", ["a", "c"]),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
    ],
    ids=["inline", "unseen", "malformed", "hidden", "embedded", "extreme"],
)
def test_extracts_visible_blocks(source, texts):
    assert [block.text for block in extract_leaf_blocks(source)] == texts


def test_label_by_markup_requires_one_unambiguous_article():
    _, labels = label_by_markup(
        extract_leaf_blocks(f"<article>{ARTICLE}</article>{READER_COMMENT}")
    )

    assert labels == [True] * 4 + [False]
    assert (
        label_by_markup(
            extract_leaf_blocks(
                f"<article>{ARTICLE}</article><article>{READER_COMMENT}"
            )
        )
        is None
    )
    assert label_by_markup(extract_leaf_blocks(ARTICLE)) is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in bilstm.init_weights(5, 4, 3, 1).items()
    }
    inputs = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.integers(0, 2, 9)

    def compute_loss(overrides):
        logits = bilstm.logits(weights | overrides, inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in bilstm.compute_gradients(
        weights, inputs, lengths, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)


def test_context_is_bidirectional_and_does_not_cross_pages():
    weights = bilstm.init_weights(5, 8, 3, 1)
    lengths = np.array([2, 5, 3])
    inputs = np.random.default_rng(1).normal(size=(10, 5))
    perturbed = inputs + (np.arange(10) == 4)[:, None]

    changed_mask = bilstm.logits(weights, inputs, lengths) != bilstm.logits(
        weights, perturbed, lengths
    )

    assert np.flatnonzero(changed_mask).tolist() == [2, 3, 4, 5, 6]


def test_extracts_main_text_from_unseen_sites_and_edge_case_pages(spark, labeller):
    long_page = (
        f"<nav>{NAV_LINKS}</nav><article>{f'<p>{PARAGRAPHS[0]}' * 5000}</article>"
    )
    sources = [
        *PAGE_LAYOUTS,
        PAGE_LAYOUTS[0],
        None,
        "",
        "<script>x</script>",
        f"<nav>{NAV_LINKS}</nav>",
        long_page,
    ]

    extracted = html_extraction.extract_main_text(
        make_pages_df(spark, sources), labeller
    ).collect()

    article = " ".join([TITLE, *PARAGRAPHS])
    assert [row.text for row in extracted[:-1]] == [article] * 4 + [""] * 4
    assert extracted[-1].n_kept == 5000
    assert all(row.n_chars == len(row.text) for row in extracted)


def test_accuracy_on_held_out_layouts(labeller):
    examples = generate_synthetic_examples(PARAGRAPHS * 20, count=300, seed=99)
    vectors, lengths = html_features.vectorize_blocks(
        [blocks for blocks, _ in examples]
    )

    predicted = bilstm.logits(labeller, vectors, lengths) > 0

    assert (
        np.mean(predicted == np.concatenate([labels for _, labels in examples])) > 0.97
    )


def test_extracts_main_text_from_sample_pages(spark, medium_dir, labeller):
    rows = read_table_rows(medium_dir, "pages", "page_id", "html")
    expected = {page_id: extract_article_text(source) for page_id, source in rows}
    held_out_df = html_extraction.extract_main_text(
        read_table(spark, medium_dir, "pages"), labeller
    )

    for extracted_df in (held_out_df, queries.main_texts(spark, medium_dir)):
        assert dict(extracted_df.select("page_id", "text").collect()) == expected


def test_empty_crawl(spark):
    labeller = html_extraction.fit_block_labeller(
        make_pages_df(spark, []), composed_pages=20
    )

    assert (
        html_extraction.extract_main_text(make_pages_df(spark, []), labeller).collect()
        == []
    )
