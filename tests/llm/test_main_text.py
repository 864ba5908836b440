"""All pages in this module, including their user comments, are synthetic test data."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalsift.llm import plans, tree_model
from signalsift.llm.main_text import extract_main_text, fit_content_model
from signalsift.llm.page_layouts import generate_page, generate_pages
from signalsift.llm.page_trees import parse_page
from signalsift.llm.tree_model import NUM_FEATURES, NUM_STATES, Forest
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, PROSE
from tests.support import create_df

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
BODY = f"<p>{PROSE}</p><p>Short.</p><h2>Later</h2><p>{PROSE} See <a href=x>this</a>. {PROSE}</p>"
ARTICLE_HTML = f"<h1>A fox</h1>{BODY}"
EXPECTED_TEXT = f"A fox\n{PROSE}\nShort.\nLater\n{PROSE} See this. {PROSE}"
COMMENT_TEXT = (
    "I really do not think that any of this is true, and here is a long explanation of why not. "
    * 4
)
COOKIE_NOTICE = (
    "We use cookies to make this site work. By staying here you agree to that."
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{COMMENT_TEXT}</aside><footer>{COOKIE_NOTICE}</footer>",
    "named": f'<div id="topNav">{MENU}</div><div class="cookie-bar">{COOKIE_NOTICE}</div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div id="comments">{f"<div class=comment><p>{COMMENT_TEXT}</p></div>" * 200}</div>',
    "unnamed": f"<div>{MENU}</div><div>{COOKIE_NOTICE}</div><div><div>{ARTICLE_HTML}</div><div>{MENU}</div></div><div>(c) Site</div>",
    "unnamed comments": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>"
    f"{f'<div class=x7><div>Sam</div><p>{COMMENT_TEXT}</p></div>' * 3}</div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td colspan=2>{COOKIE_NOTICE}</table>",
    "inside": f'<article><header><h1>A fox</h1></header><div class="ad-slot">{COOKIE_NOTICE}</div>{BODY}<div>{MENU}</div>'
    f'<form><p>{COOKIE_NOTICE}</p><input></form><section class="comments"><article><p>{COMMENT_TEXT}</article></section></article>',
    "wrapped": f'<form><div class="page has-sidebar"><nav>{MENU}</nav><div class="entry tag-ads">{ARTICLE_HTML}</div></form>',
    "bare": f"<body>{MENU}{ARTICLE_HTML}<footer>{COOKIE_NOTICE}</footer>",
    "line breaks": f"<div>{MENU}</div><div>{'<br>'.join(EXPECTED_TEXT.splitlines())}</div><div class=foot>{COOKIE_NOTICE}</div>",
    "alone": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_content_model(generate_pages(spark))


def extract_texts(spark, weights, pages):
    return [
        row.text
        for row in extract_main_text(
            create_df(spark, {"html": list(pages)}), weights
        ).collect()
    ]


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(8)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = Forest(parent, depth, rng.integers(0, 3, 7), rng.integers(0, 5, (7, 2)))
    weights = rng.normal(size=tree_model.WEIGHTS_SHAPE)
    states = np.array(list(product(range(NUM_STATES), repeat=7)))
    parent_states = np.where(parent < 0, 0, states[:, parent])

    def compute_log_probs(weights):
        scores = weights[forest.features, states[:, :, None]].sum(axis=(1, 2))
        scores += weights[
            NUM_FEATURES + forest.edge_kind * NUM_STATES + parent_states, states
        ].sum(axis=1)
        return scores - np.log(np.exp(scores).sum())

    expected = np.zeros((7, NUM_STATES, NUM_STATES))
    np.add.at(
        expected,
        (np.arange(7), parent_states, states),
        np.exp(compute_log_probs(weights))[:, None],
    )
    assert np.allclose(tree_model.pair_marginals(forest, weights), expected)
    perturbation = 1e-6 * rng.normal(size=weights.shape)
    central_difference = (
        compute_log_probs(weights + perturbation)
        - compute_log_probs(weights - perturbation)
    )[777] / 2
    assert (
        tree_model.likelihood_gradient(forest, states[777], weights) * perturbation
    ).sum() == pytest.approx(central_difference)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a&amp;lt; &#x1F600;&eacute;\n\t <b>b</b>c<br>d</p>",
            ["a&lt; 😀é bc", "d"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><STYLE>p{}</STYLE><!-- <p>no -->yes',
            ["yes"],
        ),
        ("<p><b>1<br><p>2</b></i></div><ul><li>3<li>4</ul>5<hr>6", list("123456")),
        (
            '<p title="a > b">1 < 2 <3</p><svg/><p hidden>no<p>on<i style="display: none">no</i>',
            ["1 < 2 <3", "on"],
        ),
        (
            '<p title="the hidden valley">seen <button><div>no</div></button>too<script>cut off',
            ["seen too"],
        ),
        ("<div>" * 20_000 + "deep<a href='", ["deep"]),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


def test_extracts_same_article_from_handwritten_layouts(spark, weights):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, weights, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


def test_empty_article_yields_no_text_and_long_article_is_not_truncated(spark, weights):
    page_template = f"<nav>{MENU}</nav><div class=ad>{COOKIE_NOTICE}</div><article>{{}}</article><footer><p>{COOKIE_NOTICE}</footer>"
    pages = [page_template.format(""), page_template.format(f"<p>{PROSE}" * 20_000)]
    assert extract_texts(spark, weights, pages) == ["", "\n".join([PROSE] * 20_000)]


def test_extraction_is_accurate_on_held_out_layouts(spark, weights):
    pages = [generate_page(seed) for seed in range(10_000, 10_400)]
    texts = extract_texts(spark, weights, (page["html"] for page in pages))
    actual, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(page_texts)
            for block in text.split("\n")
        }
        for page_texts in (texts, [page["text"] for page in pages])
    )
    assert len(actual & expected) / len(actual | expected) > 0.98


def test_model_learns_from_training_labels(spark):
    pages = [f"<aside>note {n}</aside><article><p>{PROSE}</article>" for n in range(60)]
    labelled_df = create_df(
        spark, {"html": pages[1:], "text": [f"note {n}" for n in range(1, 60)]}
    )
    assert extract_texts(spark, fit_content_model(labelled_df, mixes=2), pages[:1]) == [
        "note 0"
    ]


def test_extracts_articles_from_stored_pages(spark, medium_data):
    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    for row, page in zip(
        sorted(plans.page_texts(spark, medium_data).collect()), pages, strict=True
    ):
        parts = re.split(
            "</h1>|<p>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        assert row[:4] == (page["page_id"], page["url"], text, len(text))


def test_extracts_text_for_every_edge_case_row(odd_documents, no_documents, weights):
    rows = extract_main_text(odd_documents, weights, html_col="text").collect()
    assert [row.doc_id for row in rows] == [row["doc_id"] for row in EDGE_CASE_ROWS]
    assert [row.text for row in rows[3:6]] == [""] * 3 and rows[0].text == PROSE
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"theirs"}
    assert extract_main_text(no_documents, weights, html_col="text").collect() == []
