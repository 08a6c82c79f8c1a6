import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflift.llm.decision_tree import Split, predict_label, fit_tree
from shelflift.llm.extraction import (
    load_builtin_examples,
    default_block_tree,
    extract_main_text,
    main_text,
    train_block_tree,
)
from shelflift.llm.html_blocks import extract_text_blocks
from shelflift.llm.queries import html_extraction, read_table
from shelflift.session import create_local_dataframe
from tests.llm.corpus import sorted_rows, random_text, with_clashing_columns

# All pages defined here are synthetic.
FIRST = random_text(45, 1)
SECOND = random_text(30, 2)
NOISE = random_text(50, 3)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MENU_HTML = "<ul>" + '<li><a href="/">Some section</a>' * 4 + "</ul>"
HTML_FUZZ_TOKENS = "< > </ <![ <! <p> </p> <a> <li> </html> <nav> <br/> <script> &# 99 ; x = \0 '".split(
    " "
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><aside>{NOISE}</aside>",
    "comments": f'<article>{ARTICLE_HTML}<section id="readerComments"><article><p>{NOISE}</article></section></article>',
    "named boxes": f'<div class="cookie-notice">{NOISE}</div><div>{ARTICLE_HTML}</div><div id="sidebar"><p>{NOISE}</div>',
    "unnamed neighbours": f"<div>{NOISE}</div><article>{ARTICLE_HTML}</article><div><h2>More</h2><p>{NOISE}</p></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{MENU_HTML}</table><p>Visitors: 12",
    "misleading wrapper": f'<form><div class="has-sidebar">{ARTICLE_HTML}<div class="sidebar">{NOISE}</div></div></form>',
    "unclosed advert": f'<article><p class="ad">{NOISE}{ARTICLE_HTML}<form><label>Name</label><input></form><footer>{NOISE}',
    "hidden": f'<title>{NOISE}</title><script>x = "</p>{NOISE}"</script>{ARTICLE_HTML}<p style="display: none">{NOISE}</p>',
    "meaningless names": f'<div class="c1">{NOISE}</div><div class="c2">{ARTICLE_HTML}</div><div><p>{NOISE}<p>{NOISE}</div>',
    "teaser as article": f"{MENU_HTML}<div>{ARTICLE_HTML}</div><article>A short teaser.</article>",
    "title in a header": f"<main><article><header>{ARTICLE_HTML.replace('</h1>', '</h1>By me</header>')}</article>{NOISE}",
    "link list inside": f"<article>{ARTICLE_HTML}{MENU_HTML}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(LAYOUTS[layout], default_block_tree())
        == f"The title\n{FIRST}\nYes.\n{SECOND}"
    )


def test_blocks_are_decoded_and_include_neighbour_features():
    page = "<p> Fish &amp;\n\t<b>ch</b>ips&nbsp;&#x263A;<!-- no --><br>see <a>this &lt;b&gt;</a> page<p> "
    blocks = extract_text_blocks(page)
    assert [text for text, _ in blocks] == ["Fish & chips ☺", "see this <b> page"]
    assert [features[:6] for _, features in blocks] == [
        (4, 0, 0, 0, 4, 0.5),
        (4, 0.5, 4, 0, 0, 0),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_malformed_html_yields_non_empty_normalized_blocks(tokens):
    assert all(
        text and text == " ".join(text.split())
        for text, _ in extract_text_blocks("".join(tokens))
    )


def test_tree_splits_at_midpoint_and_fits_training_data():
    features = np.array([[1, 5], [2, 5], [8, 5], [9, 5]])
    assert fit_tree(features, np.array([False, False, True, True]), 3, 1) == Split(
        0, 5, False, True
    )
    assert (
        np.mean(
            [
                predict_label(default_block_tree(), block) == is_main
                for block, is_main in load_builtin_examples()
            ]
        )
        > 0.95
    )


def test_trained_tree_generalizes_to_unseen_pages(spark):
    def make_page(seed):
        body = random_text(30 + seed, seed)
        return (
            f"<article><h1>Heading {seed}</h1><p>{body}<p>Posted by author{seed}</article>",
            body,
        )

    tree = train_block_tree(
        create_local_dataframe(
            spark,
            [*map(make_page, range(9)), (None, None)],
            "html string, main_text string",
        )
    )
    assert all(
        main_text(make_page(seed)[0], tree) == make_page(seed)[1]
        for seed in range(20, 30)
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "\n".join(random_text(20, seed) for seed in range(3000))
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
        (f"&#{'9' * 5000};", "\ufffd"),
    ]
    cases.append(
        ("<article>" + "<div>" * 5000 + long_text.replace("\n", "<p>"), long_text)
    )
    rows = [(None, page, "old") for page, _ in cases]
    pages = with_clashing_columns(
        create_local_dataframe(spark, rows, "url string, html string, text string")
    )
    assert sorted_rows(
        extract_main_text(pages).select("html", "text").collect()
    ) == sorted_rows(cases)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_html_extraction_returns_every_sample_article(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted_rows(html_extraction(spark, medium_dir).collect()) == sorted_rows(
        expected
    )
