"""Test main text extraction on handwritten and unseen synthetic pages, and decoding against brute force. All pages are fictional."""

import html
import itertools
import re
from pathlib import Path
from random import Random

import pandas as pd
import pytest

from flatstar.llm import queries
from flatstar.llm.pages.dom import parse_pages
from flatstar.llm.pages.examples import SyntheticPageGenerator, generate_synthetic_pages
from flatstar.llm.pages.extraction import (
    decode,
    extract_main_text,
    fit_page_model,
    predict_main_texts,
)
from tests.llm.corpus import table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
TITLE = "The harbour reopens"
FIRST_PARAGRAPH = "After two years of repairs, the old harbour took in its first ships on Monday, to the relief of the town."
SECOND_PARAGRAPH = "The mayor, who had promised the work for last spring, said that the delay had been worth it."
UNRELATED_PARAGRAPH = "This has nothing to do with the harbour, although it is a sentence of much the same length and manner."
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article><p>{UNRELATED_PARAGRAPH}</p><p>{UNRELATED_PARAGRAPH}</p></article></section></main>
        <aside><p>{UNRELATED_PARAGRAPH}</p></aside><footer><p>{UNRELATED_PARAGRAPH}</p></footer>""",
    "classes": f"""<div class="cookieNotice">{UNRELATED_PARAGRAPH}</div><div id="menu">{NAV_LINKS_HTML}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</p></div></div><div id="foot">{UNRELATED_PARAGRAPH}</div>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1><p class="byline">By Ann Other</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{UNRELATED_PARAGRAPH}</p></div><p>{SECOND_PARAGRAPH}</p><form><p>{UNRELATED_PARAGRAPH}</p><input></form>
        <div class="comments">{f'<div class="comment"><p>{UNRELATED_PARAGRAPH}</p></div>' * 9}</div></article>""",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>&copy; Daily</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr></table>",
    "bare": ARTICLE_HTML,
    "all in a form": f'<form><div class="nav">{NAV_LINKS_HTML}</div><div id="content">{ARTICLE_HTML}</div></form>',
    "long thread": f'<div class="entry">{ARTICLE_HTML}</div><ol class="commentlist">{f"<li><p>{UNRELATED_PARAGRAPH} {UNRELATED_PARAGRAPH}" * 12}</ol>',
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section><h2>Views</h2>{f'<div><p>{UNRELATED_PARAGRAPH}</div>' * 5}</section>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_page_model(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>f &amp; &#x41;&nbsp;&lt;i&gt;",
            ["a bc d e", "f & A <i>"],
        ),
        (
            '<title>t</title><script>var s = "<p>x<!--";</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div>a<div hidden><p>b</div>c<i style="display: none">d</i></div></span></p>e',
            ["a", "c", "e"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><![odd]>d<a href='cut off",
            ["a", "b", "c", "d"],
        ),
        ("a &#" + "9" * 5000 + "; <!-- never closed <p>b", ["a �"]),
    ],
    ids=["inline", "raw text", "hidden", "broken", "unfinished"],
)
def test_parses_text_blocks(markup, blocks):
    assert list(filter(None, parse_pages([markup]).texts)) == blocks


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labels(seed):
    rng = Random(seed)
    parents = [0, *(rng.randrange(node) for node in range(1, 9))]
    log_odds = [rng.gauss(0, 1) for _ in parents]
    masks = itertools.product([False, True], repeat=len(parents))
    consistent_masks = (
        mask
        for mask in masks
        if all(mask[parent] for parent in itertools.compress(parents, mask))
    )
    assert tuple(decode(parents, log_odds)) == max(
        consistent_masks, key=lambda mask: sum(itertools.compress(log_odds, mask))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_precision_and_recall_on_unseen_synthetic_pages(model):
    pages, texts = zip(
        *(
            SyntheticPageGenerator(Random(seed)).page()
            for seed in range(100_000, 100_300)
        )
    )
    predicted, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(page_texts)
            for block in text.split("\n\n")
        }
        for page_texts in (predict_main_texts(pages, model), texts)
    )
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_html = (
        f"<article><h1>{TITLE}</h1>{f'<p>{FIRST_PARAGRAPH}</p>' * 12_000}</article>"
    )
    nested_html = f"{'<div>' * 5000}<article>{ARTICLE_HTML}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (3, "u", long_html),
        *[(4, None, nested_html)] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "text"), model
    )
    assert result_df.columns == ["page_id", "url", "text", "odd.name"]
    expected = [
        "",
        "",
        "",
        "\n\n".join([TITLE, *[FIRST_PARAGRAPH] * 12_000]),
        *[f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"] * 2,
    ]
    assert [row.text for row in result_df.orderBy("page_id").collect()] == expected


def test_empty_tables(spark, model):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_page_model(generate_synthetic_pages(spark, 0))


def test_extracts_articles_from_sample_pages(spark, data_dir):
    result_pdf = queries.page_texts(spark, data_dir).toPandas()
    for row in result_pdf.merge(
        pd.read_parquet(Path(data_dir, "pages.parquet"))
    ).itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>", article)
        )
        assert row.text == "\n\n".join(
            " ".join(block) for block in blocks if block
        ) and row.n_chars == len(row.text)
