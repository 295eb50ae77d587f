"""Tests for HTML main-content extraction. Pages are synthetic, some intentionally malformed."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import html_extraction
from shelfcast.llm.page_examples import example_pages
from shelfcast.sources.scratch import create_literal_table
from tests.llm.corpora import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 150)
STORY = f"<h1>Title</h1>\n<p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Title\n\n{FIRST}\n\n{SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Other page</a>" * 8 + "</ul>"

PAGES = {
    "semantic": (
        f"<title>{OTHER}</title><header>Site</header><nav>{LINKS}</nav><div>We use cookies.</div>"
        f"<main><article>{STORY}</article><section><p>{OTHER}</p></section></main><footer>{OTHER}",
        TEXT,
    ),
    "named": (
        f"<body class='sidebar'><div class='wrap has-sidebar'><div id=left-sidebar>{OTHER}</div>"
        f"<div>{STORY}</div><div class='comment-list'><article><p>{OTHER}</article></div></div>",
        TEXT,
    ),
    "unmarked": (
        f"<div><div>{LINKS}</div></div><div>{STORY}</div><div>{LINKS}</div><div>Our imprint</div>",
        TEXT,
    ),
    "interrupted": (
        f"<article><header><h1>Title</h1></header><p>{FIRST}"
        f"<div class='ad'><div>{OTHER}</div></div>"
        f"<form><input><button>Send</button></form><script>a = '</p>b'</script><!-- <p>c</p> -->"
        f"<p hidden>d<p>{SECOND}</article>",
        TEXT,
    ),
    "wrapped": (
        f"<form>Search<main><div class='tag-social'>{STORY}</div></main></form>",
        TEXT,
    ),
    "unclosed_menu": (
        f"<script>'<article>'</script><nav>{LINKS}<article>{STORY}</article>"
        f"<div id=comments><article>{OTHER}</article></div>",
        TEXT,
    ),
    "misnamed_layout": (
        f"<div class='sidebar-left'><p>{OTHER}</p><article>{STORY}</article>{LINKS}</div>",
        TEXT,
    ),
    "inline": (
        "<ARTICLE><P title='a>b'>un<B>broken</B> &amp;lt; 1 < 2&nbsp;\n&#x1F95B;<br>next<p>Last",
        "unbroken &lt; 1 < 2 \U0001f95b next\n\nLast",
    ),
    "long": ("<article>" + f"<p>{FIRST}" * 3_000, "\n\n".join([FIRST] * 3_000)),
    "broken": ("<div>" * 20_000 + "</b>" * 20_000 + STORY + "<a href='" * 20_000, TEXT),
    "huge_reference": (
        f"<article>a &#{'9' * 5_000}; b",
        "a \N{REPLACEMENT CHARACTER} b",
    ),
    "plain": ("just  words", "just words"),
    "only_furniture": (f"<nav>{LINKS}</nav><style>p {{}}", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def weights(spark):
    return html_extraction.fit_token_weights(example_pages(spark))


def test_word_weights_are_non_negative_and_tag_weights_are_negative(weights):
    assert all(
        (weight >= 0) == (kind == "word") for (kind, _), weight in weights.items()
    )
    assert weights["container", "page"] < weights["paragraph", "page"]


def test_derives_labels_from_single_article_pages(spark):
    rows = [
        ("<p>a<article id=x>b</article>",),
        ("<article>c</article><article><i>",),
        (None,),
    ]
    labelled_df = html_extraction.label_by_article(
        create_literal_table(spark, rows, "html string")
    )

    weights = html_extraction.fit_token_weights(labelled_df)

    assert (weights["word", "article"], weights["word", "beside"]) == (0.25, 0.002)
    assert ("inline", "article") not in weights


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[html_extraction.find_max_subarray(scores)]) == max(sums)
