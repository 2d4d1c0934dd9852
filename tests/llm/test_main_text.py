"""Tests for main-text extraction. The pages are synthetic and written independently of the seed training pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from platewatch.llm.page_examples import create_synthetic_pages_df
from platewatch.llm.page_tokens import tokenize_page
from platewatch.llm.queries import page_texts
from tests.comparing import assert_same_rows
from tests.feed_files import get_sample_data_dir
from tests.llm.corpus import prose, sample, table, with_clashing_columns

FIRST = prose(1, 60)
SECOND = prose(2, 45)
NOISE = prose(3, 18)
RANT = prose(4, 300)
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(6)
)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>The end.</p>"
EXPECTED_MAIN_TEXT = f"A headline\n{FIRST}\nPart two\n{SECOND}\nThe end."

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>A headline</h1>
        <p>By someone</p></header>{BODY}<footer>{NOISE}</footer></article><section id="comments">
        <article><p>{RANT}</p></article></section></main><aside><p>{RANT}</p></aside>""",
    "classes": f"""<body class="single has-sidebar"><div id="cookieBar">{NOISE}</div><div class="content-sidebar-wrap">
        <div class="post tag-social"><h1>A headline</h1>{BODY}</div><div class="sidebar"><p>{NOISE}</p></div></div>
        <div class="site-footer">{NOISE}</div>""",
    "inserts": f"""<article><h1>A headline</h1><p>{FIRST}</p><div class="ad-slot"><p>{NOISE}</p></div>
        <h2 id="related-work">Part two</h2><form><label>{NOISE}</label></form><p hidden>{NOISE}</p>
        <p>{SECOND}<script>if (a < b) write("</p><p>{NOISE}")</script></p>
        <!-- <p>{NOISE}</p> --><p>The end.</article>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{NOISE}</div><div class="x3">
        <div class="c7ad3"><h1>A headline</h1>{BODY}</div><div class="x5"><h3>3 replies</h3><div><p>{NOISE}</p></div>
        <div><p>{prose(5, 40)}</p></div></div></div><div class="x6"><p>{NOISE}</p></div>""",
    "table": f"""<TABLE><TR><TD colspan=2>{NOISE}<TR><TD><UL>{LINKS}</UL><TD><H1>A headline</H1>{FIRST}<BR><BR>
        <B>Part two</B><BR>{SECOND}<BR><BR>The end.<TR><TD>{NOISE}</TABLE>""",
    "long comments": f"<div><h1>A headline</h1>{BODY}</div><div>{f'<div><b>Kim</b><p>{RANT}</p></div>' * 5}</div>",
    "page in a form": f"<form><ul>{LINKS}</ul><div><h1>A headline</h1><div>{BODY}</div></div></form>",
}
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{LINKS}</nav><footer>{NOISE}</footer>": "",
    f"<ul>{LINKS}</ul>": "",
    FIRST: FIRST,
    '<article><p title="a > b">Fi<b>sh</b>\n\t chips: 1 < 2</i></div></p></article>': "Fish chips: 1 < 2",
    "<article><p>&amp;lt; &#233; &#xE9; &eacute;</p></article>": "&lt; é é é",
    f"<article><p>&#{'9' * 5000}; {FIRST}<script>never closed": f"� {FIRST}",
    "<article>" + "<div><b>" * 20_000 + FIRST + "<a " * 20_000: FIRST,
    "<article>" + f"<p>{FIRST}" * 10_000: "\n".join([FIRST] * 10_000),
}


@pytest.fixture(scope="module")
def weights(spark) -> TokenWeights:
    return fit_weights(
        create_synthetic_pages_df(spark).unionByName(
            label_by_markup(sample(spark, "pages"))
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    subarray_sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(subarray_sums)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&\"'= a",
                *"<p> </p> <li> <tr> <td> <div> </div> <b> </b> <!--".split(),
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_only_word_tokens_score_positive_in_arbitrary_markup(weights, fragments):
    assert all(
        (weights.score(token.features) > 0) == bool(token.text)
        for token in tokenize_page("".join(fragments))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(spark, weights, layout):
    assert (
        extract_main_text(table(spark, "pages", [(1, "url", LAYOUTS[layout])]), weights)
        .first()
        .text
        == EXPECTED_MAIN_TEXT
    )


def test_keeps_article_sections_with_boilerplate_like_ids(spark, weights):
    comments = (
        f'<div id="discussion"><h3>Replies</h3><div><b>Kim</b><p>{RANT}</p></div></div>'
    )
    sections = [
        ("section", html_id)
        for html_id in ("discussion", "related-work", "side-effects", "advertising")
    ]
    pages = [
        f"""<article><h1>A headline</h1><p>{FIRST}</p><{tag} id="{html_id}"><h2>Part two</h2><p>{SECOND}</p>
        <div class="ad"><p>{RANT}</p></div><p>The end.</p></{tag}><ul class="related">{LINKS}</ul>{comments}</article>"""
        for tag, html_id in [*sections, ("div", "binary-search")]
    ]
    result_df = extract_main_text(
        table(spark, "pages", [(1, "url", page) for page in pages]), weights
    )
    assert [row.text for row in result_df.collect()] == [EXPECTED_MAIN_TEXT] * len(
        pages
    )


def test_keeps_lead_paragraph_and_drops_byline_in_article_header(spark, weights):
    page = f"<article><header><h1>A headline</h1><p>By someone</p><p>{SECOND}</p></header><p>{FIRST}</p></article>"
    result_df = extract_main_text(table(spark, "pages", [(1, "url", page)]), weights)
    assert result_df.first().text == f"A headline\n{SECOND}\n{FIRST}"


def test_handles_edge_case_pages(spark, weights):
    rows = [(page_id, None, page) for page_id, page in enumerate(EDGE_CASE_PAGES)] + [
        (None, "url", FIRST)
    ] * 2
    pages_df = with_clashing_columns(table(spark, "pages", rows)).selectExpr(
        "*", "'stale' AS text"
    )
    result_df = extract_main_text(pages_df, weights).select("page_id", "url", "text")
    assert_same_rows(
        result_df,
        [(page_id, url, EDGE_CASE_PAGES[page]) for page_id, url, page in rows],
    )
    assert label_by_markup(pages_df).count() == sum(
        "<article>" in (page or "") for page in EDGE_CASE_PAGES
    )


def test_exact_match_rate_on_held_out_pages(spark, weights):
    pages_df = create_synthetic_pages_df(spark, seed=99).withColumnRenamed(
        "text", "wanted"
    )
    assert (
        extract_main_text(pages_df, weights)
        .selectExpr("avg(int(text = wanted))")
        .first()[0]
        > 0.9
    )


def test_extracts_full_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, page in sample(spark, "pages").collect():
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, str(get_sample_data_dir("sf0.01"))), expected)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, "pages", [])
    assert (
        extract_main_text(pages_df, fit_weights(label_by_markup(pages_df))).count() == 0
    )
