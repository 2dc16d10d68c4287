"""Tests for main text extraction. The pages defined here are synthetic, and several are deliberately malformed."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptide.llm import queries
from shoptide.llm.corpus import table
from shoptide.llm.dom import Node
from shoptide.llm.main_text import composite_density, extract_main_text, with_main_text
from tests.llm.made_up import generate_text
from tests.support import frame, in_order, rows_of

BLOCKS = [
    "The title",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 50),
    generate_text(3, 90),
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
NAV_LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f'<div><div><a href="/u">reader</a> wrote</div><p>{generate_text(n, 25)}</p></div>'
    for n in range(10, 14)
)
NOTICE = f"<div>{generate_text(20, 30)}</div>"
H2_ARTICLE = f"<h2>{BLOCKS[0]}</h2>{PARAGRAPHS}"
LONG_COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 120)}</p><p>{generate_text(-n, 150)}</p></div>"
    for n in range(10, 16)
)

LAYOUTS = {
    "semantic": f"<header>{NOTICE}</header><nav>{NAV_LINKS}</nav><article>{ARTICLE}</article><aside>{NOTICE}</aside>",
    "named": f'<div id="topNav">{NAV_LINKS}</div><div>{ARTICLE}<div class="ad-slot">Buy</div></div>'
    f"<div id=comments>{COMMENTS * 9}</div>",
    "unnamed": f"{NOTICE}<div>{NAV_LINKS}</div><div><div>{ARTICLE}</div><div>{NAV_LINKS}{NOTICE}</div></div><div>{COMMENTS}</div>",
    "table": f"<table><tr><td colspan=2>{NAV_LINKS}<tr><td>{NAV_LINKS}<td>{'<br><br>'.join(BLOCKS)}<tr><td>Imprint</table>",
    "title_apart": f"<div>{NAV_LINKS}</div><div><h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS}</div></div>{NOTICE}",
    "wrapped": f'<form><div class="page with-sidebar"><div>{ARTICLE}</div><div class=sidebar>{NOTICE}</div></div></form>',
    "discussed": f'<div class="k3">{ARTICLE}</div><div class="q7">{f"<p>{generate_text(30, 60)}</p>" * 8}</div>',
    "bare": f"<div>{NAV_LINKS}</div>{ARTICLE}<div>{NAV_LINKS}</div>",
    "split": "<div><h1>{}</h1><p>{}<p>{}</div>{links}<div><p>{}<p>{}</div>".format(
        *BLOCKS, links=NAV_LINKS
    ),
    "sections": f"<article><header><h1>{BLOCKS[0]}</h1></header><div>{PARAGRAPHS}</div><footer>Tags</footer></article>",
    "page_as_form": f"<form><div>{NAV_LINKS}</div><div>{H2_ARTICLE}</div></form>",
    "qualified_names": f'<nav>{NAV_LINKS}</nav><div class="has-comments tag-social">{H2_ARTICLE}</div>',
    "outweighed_wrapper": f'<div class="content-sidebar-wrap"><div>{ARTICLE}</div></div><div id=comments>{LONG_COMMENTS}',
    "wrapper_of_main": f'<div class="sidebar-left"><main>{H2_ARTICLE}</main><aside>{NOTICE}</aside></div>',
    "named_header": f'<div><div class="post-header"><h1>{BLOCKS[0]}</h1></div><div>{PARAGRAPHS}</div></div>',
    "two_headers": f"<header><h1>Site</h1></header><div class=entry><header><h1>{BLOCKS[0]}</h1></header>{PARAGRAPHS}",
    "articles_as_replies": f"<article>{ARTICLE}<section>{f'<article>{NOTICE}</article>' * 4}</section></article>",
    "article_as_wrapper": f"{NOTICE}<article><article>{H2_ARTICLE}</article></article>",
    "announced_comments": f"<div>{ARTICLE}<h3>Comments (2)</h3>{NOTICE}<h4>A reader</h4>{NOTICE}</div>",
    "long_unnamed_thread": f"<div>{NAV_LINKS}</div><div>{H2_ARTICLE}</div><div>{LONG_COMMENTS}</div>",
    "thread_in_article": f"<div><section>{ARTICLE}</section><section>{COMMENTS}</section></div>{NOTICE}",
    "inline_adverts": f'<article>{ARTICLE} <span class="advert">Buy</span> <a class=share href="/s">Share</a></article>',
    "other_names": f'<div>{ARTICLE}<cookie-notice>{NOTICE}</cookie-notice><div aria-label="Advertisement">Buy</div>',
    "wrapped_paragraphs": f"<div>{ARTICLE.replace('<p>', '<div><div><p>').replace('</p>', '</div></div>')}</div>{NOTICE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\t b&amp;c &lt;p&gt;&#x41;&nbsp;<i>d</i>e<p>f", "a b&c <p>A de\nf"),
        (
            '<p>a<script>"</p>"</script><style>p{}</style><!-- b --><span hidden>c</span> d</p>',
            "a d",
        ),
        (
            '<p>See <a href="/">this</a> and <a href="/">that page</a>.</p><p>b</p>',
            "See this and that page.\nb",
        ),
        ("<p><b>open<br><p>next</i></div><![odd[ x ]]><p>last", "open\nnext\nlast"),
        (
            f"<div><p>a</p><ul><li>{BLOCKS[1]}<li>{BLOCKS[3]}</ul><p>b</p></div>",
            f"a\n{BLOCKS[1]}\n{BLOCKS[3]}\nb",
        ),
        (
            f"<nav>{NAV_LINKS}</nav><form><p>Sign in</p></form><footer>Imprint</footer>",
            "",
        ),
        ("no markup", "no markup"),
    ],
    ids=["references", "unseen", "links", "broken", "list", "no_article", "plain"],
)
def test_extracts_text_from_small_pages(markup, text):
    assert extract_main_text(markup) == text


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ('<pre><span class="comment"># why</span> x = 1</pre>', ["# why x = 1"]),
        (
            '<p><a class="related" href="/">Earlier</a> we said so.</p>',
            ["Earlier we said so."],
        ),
        (
            f"<div>{'<div><div>Next step</div><p>Stir well.</p></div>' * 3}</div>",
            ["Next step", "Stir well."] * 3,
        ),
        (
            "<h2>Comments</h2><p>First!</p><h2>Comments on the law</h2><p>Many.</p>",
            ["Comments on the law", "Many."],
        ),
    ],
    ids=["listing", "link", "steps", "next_heading"],
)
def test_keeps_content_that_resembles_boilerplate(markup, lines):
    assert (
        extract_main_text(f"<div>{NAV_LINKS}</div><div>{ARTICLE}{markup}</div>").split(
            "\n"
        )
        == BLOCKS + lines
    )


def test_extracts_comment_thread_when_page_has_no_article():
    lines = extract_main_text(
        f"<div>{NAV_LINKS}</div><h1>A question</h1><div>{LONG_COMMENTS}</div>"
    ).split("\n")
    assert (
        lines[:3] == ["A question", "reader 10", generate_text(10, 120)]
        and len(lines) == 19
    )


def test_composite_density_matches_formula_and_decreases_with_link_text():
    body = Node(-1, "body", chars=1000, link_chars=200)
    node = Node(0, "div", "", False, 100, 20, 4, 2)
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2)
        / math.log(math.log(100 / 80 * 20 + 200 / 1000 * 100 + math.e))
    )
    assert composite_density(node, body) == pytest.approx(expected)
    assert (
        composite_density(Node(0, "div", "", False, 100, 90, 4, 2), body) < expected / 3
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <nav> <h1> <svg> <a/href> </a> <br> <! & x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_with_main_text_handles_edge_cases(spark):
    long_text = generate_text(4, 250_000)
    pages = [(1, None, ""), (2, "", ""), (None, "<p>a", "a")]
    pages += [(3, "<div>" * 20_000 + "deep", "deep"), (4, long_text, long_text)]
    pages_df = frame(
        spark, "page_id bigint, html string", pages + pages[2:3]
    ).withColumn("text", F.lit(0))
    expected = in_order((page_id, text) for page_id, _, text in pages + pages[2:3])
    assert rows_of(with_main_text(pages_df).select("page_id", "text")) == expected
    assert with_main_text(pages_df.limit(0)).count() == 0


def article(page):
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_extracts_articles_by_density_without_semantic_markup(data_dir):
    pages = pq.read_table(data_dir / "sf0.1" / "pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        extract_main_text(stripped) == article(page)
        for stripped, page in zip(stripped_pages, pages)
    ) > 0.97 * len(pages)


def test_page_texts_query_matches_article_element_text(spark, data_dir):
    pages = rows_of(table(spark, data_dir / "sf0.1", "pages"))
    expected = [
        (page_id, url, text := article(markup), len(text))
        for page_id, url, markup in pages
    ]
    assert rows_of(queries.page_texts(spark, data_dir / "sf0.1")) == expected
