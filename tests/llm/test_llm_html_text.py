"""Main text of pages: given pages against their article element, made-up pages against their known text."""

import html
import re

import pytest

pytest.importorskip("skillgrid.llm")

from conftest import data_dir
from skillgrid.llm.html_text import extract_text, main_text

PROSE = "The river rose for three days before anyone in the valley thought of leaving, and by then the road was gone. "


def test_given_pages_keep_all_of_their_article(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    assert len(got) == pages.count()
    for page in pages.collect():
        body = re.search("<article>(.*?)(</article>|$)", page.html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", body))
        want = "\n\n".join(filter(None, blocks))
        assert (got[page.page_id].text, got[page.page_id].n_chars, got[page.page_id].url) == (want, len(want), page.url)


def test_page_without_content_elements():
    # Made-up page: only layout elements, one dominating paragraph, very short ones, and everything that must go.
    page = f"""<html><head><title>Flood</title><style>p {{}}</style></head><body class="with-sidebar">
    <header><h1>The Valley Post</h1></header><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>
    <div class="cookie-notice">We use cookies on this site, which you accept by reading on.</div>
    <div id=content><h2>Flood &amp; road</h2><p>{PROSE * 9}<p>Why?<br/>Nobody
    knows.<script>var t = "</p>";</script><p>{PROSE}<div class="adBox">Buy boats</div><p>{PROSE}</p>
    <form>Search <input></form><p>See <a href=x>the map</a>.</p></div>
    <div id="sidebar">{PROSE}</div><section class="reader-comments"><article class=comment>{PROSE * 3}</article></section>
    <footer>Printed in the valley</footer></body></html>"""
    prose = PROSE.strip()
    assert main_text(page).split("\n\n") == [
        "Flood & road", (PROSE * 9).strip(), "Why? Nobody knows.", prose, prose, "See the map.",
    ]


@pytest.mark.parametrize("page, text", [
    ("", ""), ("<p></p>", ""), ("plain &eacute; &lt;text&gt;", "plain é <text>"), ("<nav>only a menu</nav>", ""),
    ("<article><h1>A</h1><p>b<b>c", "A\n\nbc"), ("<main><nav>x<p>y</main><p>z", "z"),
    ("<article><header><h1>T</h1></header><p>x</p><footer>f</footer></article>tail", "T\n\nx"),
    ("<div>" * 20000 + "deep" + "</p>" * 20000, "deep"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, "u", "<p>x</p>", "b"), (1, "u", "<p>x</p>", "b"), (None, "v", "", "c")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert got == sorted([(1, None, "", 0), (1, "u", "x", 1), (1, "u", "x", 1), (None, "v", "", 0)], key=str)
    assert extract_text(pages.limit(0)).collect() == []
