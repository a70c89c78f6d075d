"""Layout of small pages, worked out by hand."""

from __future__ import annotations

import pytest

from gridcast.llm import jobs
from gridcast.llm.html_text import extract_text, visible_text

PAGES = {
    "<p>One <b>two</b>\n three<p>Four<br>five": "One two three\n\nFour\nfive",
    "<head><title>no</title></head><body>a&amp;b&nbsp;c<script>x('</p>')</script><style>p{}</style><!-- c --></body>": "a&b c",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>after": "- a\n- b\n  3. c\n  4. d\n- e\n\nafter",
    "<table><tr><th>Name<th>Size<tr><td>long name<td>1</tr><tr><td colspan=2>x</table>": "Name       Size\nlong name  1\nx",
    "<table><caption>Title of it</caption><tr><td>1<td>2</table>": "Title of it\n1  2",
    "<table><tr><td><p>one<p>two<ul><li>a<li>b</ul><td>side<tr><td>x<br>y<td><div>z</div></table>":
        "one\n\ntwo\n\n- a\n- b\n\nside\n\nx y  z",
    "<table><tr><td>a<td>b<td>c<tr><td colspan=2>wide cell<td>d<tr><td><td>e</table>": "a  b  c\nwide cell  d\n   e",
    "<ol start=12345><li>a<li>b</ol>": "12345. a\n12346. b",
    "<div>a</div><div>b<span hidden>no</span></div><div style='display: none'>no</div>": "a\nb",
    "<pre>\n  x  y\n z</pre>t": "  x  y\n z\n\nt",
    "<div><p>in</div>out <i>x</i><i>y</i>": "in\n\nout xy",
    "<h1>T</h1>text<hr>more<img alt='pic'>": "T\n\ntext\n\nmorepic",
    "<head><title>T</title><h1>Hello</h1><p>World": "Hello\n\nWorld",
    "<head>\n<meta charset=utf-8><title>T</title>\nHello <b>you</b>": "Hello you",
    "": "", "plain < text": "plain < text", "<script>never closed": "", "a<b": "a<b",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20000 + "deep" + "</div>" * 20000 + "end").split() == ["deep", "end"]
    assert visible_text("<p>word</p>" * 30000).count("word") == 30000
    assert visible_text("<div>" * 300 + "<script>no()</script>yes") == "yes"


def test_layout_does_not_depend_on_depth():
    page = "<p>a</p><p>b<i hidden>no</i></p><ul><li>c<li>d</ul><table><tr><td>e<td>f</table>"
    for tag in ("font", "div", "b"):
        assert visible_text(f"<{tag}>" * 5000 + page) == visible_text(page) == "a\n\nb\n\n- c\n- d\n\ne  f"
    assert visible_text("<table><tr><td>" * 2000 + "x") == "x"
    assert visible_text("<ul><li>x" * 3000).count("- x") == 3000
    assert visible_text("<pre>" + "<b>" * 5000 + "x\n y") == "x\n y"


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p>a", None), (3, "<p>a", None)], "page_id int, html string, text string")
    assert [r.text for r in extract_text(df).collect()] == [None, "", "a", "a"]
    assert extract_text(df.limit(0)).count() == 0


def test_pages(spark, small_dir):
    rows = jobs.page_texts(spark, small_dir).collect()
    assert all(r.text and "track(" not in r.text and "</" not in r.text for r in rows)
