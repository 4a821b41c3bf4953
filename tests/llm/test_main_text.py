"""Main texts of small pages that are made up for the tests."""

from __future__ import annotations

import pytest

from starhouse.llm.main_text import main_text, main_texts

STORY = "The river rose in the night and nobody in the village had expected so much water. " * 3
P = f"<p>{STORY}</p>"
S = STORY.strip()

PAGES = {
    "article": (f'<head><title>no</title></head><body><nav><a href="/">Home</a></nav><article><h1>Title</h1>{P}<p>Short.</p></article><footer>&copy; us</footer>', f"Title {S} Short."),
    "elements named by class": (
        '<div id="header"><h1>Site</h1></div><div class="topNav"><a href="1">Home</a> <a href="2">News</a></div><div class="wrap has-sidebar"><div id="content"><h1>Title</h1>'
        f'<p>By me</p>{P * 3}<p>End.</p></div><div class="sidebar">{P}</div></div><div id="comments">{P * 9}</div><div class="cookie-notice">We use cookies.</div>',
        f"Title By me {S} {S} {S} End.",
    ),
    "comments are articles too": (f'<header>Logo</header><main><h1>T</h1><article>{P}<aside>x</aside><form>mail</form></article><section class="comments"><article>{P * 5}</article></section></main>', f"T {S}"),
    "no elements": (f"<h1>T</h1>{P}<p>short</p>{P}<hr><a href=1>next</a>", f"T {S} short {S}"),
    "one form around the page": (f"<form id=page><div>{P}</div></form>", S),
    "teasers": (f"<article><h1>A</h1>{P * 4}</article><article><p>Another story</p></article>", f"A {S} {S} {S} {S}"),
    "unclosed elements": ("<article><p><b>One.<br>Two<p>th<i>r</i>ee<ul><li>four<li>five", "One. Two three four five"),
    "references and white space": ("<p>&lt;a&gt;&nbsp;&amp;amp;\n\t b &#233;</p>", "<a> &amp; b é"),
    "script with markup": ('<p>a</p><script>var t="</p><p>b";</script><style>p{}</style><p>c</p>', "a c"),
    "unclosed comment": ("<p>a<!-- b <p>c", "a"),
    "odd declarations": ("<!DOCTYPE html><p>a<![odd[ x]]>b<?pi?></p><![CDATA[z]]>", "ab"),
    "no markup": ("just text &amp; more", "just text & more"),
    "hidden": ("<p>a</p><p style='display: none'>b</p><p hidden>c</p>", "a"),
    "empty": ("", ""),
    "only a menu": ("<nav><a href=1>a</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, wanted = PAGES[name]
    assert main_text(html) == wanted


def test_table_with_odd_rows(spark):
    rows = [(1, "u", PAGES["article"][0], "clash"), (1, "u", PAGES["article"][0], ""), (None, None, None, None), (2, "v", "<article>" + P * 5000, ""), (3, "w", "<div>" * 20_000 + "deep", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, main_texts(pages, keep=["page_id", "url"]).collect()), key=lambda r: r[0] or 0)
    article = PAGES["article"][1]
    assert got == [(None, None, ""), (1, "u", article), (1, "u", article), (2, "v", " ".join([S] * 5000)), (3, "w", "deep")]
    assert main_texts(pages.limit(0), keep=["page_id"]).collect() == []
