"""Main text of small made-up pages."""

from __future__ import annotations

import time

import pytest

from courtlog.llm import html_text
from courtlog.llm.html_text import main_text

ARTICLE = "<article><h1>A &amp; B</h1><p>One\n  <b>t</b>wo.<br>Three<p>On.</p></article>"
WANTED = "A & B\nOne two. Three\nOn."
BODY = "Words of a story that goes on for a while. " * 4


@pytest.mark.parametrize(
    "around",
    [
        "{}",
        "<html><head><title>T</title><style>p{{margin:0}}</style></head><body><nav><a href='/'>Home</a></nav>{}</body></html>",
        "<header><h1>Site</h1></header>{}<aside>Latest</aside><footer>&copy; me</footer>",
        "<div class='ad'>Buy!</div>{}<form>Name <input></form><script>var t = '</p>';</script>",
        "<div class='page with-sidebar'>{}</div><div id=sidebar>More <p>and more</p></div>",
        "{}<section id='comments'><article class='comment'>First!</article><article>Second</article></section>",
        "<div class='cookie-notice'>We use cookies{}",
        "<nav>Home<ul><li>News{}",
        "<!-- ad --><p title='a > b <i>'>Before</p>{}<p>" + BODY + "</p>",
    ],
)
def test_marked_article_is_kept_whole(around):
    assert main_text(around.format(ARTICLE)) == WANTED


def test_boilerplate_inside_an_article():
    inside = "<article><header><h1>Title</h1></header><div class='share'>Share</div><p>Text</p><p hidden>No</p><p class=notice>Note<p>End</article>"
    assert main_text(inside) == "Title\nText\nEnd"


def test_unmarked_article_lies_between_surge_and_dive():
    page = f"<h1>Title</h1><p>{BODY}</p><p>Short.</p><p>{BODY}</p>"
    menus = "<div><a href=a>One menu entry</a></div><div><a href=b>Another menu entry</a></div>"
    text = BODY.strip()
    assert main_text(f"<div>{page}</div><nav>x</nav>{menus}<footer>x</footer>") == f"Title\n{text}\nShort.\n{text}"
    assert main_text("<nav>Home</nav><h1>Not found</h1><footer>x</footer>") == "Not found"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), (" \n", ""), ("<p></p>", ""), ("no tags &lt;b&gt;", "no tags <b>"), ("<a <b", ""),
    ("<article>a</article><article>b</article>", "a\nb"), ("<script>x", ""), ("<!-- x", ""), ("<nav>x", ""),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<nav ", "<nav>", '<a "', "<!--", "<script>", "<", "&amp;", "<div class='ad'>", " ", '<a x="', "<a>x"])
def test_time_grows_with_length_on_broken_markup(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    main_text(piece * (500_000 // len(piece)) + ">")
    assert time.process_time() - start < 10


def test_every_row_of_a_table(spark):
    rows = [(1, "u", ARTICLE, "x", 1), (1, "u", ARTICLE, "x", 1), (2, None, None, None, None), (None, "v", "", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = sorted(map(tuple, html_text.extract_pages(pages).collect()), key=str)
    assert got == sorted([(1, "u", WANTED, len(WANTED))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert html_text.extract_pages(pages.limit(0)).count() == 0
