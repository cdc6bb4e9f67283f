"""Main text of made-up pages, with and without a template to learn from."""

import time

import pytest
from pyspark.sql import functions as F

from panelbeta.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy</div><!-- <p>no</p> -->
<div id="cookie-notice">We use cookies</div><article class="post"><header><h1>Title &amp;
 more</h1></header><p><b>One&nbsp;two<br>three<p>Four <i>f</i>ive</p><form>Name <input></form><aside>Side</aside>
<section id="comments"><p>First!</p></section><p>Last &lt;b&gt;</p></article><footer>&copy; Site</footer></body></html>"""


def test_keeps_the_article_only():
    assert html_text.main_text(PAGE) == "Title & more\nOne two three\nFour five\nLast <b>"


def test_damaged_and_empty_pages():
    assert [html_text.main_text(p) for p in (None, "", "<p>", "plain  text", "a < b", "<div>x<script>y")] == ["", "", "", "plain text", "a < b", "x"]
    assert html_text.main_text("<article><p>cut off &am") == "cut off &am"


def pages():
    rows = [
        (i, "a.example", f"<body><article><p>Written by our staff</p><p>Story {i % 30} of many</p><p>{'Copied' if i % 3 else i}</p></article></body>")
        for i in range(60)
    ]
    return rows + [(100, None, "<p>Written by our staff</p>"), (101, "b.example", None), (102, "b.example", "<p>Written by our staff</p>")]


def test_text_of_the_template_is_left_out(spark):
    df = spark.createDataFrame(pages(), "page_id long, host string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: r.text for r in html_text.extract(df, F.col("host")).collect()}
    assert got[0] == "Story 0 of many\n0" and got[1] == "Story 1 of many\nCopied"
    assert (got[100], got[101], got[102]) == ("Written by our staff", "", "Written by our staff")
    assert len(got) == 63


def test_near_copies_keep_their_text(spark):
    # Made-up articles: one in many near copies with a table, among others of its host and on a host of its own.
    said = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    copy = lambda i: f"<article><p>Written by our staff</p><p>{said('a')}</p><table><tr><td>{said('b')}</td></tr></table><p>{said('c')} no{i} {said('d')}</p></article>"
    other = lambda i: f"<article><p>Written by our staff</p><p>{said(i)}</p></article>"
    rows = [(i, "a.example", copy(i)) for i in range(40)] + [(100 + i, "a.example", other(i)) for i in range(20)]
    rows += [(200 + i, "b.example", copy(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r.page_id: r.text for r in html_text.extract(df, F.col("host")).collect()}
    text = lambda i: f"{said('a')}\n{said('b')}\n{said('c')} no{i} {said('d')}"
    assert all(got[i] == text(i) and got[200 + i] == f"Written by our staff\n{text(i)}" for i in range(40))
    assert all(got[100 + i] == said(i) for i in range(20))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, host string, html string")
    assert html_text.extract(empty, F.col("host")).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<script>if(a<b){x=1}</script><p>Text</p>",
        "<script>if(a<b && c>d){s='<p>'}</SCRIPT ><p>Text</p><script>open",
        '<main class="content has-sidebar"><p>Text</p></main>',
        '<article class="share-price"><p>Text</p></article>',
        '<form id="page"><nav>Menu</nav><input><div><article><p>Text</p></article></div><p>Hint</p></form>',
        '<article><p>Text</p></article><div class="comments"><article>Me too</article></div><article class="comment">No</article>',
        '<form><div class="comment-list"><article>Me too</article></div></form><p>Text</p>',
    ],
)
def test_articles_survive_scripts_and_wrappers(page):
    assert [b.text for b in html_text.read_page(page)[0]] == ["Text"]


def test_reading_time_grows_with_length():
    started = time.perf_counter()
    html_text.read_page("<a " * 200_000)
    html_text.read_page("<p>a" * 200_000)
    assert time.perf_counter() - started < 20
