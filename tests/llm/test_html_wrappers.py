"""Wrappers and main texts over small pages made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordcast.llm.html_wrappers import article_paths, expression, extract_articles, main_text, wrapper_of

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">a</a></li><li>b</li></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy</div>
<article><h1>{0}</h1><p><b>{0} &amp; more.<br><p>Second
  line&nbsp;of   {0}</p></article><footer>&copy; x</footer>"""
DIVS = """<html><body><div id="top-menu">Home | News</div><div class="wrap"><div class="text"><h2>{0}</h2>
<p class="hint">Reading time is short here</p><p>{0} {0} {0} {0}.</p>{1}</div><div class="sidebar"><p>Most read of today</p></div>
<section class="comments"><article>First! says a reader</article></section></div><form><p>Mail?</p></form></body></html>"""


def test_article_pages():
    assert main_text(PAGE.format("Größe")) == "Größe\nGröße & more.\nSecond line of Größe"


def test_wrapper_has_slots_repeated_and_optional_groups():
    wrapper = expression(wrapper_of([DIVS.format(n, "<ul><li>x</li></ul>" * (n == "b")) for n in "abc"]))
    assert "<h2>#</h2>" in wrapper
    assert "(<ul><li>x</li></ul>)?" in wrapper
    assert "(<p.hint>Reading time is short here</p.hint>)" in wrapper or "<p.hint>Reading time is short here</p.hint>" in wrapper
    lists = ["<ul>" + "<li>x</li>" * n + "</ul>" for n in (1, 4)]
    assert "(<li>x</li>)+" in expression(wrapper_of(lists))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text &lt; 3", "just text < 3"),
        ("<p>one<p>two</div></i>", "one\ntwo"),
        ("<article>a<script>x", "a"),
        ("<ARTICLE CLASS='x'>A <B>b</B>c\n<br>d</ARTICLE>", "A bc d"),
        ('<main><p title="a > b">q</p></main><aside>no</aside>', "q"),
        ("<article><p>x</p><div class='comments'><p>reader</p></div></article>", "x"),
        ("<article><header><h1>T</h1></header><p>x</p></article><header>site</header>", "T\nx"),
        ("<nav>only a menu</nav>", ""),
        ("<article>" + "<p>w</p>" * 20_000, "\n".join("w" * 20_000)),
        ("<div>" * 5000 + "deep", "deep"),
        ("<" * 3000 + "p", "<" * 2999),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='content-sidebar-wrap'><main><p>story</p></main><div class='sidebar'>s</div></div>", "story"),
        ("<div class='content has-sidebar'><p>story</p><div class='related-posts'>r</div></div>", "story"),
        ("<article class='post has-comments'><p>story</p><div id='post-comments'>a reader's</div></article>", "story"),
        ("<div class='share'><article><p>story</p></article></div><p>x</p>", "story"),
        ("<p>x</p><div class='promo'><p>most of the text</p></div>", "x\nmost of the text"),
        ("<article><p>story</p><div class='comments-area'>longer than the story</div></article>", "story"),
        ("<article><p>story</p><ul class='share-buttons'><li>s</li></ul><p class='top-ad'>ad</p></article>", "story"),
    ],
)
def test_only_parts_named_for_what_lies_beside_are_left_out(page, text):
    assert main_text(page) == text


def test_title_and_introduction_beside_the_body_stay():
    page = """<div class=menu>Home</div><div class=post><h1>Title {0}</h1><div class=intro>Intro {0}</div>
    <div class=body><p>The long body {0}</p><p>goes on and on {0}</p></div><div class=sidebar>Most read</div></div>"""
    paths = article_paths(wrapper_of([page.format(n) for n in "abc"]))
    text = "Title a\nIntro a\nThe long body a\ngoes on and on a"
    assert main_text(page.format("a"), paths) == main_text(page.format("a")) == text


def test_hosts_learn_their_template(spark):
    names = [f"story{i}" for i in range(12)]
    rows = [(i, f"http://news.example/{n}", DIVS.format(n, "")) for i, n in enumerate(names)]
    rows += [(50 + i, "http://NEWS.example:80/copy", DIVS.format("same", "")) for i in range(30)]
    rows += [(100, None, PAGE.format("x")), (101, "no host", None), (None, "http://one.example/", PAGE.format("y"))]
    rows += [(102, "http://news.example/other", PAGE.format("z")), (0, *rows[0][1:])]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((str(r.page_id), r.url or "", r.text) for r in extract_articles(pages.repartition(3)).collect())

    def want(page_id, url, page):
        for n in (*names, "same"):
            if page == DIVS.format(n, ""):
                return f"{n}\n{n} {n} {n} {n}."
        return "" if page is None else main_text(page)

    assert got == sorted((str(i), u or "", want(i, u, p)) for i, u, p in rows)


def test_copies_of_one_page_dont_hide_the_template(spark):
    pages = [DIVS.format(f"story{i}", "") for i in range(12)]
    rows = spark.createDataFrame([(i, "http://a.example/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    first = rows.orderBy(F.xxhash64("html")).limit(1)
    copies = first.crossJoin(spark.range(40)).select(rows.columns)
    texts = {r.page_id: r.text for r in extract_articles(rows.union(copies)).collect()}
    assert texts == {i: f"story{i}\nstory{i} story{i} story{i} story{i}." for i in range(12)}


def test_wrappers_of_varied_pages_stay_small():
    def page(i):
        kinds = [("p", "h2", "ul", "table", "div")[i * k % 7 % 5] for k in range(1, 30)]
        return f"<article id=post-{1000 + i}>{''.join(f'<{t} id=about-{i:b}-{n}>{i}</{t}>' for n, t in enumerate(kinds))}</article>"

    def count(part):
        return 1 + sum(map(count, getattr(part, "items", [])))

    wrapper = wrapper_of([page(i) for i in range(300)])
    assert count(wrapper) < 300
    assert article_paths(wrapper) == ["article.post-0"]


def test_every_page_of_a_large_host_counts(spark):
    """A line that one page in a hundred words differently is the articles'; a notice on every tenth is the template's."""
    page = "<article><h1>Title {0}</h1><h2>{1}</h2><p>Story {0}</p>{2}</article>"
    rows, want = [], {}
    for i in range(600):
        line = f"Only here {i}" if i % 100 == 7 else "As on most days"
        rows.append((i, "http://a.example/", page.format(i, line, "<div>We moved</div>" * (i % 10 == 0))))
        want[i] = f"Title {i}\n{line}\nStory {i}"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == want


@pytest.mark.parametrize("count", [2, 7, 8, 60])
def test_headings_that_all_articles_share_stay(spark, count):
    page = "<article><h1>Cake {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><div><h2>Method</h2></div><p>Stir {0} times</p></article>"
    rows = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(count)], "page_id long, url string, html string")
    want = {i: f"Cake {i}\nIngredients\n{i} eggs\nMethod\nStir {i} times" for i in range(count)}
    assert {r.page_id: r.text for r in extract_articles(rows).collect()} == want


@pytest.mark.parametrize("count", [4, 7, 12])
def test_template_parts_go_without_telling_names(spark, count):
    page = """<div class=gdpr><p>We set small files</p><p>Fine</p></div><div class=post><h1>Title {0}</h1><h2>In short</h2>
    <p>Story {0}</p></div><ul class=top-stories><li>One</li><li>Two</li></ul>"""
    rows = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(count)], "page_id long, url string, html string")
    for r in extract_articles(rows).collect():
        assert r.text.replace("In short\n", "") == f"Title {r.page_id}\nStory {r.page_id}"


def test_empty_table(spark):
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
