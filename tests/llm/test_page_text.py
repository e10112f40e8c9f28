"""Main text of web pages, and the minimum cut against trying all labellings; pages are made up."""

from __future__ import annotations

import itertools
import random

from relgraph.llm.page_text import extract_main_text, fit_word_odds, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header><h2>The Site</h2></header><nav><ul><li><a href="/a">Home<li><a href="/b">News</a></ul></nav>
<div id="cookieNotice">We use cookies to make this long sentence look like prose.</div>
<article><header><h1>A &amp; B</h1></header><p><b>First   paragraph<br>goes&nbsp;on.<p>Short.</p>
<div class="ad">Buy this fine thing now, it is a long advertisement with many words.</div><p>Third, with a <a href="/x">link</a>.
<ul><li>one<li>two</ul><form>Name: <input name="n"></form>
<section class="comments"><p>I liked this article a great deal, says a reader at length.</p></section></article>
<aside>More to read here</aside><footer>&copy; Site</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "A & B\nFirst paragraph goes on.\nShort.\nThird, with a link.\none\ntwo"


def test_names_around_an_article_do_not_hide_it():
    article = "<article><h1>Title</h1><p>The text of the article goes on for a while.</p></article>"
    related = "<div class='related'><article><p>Another article begins like this.</p></article></div>"
    for around in ("class='site has-sidebar'", "class='sidebar-right'", "id='comments-page' class='widget'"):
        page = f"<body><div {around}><div class='social'>{article}</div>{related}<div class='sidebar'>Some more to read</div></div>"
        assert main_text(page) == "Title\nThe text of the article goes on for a while.", around
    assert main_text(f"<form id='page'>{article}</form>") == main_text(article)
    assert main_text("<div class='with-comments'><p>No article element here.</p></div>") == "No article element here."
    assert main_text(f"<p>{'A long text without an article element. ' * 3}</p>{related}").count("\n") == 0


def test_names_of_an_article_say_what_it_is_about():
    for name in ("post tag-social", "category-related", "notice", "legal-news", "hentry"):
        for around in ("{}", "<main>{}</main>"):
            page = around.format(f"<article class='{name}'><p class='comment-lead'>It begins.</p><p>It goes on.</p><p class='ad'>Buy!</p></article>")
            assert main_text(page) == "It begins.\nIt goes on.", (name, around)
    assert main_text("<main><article><p>The text.</p></article><article class='comment'><p>A reader writes.</p></article></main>") == "The text."


def test_words_tell_where_names_do_not(spark):
    notes = ["We use cookies to improve your visit. Accept all cookies?", "© 2024 Site Ltd. All rights reserved.", "Ann wrote: thanks for sharing, reply to this comment"]
    subjects = ["rivers", "mountains", "bridges", "engines", "painters"]
    texts = [f"The history of {s} began in the year {1700 + i}, when people first wrote about them." for i, s in enumerate(subjects * 8)]
    named = "<article><p>{}</p></article><div class='cookie'>{}</div><footer>{}</footer><div class='comments'>{}</div>"
    pages = spark.createDataFrame([*((named.format(t, *notes),) for t in texts), (None,), ("",)], "html string")
    odds = fit_word_odds(pages)
    unnamed = "<div class='x1'>{1}</div><div><p>{0}</p><p>{0}</p></div><div class='x2'>{3}</div><div class='x3'>{2}</div>"
    page = unnamed.format("The year when people began to write about bridges.", *notes)
    assert main_text(page).count("\n") == 4
    assert main_text(page, word_odds=odds) == "\n".join(["The year when people began to write about bridges."] * 2)
    assert main_text("<p>Wholly unknown vocabulary</p>", word_odds=odds) == "Wholly unknown vocabulary"
    assert not fit_word_odds(pages.limit(0)).any()


def test_head_ends_where_the_body_begins():
    for start in ("<body><p>", "<p>", "<div>", "", "<img src='x'>"):
        assert main_text(f"<html><head><title>Site</title><meta charset='utf-8'><style>p {{}}</style>{start}The text") == "The text", start


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav><a>Home</a></nav>") == ""
    assert main_text("plain text &lt;b&gt; only") == "plain text <b> only"
    long = "".join(f"<p>Paragraph number {i} of a page without an article element." for i in range(3000))
    assert main_text("<div>" * 3000 + long).count("\n") == 2999


def test_cut_equals_trying_all_labellings():
    random.seed(4)
    for _ in range(150):
        n = random.randint(1, 7)
        gain = [random.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, random.randint(1, 6)) for a, b in itertools.combinations(range(n), 2) if random.random() < 0.5]

        def cost(labels, gain=gain, edges=edges):
            return sum(-g if keep else 0 for g, keep in zip(gain, labels)) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(minimum_cut(gain, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_tables(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", None, "x"), (None, None, "<p>text</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(r.text for r in found.collect()) == ["", main_text(PAGE), "text"]
    assert extract_main_text(pages.limit(0)).count() == 0
