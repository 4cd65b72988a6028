"""The main text of web pages. Pages and sites are made up for the tests."""

from __future__ import annotations

import random

import pytest

from badgeflow.llm.html_text import extract_text
from test_corpus_operators import sentence


def texts(spark, pages: dict[int, str], host: str = "http://a.org/") -> dict[int, str]:
    table = spark.createDataFrame([(k, f"{host}{k}", p) for k, p in pages.items()], "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract_text(table.repartition(3)).collect()}


def test_readers_comments_go_however_they_are_marked_up(spark):
    pages = {
        1: "<article class='post comments-open'><p>Story.</p><article><p>Nice one!</p></article></article>",
        2: "<article><p>Story.</p></article><div id='comments'><article class='comment-body'><p>Nice one!</p></article></div>",
        3: "<main><article><p>Story.</p></article><article class='comment comment-7'><p>Nice one!</p></article></main>",
        4: "<article><p>Story.</p><section class='comments-area'><p>Nice one!</p></section></article>",
    }
    assert texts(spark, pages) == dict.fromkeys(pages, "Story.")


def test_a_box_in_every_article_of_a_site_goes(spark):
    rng = random.Random(6)
    own = {k: (sentence(rng, 20), sentence(rng, 15)) for k in range(12)}
    box, table = "<div class='partners'><p>Our partners:</p><ul><li>Hotel Sol</li></ul></div>", "<table><tr><td>Same table</td></tr></table>"
    pages = {k: f"<article><p>{a}</p>{box}{table}<div><p>{b}</p></div></article>" for k, (a, b) in own.items()}
    assert texts(spark, pages) == {k: f"{a}\n\nSame table\n\n{b}" for k, (a, b) in own.items()}
    # On a few pages of many, or in edited copies of one article, such a box is the author's.
    few = pages | {100 + k: f"<article><p>{sentence(rng, 20)}</p></article>" for k in range(20)}
    assert all("Hotel Sol" in t for k, t in texts(spark, few).items() if k < 100)
    copies = {k: f"<article><p>{own[0][0]} {own[0][1]} {own[1][0]}</p>{box}<p>Version {k} of it</p></article>" for k in range(12)}
    assert all("Hotel Sol" in t for t in texts(spark, copies).values())


@pytest.mark.parametrize("part", [
    "<h2 id='social-impact'>{}</h2>", "<p id='nav-history'>{}</p>", "<section class='related-work'><p>{}</p></section>", "<p class='notice'>{}</p>",
    "<div class='share-price'>{}</div>",
])
def test_parts_named_after_what_they_are_about_stay(spark, part):
    assert texts(spark, {1: f"<article><p>One.</p>{part.format('Two.')}</article>"}) == {1: "One.\n\nTwo."}


@pytest.mark.parametrize("part", [
    "<div class='ad'>{}</div>", "<div class='google-ads top'>{}</div>", "<div class='related-posts'>{}</div>", "<div id='share_buttons'>{}</div>", "<aside>{}</aside>",
    "<div role='navigation'>{}</div>", "<p hidden>{}</p>", "<form><p>{}</p></form>",
])
def test_other_things_than_text_go(spark, part):
    assert texts(spark, {1: f"<article><p>One.</p>{part.format('Two.')}</article>"}) == {1: "One."}


def test_empty_tables_and_clashing_columns(spark):
    table = spark.createDataFrame([(1, "//a.org", "<p>" + "long " * 300_000, "x", "y")], "page_id long, url string, html string, host string, text string")
    assert extract_text(table.limit(0)).collect() == []
    assert extract_text(table).first().n_chars == 1_499_999
