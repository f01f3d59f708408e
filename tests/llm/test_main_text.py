"""Pages made up for the tests, and the cut against trying all labellings."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from tillroll.llm.main_text import extract, fit_costs, least_cut, main_text

PROSE = "It was a long day, and the rain kept on. Nobody went out, as far as we could tell."
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href='/b>c'>News &amp; more</a></li></ul></nav><div class="ad">{p} Buy now.</div>
<article><h1>A day</h1><p><b>{p}<br>{p}<p>Short.</p><!-- <p>hidden</p> --><p>Caf&eacute;&nbsp;&lt;b&gt;
  4 &gt; 3</p><div class="comments"><p>{p}</p></div></article><aside><p>{p}</p></aside><form>Name <button>Send</button></form>
<footer>&copy; us. {p}</footer></body></html>""".format(p=PROSE)
#: The same without telling names or tags.
BARE = "<div><div><a href=a>Home</a></div><div><a href=b>News</a></div><div><a href=c>Contact us</a></div></div>" \
       f"<div><p>{PROSE} {PROSE}</p><p>Short one.</p><p>{PROSE} {PROSE}</p></div><div><a href=d>Terms of use</a></div>"
#: Pages to learn from: links in menus and notices, prose in articles.
LEARNT = [f"<nav><a href=a>Item {i}</a></nav><article><p>{PROSE * (1 + i % 3)}</p></article><aside>Read <a href=b>more of {i}</a></aside>"
          for i in range(20)]


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, "u", BARE), (3, None, None), (4, "u", ""), (4, "u", ""), (5, "u", "just text"), (6, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    learnt = spark.createDataFrame([(x,) for x in LEARNT], "html string")
    got = extract(pages, fit_costs(learnt)).collect()
    texts = {r.id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts[1] == f"A day\n{PROSE} {PROSE}\nShort.\nCafé <b> 4 > 3"
    assert texts[2] == f"{PROSE} {PROSE}\nShort one.\n{PROSE} {PROSE}"
    assert texts[3] == texts[4] == ""


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract(pages, fit_costs(pages)).collect() == []


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(40):
        n = 6
        content, other = (np.array([rng.choice([0, rng.random() * 3]) for _ in range(n)]) for _ in range(2))
        edges = {(a, b): rng.random() for a in range(n) for b in range(a) if rng.random() < 0.5}
        cost = lambda x: sum(content[k] if x[k] else other[k] for k in range(n)) + sum(c for (a, b), c in edges.items() if x[a] != x[b])
        assert abs(cost(least_cut(content, other, edges)) - min(map(cost, itertools.product([True, False], repeat=n)))) < 1e-6


LONG = " ".join([PROSE] * 3)
STORY = f"<h1>A day</h1><p>{LONG}</p><p>{PROSE} {PROSE}</p>"
TEXT = f"A day\n{LONG}\n{PROSE} {PROSE}"
MENU = "<div><a href=a>Home</a> <a href=b>News</a> <a href=c>Contact us</a></div>"
PAGES = {
    "a form around the page": f"<body><form><nav><a href=a>Home</a></nav><article>{STORY}</article><footer>Us.</footer></form></body>",
    "a wrapper named after its sidebar": f"<div class='page has-sidebar'><div>{STORY}</div><div class=sidebar><a href=a>More</a></div></div>",
    "a menu cell beside an article cell": f"<table><tr><td><a href=a>Home</a> <a href=b>News</a></td><td>{LONG}</td></tr></table>",
    "plain siblings": f"{MENU}<div>{LONG}</div><div><a href=d>Terms of use</a> <a href=e>Privacy</a></div>",
    "an unnamed advert": f"<article><h1>A day</h1><p>{LONG}</p><p>Special offer: buy now with free shipping, 50% off!</p><p>{PROSE} {PROSE}</p></article>",
    "a misleading name": f"<div><p>{LONG}</p><p class=banner>{LONG}</p><p>{LONG}</p></div><div class=banner>Hello.</div>",
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_costs(spark.createDataFrame([(x,) for x in LEARNT], "html string"))


@pytest.mark.parametrize("name", PAGES)
def test_the_cut_finds_the_article_alone(weights, name):
    want = {"a menu cell beside an article cell": LONG, "plain siblings": LONG, "a misleading name": "\n".join([LONG] * 3)}
    assert main_text(PAGES[name], weights) == want.get(name, TEXT)


def test_thousands_of_blocks(weights):
    page = "".join(f"<div><p>{PROSE} {PROSE}</p></div><div class=share><a href=a>Share {i}</a></div>" for i in range(4_000))
    begin = time.process_time()
    assert main_text(page, weights).count("\n") == 3_999
    assert time.process_time() - begin < 5
