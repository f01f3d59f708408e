"""Parsing, rules, and held-out accuracy of the trees.  All addresses are made up for the tests."""

from __future__ import annotations

import random

from tillroll.llm.url_filter import RULES, judge_urls


def made_up_urls(n, seed):
    """Unwanted hosts have hyphens and digits."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 8)))
    rows = []
    for i in range(n):
        bad = rng.random() < 0.3
        host = f"{word()}-{word()}{rng.randrange(100)}" if bad else word()
        rows.append((i, f"https://{host}.example.com/{word()}/{rng.randrange(1000)}", int(bad)))
    return rows


def test_parts_and_rules(spark):
    cases = [
        (1, "HTTP://WWW.Example.NET/en/a?b#c", "www.example.net", "/en/a", "example.net/en/", "allow"),
        (2, "http://x.net/EN", "x.net", "/EN", "net/", "block"),
        (3, "http://x.net?a=/", "x.net", "", None, "allow"),
        (4, "http://example.com/de/#/x", "example.com", "/de/", "example.com/de/", "block"),
        (5, "http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (6, "a://b.org/fr/://c.net/", "b.org", "/fr/://c.net/", "org/fr/", "allow"),
        (7, None, "", "", None, "allow"), (7, "no address", "", "", None, "allow"), (8, "x://ÀB.net/", "Àb.net", "/", "net/", "block"),
    ]
    pages = spark.createDataFrame([(c[0], c[1], 0) for c in cases], "page_id long, url string, host int")
    none = spark.createDataFrame([], "url string, blocked int")
    got = judge_urls(pages, none, RULES).collect()
    assert sorted(map(str, [(r.id, r.url, r.host, r.path, r.rule, r.verdict) for r in got])) == sorted(map(str, cases))


def test_held_out_accuracy(spark):
    schema = "page_id long, url string, blocked int"
    unseen = made_up_urls(300, 2) + [(1000, None, 0), (1001, "", 0)]
    got = judge_urls(spark.createDataFrame(unseen, schema), spark.createDataFrame(made_up_urls(500, 1), schema), RULES).collect()
    want = {i: bad for i, _, bad in unseen[:300]}
    assert len(got) == len(unseen)
    assert sum((r.verdict == "block") == bool(want[r.id]) for r in got if r.id in want) >= 290


def test_empty_table(spark):
    schema = "page_id long, url string, blocked int"
    assert judge_urls(spark.createDataFrame([], schema), spark.createDataFrame(made_up_urls(50, 1), schema), RULES).collect() == []
