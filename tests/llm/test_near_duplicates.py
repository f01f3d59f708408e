"""Classes and links against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import near_duplicates as nd
from tillroll.llm.components import components


def plain(rows, threshold=0.8):
    """id: (class, links) by comparing all pairs of different sets."""
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1 if w else 0)))
    alike = lambda a, b: a == b or len(a & b) >= threshold * len(a | b)
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        new = {i: min(root[j] for j in sets if alike(sets[i], sets[j])) for i in sets}
        if new == root:
            break
        root = new
    return {i: (root[i], len({b for b in sets.values() if b != a and alike(a, b)})) for i, a in sets.items()}


def made_up_rows(seed=1):
    rng = random.Random(seed)
    rows = []
    for group in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 3, 9])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(3000)}"
            rows.append(" ".join(words))
    rows += ["", None, "  ", rows[0], rows[0]]
    return list(zip(rng.sample(range(10_000), len(rows)), rows))


@pytest.mark.parametrize("block", [512, 4])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = made_up_rows()
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: (r.class_id, r.n_links) for r in got} == plain(rows)


@pytest.mark.parametrize("crowd", [256, 20])
def test_near_copies_of_a_passage_that_longer_documents_hold(spark, monkeypatch, crowd):
    monkeypatch.setattr(nd, "CROWD", crowd)
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    rows, expected = [], {}
    for k in (0, 1000):
        passage = words(100)
        texts = [passage + words(9), passage + words(9)] + [passage + words(150) for _ in range(400)]
        rows += [(k + i, " ".join(t)) for i, t in enumerate(texts)]
        expected |= {k + i: (k + i, 0) for i in range(len(texts))} | {k: (k, 1), k + 1: (k, 1)}
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: (r.class_id, r.n_links) for r in got} == expected


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, 1), (5, text, 1), (7, text + " more", 2), (8, "another text", 3), (None, text, 4), (9, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count int")
    assert sorted(r["count"] for r in nd.one_per_class(docs).collect()) == [1, 3, 5]


def test_null_and_shared_ids(spark):
    words = [f"w{i}" for i in range(80)]
    near = lambda k: " ".join(words[:k] + [f"new{k}"] + words[k + 1:])
    rows = [(1, near(3)), (None, near(78)), (1, near(79)), (1, "unlike any other text at all"), (None, "nor is this one like them"), (None, near(78))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.id, r.class_id, r.n_links) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, 2), (None, 1, 2), (None, 1, 2), (1, 1, 2), (1, 1, 0), (None, None, 0)], key=str)
    left = {r.text for r in nd.one_per_class(docs).collect()}
    assert len(left) == 3 and {rows[3][1], rows[4][1]} < left


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 200), (300, 200), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 200: 100, 300: 100}


def test_runs_reach_the_recall():
    for n in (10, 10**6, 10**10):
        depth, runs = nd.plan(n, 0.8, 0.999)
        assert 1 - (1 - nd.survival(2 * depth, 0.8)) ** runs >= 0.999
