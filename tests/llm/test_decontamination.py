"""Tiling on small lists and the search for items in documents."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm.decontamination import drop_contaminated, find_benchmark_items, tiles


def plain_tiles(a, b, least):
    """Greedy string tiling by trying every pair of places."""
    used_a, used_b, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a and j + k not in used_b:
                    k += 1
                best = max(best, (k, -i, -j))
        if best[0] < least:
            return total
        used_a.update(range(-best[1], -best[1] + best[0]))
        used_b.update(range(-best[2], -best[2] + best[0]))
        total += best[0]


def test_tiles_cover_as_much_as_a_plain_search():
    rng = random.Random(3)
    for _ in range(30):
        a = np.array([rng.randrange(1, 40) for _ in range(40)], np.uint64)
        cut = rng.randrange(40)
        b = np.concatenate([a[cut:], [99], a[:cut]]).astype(np.uint64)
        found = tiles(a, b, 5)
        assert all((a[i:i + n] == b[j:j + n]).all() for i, j, n in found)
        assert sum(n for *_, n in found) == plain_tiles(a.tolist(), b.tolist(), 5)
    assert tiles(np.zeros(0, np.uint64), np.ones(9, np.uint64)) == []


def test_items_are_found_whole_and_reordered(spark):
    item = [f"q{i}" for i in range(40)]
    other = " ".join(f"noise{i}" for i in range(60))
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, " ".join(f"z{i}" for i in range(30)))],
                                  "item_id long, text string")
    rows = [
        (10, f"{other} {' '.join(item)} {other}"),
        (11, f"{other} {' '.join(item[20:]).upper()}. And, {' '.join(item[:20])}! {other}"),
        (12, f"{other} {' '.join(item[:12])} {other}"),
        (13, other), (14, None), (15, ""), (16, "too short"), (None, " ".join(item)), (13, other),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_benchmark_items(docs, items).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.item_id, r.coverage) for r in got if r.contaminated} == {(10, 1, 1.0), (11, 1, 1.0), (16, 2, 1.0), (None, 1, 1.0)}


def test_same_documents_as_tiling_all_pairs(spark):
    rng = random.Random(8)
    phrases = [[f"p{k}{i}" for i in range(7)] for k in range(6)]  # shared by many items and documents
    text = lambda n: [w for _ in range(n) for w in (rng.choice(phrases) if rng.random() < 0.7 else [f"w{rng.randrange(500)}"] * 3)]
    items = {i: text(rng.randrange(1, 6)) for i in range(15)} | {20: ["only"], 21: ["two", "words"]}
    docs = {i: text(rng.randrange(1, 8)) for i in range(60)} | {100: ["an", "only", "child"], 101: ["words", "two"], 102: ["in", "two", "words"]}
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} int, text string")
    got = {r.id: r.n_items for r in find_benchmark_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    want = {d: sum(plain_tiles(item, words, min(5, len(item))) >= 0.6 * len(item) for item in items.values()) for d, words in docs.items()}
    assert sum(want.values()) > 20 and got == want


def test_documents_are_dropped_by_their_text(spark):
    leak = " ".join(f"q{i}" for i in range(20))
    rows = [(None, leak), (1, "fine words"), (1, f"so {leak}"), (2, leak), (None, "clean"), (3, None), (1, "fine words")]
    left = drop_contaminated(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame([(1, leak)], "item_id int, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, "fine words"), (1, "fine words"), (None, "clean"), (3, None)], key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(none, items).collect() == []
    one = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    assert [r.contaminated for r in find_benchmark_items(one, items).collect()] == [False]
