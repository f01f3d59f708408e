"""Parsed documents against a plain search for every earlier window."""

from __future__ import annotations

import random
import re

from tillroll.llm.substring_dedup import WINDOW, drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    """Kept words by id."""
    seen, kept = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for p in range(len(words) - WINDOW + 1):
            window = tuple(words[p:p + WINDOW])
            if window in seen:
                gone.update(range(p, p + WINDOW))
            seen.add(window)
        kept[i] = [w for k, w in enumerate(words) if k not in gone]
    return kept


def made_up_rows(seed):
    """Documents of few different words that copy pieces of each other, with odd ones among them."""
    rng = random.Random(seed)
    texts = []
    for _ in range(120):
        words = [rng.choice(["aa", "b", "ç", "dé", "e\x85", "ff,"]) + str(rng.randrange(30)) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            if texts:
                source = WORD.findall(rng.choice(texts))
                a = rng.randrange(len(source) + 1)
                words[len(words) // 2:len(words) // 2] = source[a:a + rng.randrange(60)]
        texts.append("".join(w + rng.choice([" ", "\n", " \t "]) for w in words))
    line = "the same line again and again " * 40
    texts += ["", line, line, " ".join(["x"] * 100), "short text", "short text", texts[5], texts[5]]
    ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(ids, texts)) + [(6000, None)]


def test_equals_a_plain_search(spark):
    for seed in range(2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = drop_repeated_passages(docs).collect()
        want = plain(rows)
        assert len(got) == len(rows)
        for r in got:
            assert WORD.findall(r.text) == want[r.id]
            assert r.n_words - sum(r.lengths) == len(want[r.id])


def test_no_id_repeated_rows_and_carried_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, text + " tail", "c")]
    docs = spark.createDataFrame(rows, "key int, body string, id string")
    got = drop_repeated_passages(docs, "key", "body", carry=("id",)).collect()
    assert sorted((r.carried.id, r.text) for r in got) == [("a", text), ("a", text), ("b", text), ("c", "tail")]


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
