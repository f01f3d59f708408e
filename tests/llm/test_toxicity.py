"""Accuracy on held-out documents and odd input.  All texts are made up for the tests."""

from __future__ import annotations

import random

from tillroll.llm.toxicity import fit_chain, score

CATEGORIES = ("noisy", "rude")


def made_up_rows(n, seed):
    """Texts with a rude stem in changing forms, symbols in noisy ones; most rude texts are noisy."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rude = rng.random() < 0.2
        noisy = rng.random() < (0.8 if rude else 0.1)
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        if noisy:
            words = [w + "%%%" if rng.random() < 0.5 else w for w in words]
        for _ in range(rng.randrange(1, 4) if rude else 0):
            words.insert(rng.randrange(len(words)), "Bräzz" + rng.choice(["el", "ok,", "imus", "!"]))
        rows.append((i, " ".join(words), int(noisy), int(rude)))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, noisy int, rude int"
    known = spark.createDataFrame(made_up_rows(3000, 1), schema)
    chain = fit_chain(known, known.drop("text"), CATEGORIES)
    unseen = made_up_rows(400, 2)
    got = {r.id: r for r in score(spark.createDataFrame(unseen, schema), chain, CATEGORIES).collect()}
    assert sum((got[i].rude >= 0.5) == bool(rude) for i, _, _, rude in unseen) >= 396
    assert sum((got[i].noisy >= 0.5) == bool(noisy) for i, _, noisy, _ in unseen) >= 390


def test_labels_of_one_kind_nulls_and_empty_tables(spark):
    schema = "doc_id long, text string, noisy int, rude int"
    docs = spark.createDataFrame([(1, None, 0, 0), (1, None, 0, 0), (None, "", 0, None), (2, "a b", 0, 0)], schema)
    chain = fit_chain(docs, docs.drop("text"), CATEGORIES)
    assert [r.rude < 0.01 for r in score(docs, chain, CATEGORIES).collect()] == [True] * 4
    none = spark.createDataFrame([], schema)
    assert score(none, fit_chain(none, none.drop("text"), CATEGORIES), CATEGORIES).collect() == []
