"""Hard negatives against scoring all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives
from tillroll.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string"


def plain(rows, anchors):
    out = []
    for a, x, label in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, y, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(window)]
    return sorted(out)


def rows_in_groups(n, seed, dim=12):
    """Groups of like vectors with mixed labels, exact copies among them."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(6, dim)) * 60
    x = np.floor(middles[rng.integers(6, size=n)] * rng.uniform(0.2, 1, (n, 1)) + rng.normal(size=(n, dim)) * 12)
    x[n // 2:n // 2 + n // 3] = x[0]
    return [(i, v.tolist(), "abc"[k]) for i, (v, k) in enumerate(zip(x, rng.integers(3, size=n)))]


@pytest.mark.parametrize("block", [16_384, 50])
def test_same_as_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = rows_in_groups(240, 7)
    odd = [(900, None, "a"), (905, [1.0] * 12, None), (910, [float("nan")] + [9.0] * 11, "a"), (915, [None] + [9.0] * 11, "b"),
           (920, [float("inf")] * 12, "b"), (925, [1.0], "a"), (930, [], "a")]
    df = spark.createDataFrame(rows + odd, SCHEMA).select("*", *[F.lit(1).alias(c) for c in ("id", "size", "vector", "found", "score", "place")])
    got = sorted(tuple(r) for r in mine_hard_negatives(df, df.where("vec_id % 5 = 0")).collect())
    want = plain(rows, set(range(0, 240, 5)))
    assert len(want) > 100 and got == want


def test_plain_numbers_without_likeness(spark):
    rng = np.random.default_rng(1)
    rows = [(i, np.floor(rng.normal(size=16) * 40).tolist(), "xy"[i % 2]) for i in range(200)] + [(500, [0.0] * 16, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in mine_hard_negatives(df, df.where("vec_id % 20 = 0")).collect())
    assert got == plain(rows, {i for i, _, _ in rows if i % 20 == 0})


def test_no_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, [1.0], "a"), (2, [2.0], "b")], SCHEMA)
    assert mine_hard_negatives(df, df.limit(0)).isEmpty()
    assert mine_hard_negatives(df.limit(0), df).isEmpty()
    assert mine_hard_negatives(df, df).isEmpty()
