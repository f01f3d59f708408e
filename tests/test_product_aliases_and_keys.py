"""Alias links, key search and the price gate against trying everything.  All rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import drift
from tillroll.plans.aliases import link_aliases


def test_aliases_match_all_pairs(spark):
    rng = random.Random(2)
    words = ["red", "MUG", "é", "tin", "7", "café", "of", "tea", "big", "set"]
    names = {f"{i:03}": " ".join(rng.choices(words, k=rng.randrange(1, 9))) for i in range(250)}
    names |= {"A": "Mug,RED", "B": "red  mug!", "a": "MUG red", "C": "SIN_DESCRIPCION", "D": "SIN_DESCRIPCION", "E": "?!", "F": "!", "G": None}
    df = spark.createDataFrame(list(names.items()), "stock_code string, nombre string").withColumn("id", F.lit(1))
    got = sorted(tuple(r) for r in link_aliases(df).collect())
    sets = {c: {w.upper() for w in re.findall(r"[^\W_]+", n)} for c, n in names.items() if n and n != "SIN_DESCRIPCION"}
    want = []
    for a, b in itertools.combinations(sorted(c for c, s in sets.items() if s), 2):
        shared, total = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared * 100 >= total * 80:
            want.append((a, b, names[a], names[b], (Decimal(shared) / total).quantize(Decimal("0.0001"), ROUND_HALF_UP)))
    assert len(want) > 50 and got == sorted(want)
    assert link_aliases(df.limit(0)).isEmpty()
    plan = link_aliases(df)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_prices_in_pence_are_refused(spark):
    prices = lambda *p: [Decimal(x) for x in p]
    month = {1: prices("1", "2", "3"), 2: prices("200", "250"), 3: [None], 4: prices("7", "7"), 5: prices("6", "6.5", "2")}
    lines = spark.createDataFrame([(m, p) for m, ps in month.items() for p in ps], "m int, unit_price decimal(18,4)")
    known = spark.createDataFrame([(Decimal(2),)] * 3, "unit_price decimal(18,4)")
    found = drift.judge_deliveries(known, lines, "m")
    assert [(m, n, refused) for m, n, _, _, refused in found] == [(1, 3, False), (2, 2, True), (3, 1, False), (4, 2, True), (5, 3, False)]
    assert found[0][2:4] == (Decimal(2), Decimal(2)) and found[2][2] is None
    nothing = drift.judge_deliveries(known.limit(0), lines.where("m = 2"), "m")
    assert [r[3:] for r in nothing] == [(None, False)]
    with pytest.raises(drift.PriceDrift, match="200.*2"):
        drift.Verdict(Decimal(200), Decimal(2), None).enforce()
