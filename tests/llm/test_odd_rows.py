"""Columns that are named like the jobs' own, nulls in any column and repeated rows change nothing.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated, find_benchmark_items
from tillroll.llm.host_rules import judge_by_host
from tillroll.llm.license_scan import scan_licences
from tillroll.llm.main_text import extract, fit_costs
from tillroll.llm.near_duplicates import near_duplicates, one_per_class
from tillroll.llm.sharding import shuffle_into_shards
from tillroll.llm.substring_dedup import drop_repeated_passages, without_repeated_passages
from tillroll.llm.toxicity import drop_toxic
from tillroll.llm.url_filter import RULES, judge_urls

CLASHING = ("id", "item", "item_row", "row", "words", "seeds", "seed", "n", "set", "root", "class_id", "member", "code", "times", "at",
            "carried", "anchors", "firsts", "labels", "pieces", "toxic", "junk", "part", "rank", "ends", "cell", "key", "place", "offset",
            "count", "host", "url", "html", "family", "probability", "features", "suffix", "blocked", "verdict", "side", "links")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(30)
    rows = [(i, text(60), "a", 0) for i in range(12)]
    rows += [(20, text(20) + " " + shared, "b", 0), (21, shared + " " + text(25), None, None), (22, rows[0][1], None, 0),
             (23, None, "a", None), (24, "", "a", 0), (None, text(40), "b", 0), rows[3], rows[3], (25, "Licensed under the MIT License.\n" + text(9), "a", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").withColumn("n_chars", F.char_length("text"))


@pytest.fixture(scope="module")
def wide(docs):
    return docs.select("*", *[F.lit(None if k % 2 else k).cast("int").alias(c) for k, c in enumerate(CLASHING)])


def rows(df):
    return sorted(map(repr, df.collect()))


def stages(spark):
    items = spark.createDataFrame([(1, "no such words anywhere in these texts"), (None, None)], "item_id int, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    return {"toxic": lambda d: drop_toxic(d, labels), "near": one_per_class, "repeats": without_repeated_passages,
            "leaks": lambda d: drop_contaminated(d, items)}


@pytest.mark.parametrize("name", ["toxic", "near", "repeats", "leaks"])
def test_stages_carry_clashing_columns(spark, docs, wide, name):
    stage = stages(spark)[name]
    got, want = stage(wide), stage(docs)
    assert got.columns == wide.columns
    assert rows(got.select(*docs.columns)) == rows(want)
    assert all(r["item"] is None and r["id"] == 0 for r in got.collect())


def test_operators_ignore_clashing_columns(spark, docs, wide):
    items = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 5")
    for job in (near_duplicates, drop_repeated_passages, lambda d: judge_by_host(d), scan_licences,
                lambda d: find_benchmark_items(d, items.withColumn("item", F.lit(1)))):
        assert rows(job(wide)) == rows(job(docs))
    shards = shuffle_into_shards(wide.withColumn("shard", F.lit(9)), 4)
    assert rows(shards.select(*wide.columns)) == rows(wide)
    assert sorted(r["count"] for r in shards.groupBy("shard").count().collect()) == [5, 5, 5, 6]


def test_pages_with_clashing_columns(spark):
    page = "<article><p>Some text, and more of it.</p></article><nav><a href='/'>Home</a></nav>"
    pages = spark.createDataFrame([(1, "http://www.net/x", page), (1, "http://www.net/x", page), (None, None, None)],
                                  "page_id long, url string, html string")
    wide = pages.select("*", *[F.lit(1).alias(c) for c in CLASHING if c not in ("url", "html")], F.lit("x").alias("text"))
    assert [r.text for r in extract(wide, fit_costs(wide)).collect()] == ["Some text, and more of it."] * 2 + [""]
    labelled = spark.createDataFrame([("http://a.com/", 0), (None, 1)], "url string, blocked int")
    found = judge_urls(wide, labelled, RULES)
    assert sorted((str(r.id), r.rule, r.verdict) for r in found.collect()) == [("1", "net/", "block")] * 2 + [("None", None, "allow")]
