"""Nearest neighbours against measuring all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import vector_graph
from tillroll.llm.vector_graph import find_nearest, index, search_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, queries, k=10):
    """Per query its nearest rows by exact distance, then id."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        d = np.sqrt(((x - x[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, d)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(d[i])) for i in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(90)] + [(i, [1.0] * 8) for i in range(100, 140)]
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [1.0] * 7 + [None]), (204, [float("nan")] + [1.0] * 7), (205, [float("inf")] * 8),
           (206, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, SCHEMA).select("*", *[F.lit(1).alias(c) for c in ("id", "vector", "size", "shard", "score", "block")])
    got = found(find_nearest(index(df), df.where("vec_id % 10 = 0 OR vec_id > 200")))
    want = plain(rows, [i for i, _ in rows if i % 10 == 0])
    assert set(got) == set(want)
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([d for _, d in got[q]], [d for _, d in want[q]], atol=1e-12)


def test_few_or_no_candidates(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(find_nearest(index(df), df)) == {1: [(2, 2 ** 0.5)], 2: [(1, 2 ** 0.5)]}
    assert find_nearest(index(df.limit(0)), df).isEmpty()
    assert find_nearest(index(df), df.limit(0)).isEmpty()


def test_query_blocks_and_shards_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(300)], SCHEMA)
    queries = df.where("vec_id % 7 = 0")
    once = found(find_nearest(index(df), queries))
    monkeypatch.setattr(vector_graph, "SHARD", 60)
    monkeypatch.setattr(vector_graph, "QUERIES", 9)
    assert found(find_nearest(index(df), queries)) == once


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_recall(spark, data_root, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    got = found(search_embeddings(spark, f"{data_root}/{folder}"))
    want = plain(rows, list(got))
    assert len(got) == sum(i % 100 == 0 for i, _ in rows)
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want])
    assert recall >= 0.95
