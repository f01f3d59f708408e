"""Exact sizes, whole rows, and the spread of the counts that are drawn."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import sharding


@pytest.mark.parametrize("cell_rows", [500_000, 7])
def test_every_row_has_one_place_and_shards_are_even(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(sharding, "CELL_ROWS", cell_rows)
    rows = [(i % 90, None if i % 7 == 0 else f"t{i % 11}", "old") for i in range(1001)]
    got = sharding.shuffle_into_shards(spark.createDataFrame(rows, "part int, at string, slot string").repartition(7), 8, 5).collect()
    assert Counter((r.part, r.at) for r in got) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert sharding.shuffle_into_shards(spark.createDataFrame([], "a int"), 4).collect() == []
    assert len(sharding.shuffle_into_shards(spark.createDataFrame([(1,), (1,)], "a int"), 4).collect()) == 2


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    got = np.array([sharding.hypergeometric(rng, 300, 700, 50) for _ in range(4000)])
    assert abs(got.mean() - 15) < 0.2 and abs(got.var() - 50 * 0.3 * 0.7 * 950 / 999) < 0.8
    assert 0 <= sharding.hypergeometric(rng, 10**12, 10**13, 10**9) <= 10**9
    cells = np.array([sharding.communication_matrix([300, 50, 650], 2, seed)[1, 0] for seed in range(2000)])
    assert abs(cells.mean() - 25) < 0.4 and abs(cells.var() - 50 * 0.25 * 950 / 999) < 1.2
    matrix = sharding.communication_matrix([10, 0, 33, 7], 6, 2)
    assert matrix.sum(axis=1).tolist() == [10, 0, 33, 7] and sorted(matrix.sum(axis=0).tolist()) == [8, 8, 8, 8, 9, 9]


def test_many_and_very_large_partitions():
    for partitions in ([70_000] * 100_000, [3 * 10**9, 5, 10**9]):
        matrix = sharding.communication_matrix(partitions, 24, 3)
        assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == partitions
        assert np.ptp(matrix.sum(axis=0)) <= 1


def test_registered_columns_match_a_plain_version(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = sharding.shard_documents(spark, tables).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    counts = Counter(r.shard for r in got)
    assert len(got) == len(texts) and set(counts) <= set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
