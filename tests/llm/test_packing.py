"""Packed tokens put together again, against the reference tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import default_ranks_file, pack, power_of_two_pieces, write_buckets

TEXTS = ["", None, "Hello  world\n\n  again", "naïve café — ‘quoted’ 東京 🙂", "a<|endoftext|>b", "\x00 \x1f tab\t\t", "x" * 5000,
         " ".join(f"word{i}" for i in range(3000)), "Hello  world\n\n  again"]


def test_pieces():
    for n in range(1, 70):
        pieces = power_of_two_pieces(n, 16)
        assert sum(pieces) == n and all(p & (p - 1) == 0 and p <= 16 for p in pieces) and pieces == sorted(pieces)[::-1]


def test_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(i % 8, t, i) for i, t in enumerate(TEXTS)], "doc_id int, text string, length int")
    rows = pack(docs, default_ranks_file(), longest=64).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [(i % 8, reference.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(TEXTS)]
    got = []
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.tokens) == 4 * r.length
        if r.start == 0:
            got.append((r.id, []))
        assert len(got[-1][1]) == r.start
        got[-1][1].extend(np.frombuffer(r.tokens, "<u4").tolist())
    assert sorted(got) == sorted(want)
    write_buckets(pack(docs, default_ranks_file(), longest=64), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).where("length = 64 AND octet_length(tokens) != 256").count() == 0


def test_longest_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(spark.createDataFrame([(1, "a")], "doc_id int, text string"), default_ranks_file(), longest=1000)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id int, text string"), default_ranks_file()).collect() == []
