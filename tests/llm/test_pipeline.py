"""The stages one after the other on documents made up for the test."""

from __future__ import annotations

import numpy as np
import tiktoken

import corpus_pipeline
from tillroll.llm.packing import default_ranks_file, encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, carried int"


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def write_tables(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    texts = {1: words("a", 60), 2: words("a", 60), 3: words("a", 60) + " tail", 4: words("b", 40) + "\n" + words("a", 30),
             5: words("c", 50) + " " + words("item", 30), 6: None, 7: "", 8: words("a", 30)}
    rude = {100 + i: f"{words(f'd{i}x', 30)} rudeword" for i in range(30)}
    calm = {200 + i: words(f"e{i}x", 30) for i in range(30)}
    rows = [(i, t, "en", None, None if t is None else len(t), 7) for i, t in (texts | rude | calm).items()]
    labels = [(i, 1, int(i < 200)) for i in (rude | calm)]
    write_tables(spark, tmp_path, rows, labels, [(1, words("item", 30))])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == [tuple(x.replace("long", "bigint") for x in f.split()) for f in SCHEMA.split(", ")]
        kept.append({r.doc_id: r for r in docs.collect()})
    calm_ids = set(calm)
    assert set(kept[0]) == set(texts) | calm_ids
    assert set(kept[1]) == {1, 4, 5, 6, 8} | calm_ids
    assert set(kept[2]) == {1, 4, 5, 6} | calm_ids and kept[2][4].text.split() == words("b", 40).split()
    assert kept[2][4].n_chars == len(kept[2][4].text) and kept[2][6].text is None
    assert set(kept[3]) == {1, 4, 6} | calm_ids
    last = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id = 1").orderBy("start").collect()
    ids = np.frombuffer(b"".join(r.tokens for r in last), "<u4").tolist()
    assert isinstance(encoding(default_ranks_file()), tiktoken.Encoding)
    assert encoding(default_ranks_file()).decode(ids[:-1]) == texts[1]


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
