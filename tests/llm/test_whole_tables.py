"""Jobs over whole folders of tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm.host_rules import judge_documents
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.packing import pack_documents
from tillroll.llm.substring_dedup import deduplicate_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW = 20


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()}


def test_repeated_passages_are_cut(spark, tiny, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    seen, removed = set(), defaultdict(set)
    for i in sorted(words):
        for start in range(len(words[i]) - WINDOW + 1):
            window = tuple(words[i][start:start + WINDOW])
            if window in seen:
                removed[i].update(range(start, start + WINDOW))
            seen.add(window)
    want = {}
    for i, w in words.items():
        kept = " ".join(x for k, x in enumerate(w) if k not in removed[i])
        want[i] = (len(w), len(removed[i]), hashlib.sha256(kept.encode()).hexdigest())
    got = deduplicate_passages(spark, tiny).collect()
    assert len(got) == len(want) and {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert any(removed.values())


def test_measures_of_documents(spark, tiny, texts):
    def measures(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        n = len(words)
        return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                n < 50 or 100 * len(repeated) > 50 * n)

    got = judge_documents(spark, tiny).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got} == {
        i: measures(t) for i, t in texts.items()}
    assert not any(r.kept for r in got if r.base_failed)


def test_sequences_hold_every_token_once(spark, tiny, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    at, used, rows = Counter(), Counter(), pack_documents(spark, tiny).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        at[r.doc_id] += r.length
    assert at == {i: len(x) for i, x in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048


def test_main_text_of_every_page(spark, tiny):
    pages = Counter(r.page_id for r in spark.read.parquet(f"{tiny}/pages.parquet").select("page_id").collect())
    got = extract_main_text(spark, tiny).collect()
    assert Counter(r.page_id for r in got) == pages
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() and "\n\n" not in r.text for r in got)
    assert sum(r.n_chars > 0 for r in got) > 0.9 * len(got)
