"""Measures against a plain version, and the effect of the hosts' verdicts."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from tillroll.llm.host_rules import judge_by_host, measure, prior_weight

WORD = re.compile(r"[^\x20\x09-\x0D]+")

TEXTS = [None, "", " \n\t", "a", "a b c a b c", "x x x x", "é|ü #1\nsame line\nsame line\n\n\nsame line ", "\x1c a b c",
         "one\ntwo\none\n one\none", "a b\nc a b\nc", "word " * 200, "q\r\nq\r\nq"]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_version():
    got = measure(pa.array(TEXTS))
    assert list(zip(*(v.tolist() for v in got.values()))) == [plain(t) for t in TEXTS]


def test_measures_of_an_empty_batch():
    assert all(len(v) == 0 for v in measure(pa.array([], pa.string())).values())


def test_bad_host_takes_its_good_documents_along_but_a_small_host_is_spared(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good, "fine", 1) for i in range(300)] + [(1000 + i, "short", "bad", 1) for i in range(200)]
    rows += [(2000, good, "bad", 1), (3000, "short", "small", 1), (3001, good, "small", 1), (3002, None, None, 1),
             (3002, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host int")
    got = {r.doc_id: r for r in judge_by_host(docs).collect()}
    assert got[0].kept and not got[2000].kept and not got[2000].base_failed
    assert got[3001].kept and not got[3000].kept and not got[3002].kept
    assert judge_by_host(docs).count() == len(rows)


def test_two_bad_documents_of_three_condemn_no_host_among_many_small_ones(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, "short" if i % 5 == 0 else good, f"h{i}") for i in range(500)]
    rows += [(1000 + 3 * h + k, "short" if (h * 3 + k) % 5 == 0 else good, f"t{h}") for h in range(60) for k in range(3)]
    rows += [(5000, "short", "new"), (5001, "short", "new"), (5002, good, "new")]
    got = {r.doc_id: r for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[5002].kept and got[1].kept and not got[5000].kept


def test_hosts_that_differ_keep_their_own_rates():
    alike = prior_weight(0.2, 100, 1000, 100 * 10.0 ** 2, 0.16 * 99)
    apart = prior_weight(0.2, 100, 1000, 100 * 10.0 ** 2, 0.16 * 900)
    assert alike == 1000 and apart < 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_by_host(docs).collect() == []
