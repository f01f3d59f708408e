"""Notices, some reworded, among text that merely speaks of licences."""

from __future__ import annotations

from tillroll.llm.license_scan import NOTICES, scan_licences, telling_words

FOUND = {
    1: "Licensed under the Apache License, Version 2.0.", 2: "released under the mit license", 3: "Licensed under CC BY-NC 4.0.",
    4: "This work is licensed under the GNU General Public License, version 3.", 5: "This book is licensed under CC BY 4.0.",
    6: "The code is licensed under the BSD 3-Clause License.",
    30: "Redistribution and use in source and binary forms, with or without modification, are permitted",
    31: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", 32: "CC BY 4.0",
    33: "made available under the terms of the Eclipse Public License 2.0", 34: "This is free and unencumbered software released into the public domain.",
    35: "SPDX-License-Identifier: ISC", 36: "it under the terms of the GNU Affero General Public License as published by",
    37: "This book is licensed under the Fictional Publishers License.",
}
FAMILY = {1: "apache", 2: "mit", 3: "cc-by-nc", 4: "gpl", 5: "cc-by", 6: "bsd", 30: "bsd", 31: "isc", 32: "cc-by", 33: "epl",
          34: "public-domain", 35: "isc", 36: "agpl", 37: "unknown"}
CLEAN = {
    10: "The taxi driver showed his license and drove off.", 11: "A licence to print money, they said.", 12: None, 13: "",
    15: "The work was free to use, and the author permitted it.", 16: "He was released under the terms of the new law last year.", 14: "Nothing here.\n\n",
}


def test_families_are_found_and_ordinary_text_is_not(spark):
    rows = [(i, f"Some text before.\n{t}\nAnd after.", "x") for i, t in FOUND.items()] + [(i, t, "x") for i, t in CLEAN.items()]
    rows += [(1, FOUND[1], "x"), (None, FOUND[2], "x")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, family string")).collect()
    assert sorted(((r.id, r.paragraph, r.family) for r in got), key=str) == sorted(
        [(i, 1, f) for i, f in FAMILY.items()] + [(1, 0, "apache"), (None, 0, "mit")], key=str)


def test_notices_inside_long_lines(spark):
    words = "the rain kept on and nobody went out as far as we could tell that day".split()
    around = " ".join(words[k * 7 % len(words)] for k in range(250))
    rows = [(i, f"{around} {t} {around}") for i, t in FOUND.items()] + [(20, f"{around} {around}"), (1, f"{around} {FOUND[1]} {around}")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.paragraph, r.family) for r in got) == sorted([(i, 0, f) for i, f in FAMILY.items()] + [(1, 0, "apache")])


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_notice_has_telling_words():
    words = set(telling_words())
    known = [t for f, notices in NOTICES.items() if f != "unknown" for t in notices]
    assert all(len(words & set("".join(c if c.isalnum() else " " for c in t.lower()).split())) > 1 for t in known)
