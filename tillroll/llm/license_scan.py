"""Finds licence notices in documents and names their family.

Every paragraph (line) is read, by overlapping windows of words, so that a notice is found however much text its line
holds.  The surest window speaks for its line.  A logistic regression over words and word pairs tells the licence
families and ordinary text apart.  It is trained on pieces of the notices below, against ordinary lines
and sentences that merely speak of licences.  How sure it must be is calibrated on examples held out from
training, so that at most one in a hundred ordinary ones passes.  A prediction stands only if the window
also shares enough word pairs with one of the family's notices.  A notice that is like none of them but speaks as
notices do is of an unknown family.

Everything runs as DataFrame expressions and Spark's own learner.  A line without two of the notices' words can't share
a notice's word pairs; its windows are not made.

Nulls: a null text has no paragraphs.  Repeated rows are each scanned.  An empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, sample_texts, small_table, stored

#: Usual notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the BSD license.", "SPDX-License-Identifier: BSD-3-Clause",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
              "CC BY 4.0", "CC BY-SA 4.0"],
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "isc": ["Licensed under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
            "Licensed under the Eclipse Public License, version 2.0.", "SPDX-License-Identifier: EPL-2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense",
                      "Released under the Unlicense.", "Licensed under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0",
                      "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    # notices of other licences, and how notices speak in general
    "unknown": ["Licensed under the Zlib License.", "This work is licensed under the Artistic License 2.0.", "Released under the Boost Software License.",
                "Licensed under the European Union Public Licence, version 1.2.", "This font is licensed under the SIL Open Font License, Version 1.1.",
                "SPDX-License-Identifier: Zlib", "SPDX-License-Identifier: BSL-1.0", "Licensed under the", "is licensed under the", "Released under the terms of the"],
}
FAMILIES = [*NOTICES]

#: Sentences that speak of licences but are no notices.
ORDINARY = [
    "She lost her driving licence on the way to the station and had to apply for a new one.",
    "The restaurant was granted a license to serve wine until midnight.", "You need permission from the owner to enter the field.",
    "The software company raised the price of a license for the third time this year.", "Poetic licence allows the author to bend the facts.",
    "Permission to land was refused because of the fog.", "The public debated the new law on fishing licences.",
    "He asked for permission to leave the table early.", "The general public was free to use the library.",
    "The shop was released under the terms of the agreement with the bank.", "The driver was licensed under the old rules.",
    "Under the terms of the contract the license fee is due in March.", "A license plate was found under the bridge.",
]

#: Words of notices that any text may have.
COMMON = frozenset("a all an and any are as be can file following for found free in is it library made may met not of on or person possible program "
                   "public purpose that the this to under use version with without work you 0 1 2 3".split())

FEATURES, LEAST_SHARED = 1 << 14, 0.6
#: Words in a window, and from one window to the next.  Every run of WINDOW - STEP words lies whole in a window.
WINDOW, STEP = 24, 6


def words_and_pairs(text: Column) -> tuple[Column, Column]:
    """The words of a text without case and punctuation, and its pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.filter(F.zip_with(words, after, lambda a, b: F.concat_ws(" ", a, b)), lambda p: p.contains(" "))
    return words, pairs


def windows(line: Column) -> Column:
    """A line's overlapping runs of words; a short line is one window."""
    words = F.split(F.trim(line), r"\s+")
    last = F.greatest(F.ceil((F.size(words) - WINDOW) / STEP), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.array_join(F.slice(words, k * STEP + 1, WINDOW), " "))


def telling_words() -> list[str]:
    """The notices' words that few other texts have."""
    return sorted({w for notices in NOTICES.values() for t in notices for w in re.findall(r"[^\W_]+", t.lower())} - COMMON)


def speaks_of_licences(line: Column) -> Column:
    """Whether a line has two of the notices' telling words."""
    words = F.split(F.lower(line), r"[^\p{L}\p{N}]+")
    return F.size(F.array_intersect(words, F.array(*map(F.lit, telling_words())))) > 1


def with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add the word pairs of a text, and its hashed words and pairs."""
    words, pairs = words_and_pairs(F.col(text_col))
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashed.transform(df.withColumn("pairs", F.array_distinct(pairs)).withColumn("terms", F.concat(words, "pairs"))).drop("terms")


def examples(docs: DataFrame, max_lines: int) -> DataFrame:
    """(text, label): every run of 4, 7, 12 or more words of a notice, ordinary sentences, and lines of the corpus
    that don't speak of licences; the label after the last family is the unknown one."""
    spark = docs.sparkSession
    rows = [{"text": t, "label": k} for k, f in enumerate(FAMILIES) for t in NOTICES[f]]
    rows += [{"text": t, "label": len(FAMILIES)} for t in ORDINARY]
    whole = small_table(spark, rows, "text string, label double")
    words = F.split("text", r"\s+")
    pieces = (whole.withColumn("size", F.explode(F.array(F.lit(4), F.lit(7), F.lit(12), F.lit(20)))).where(F.size(words) > F.col("size"))
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("size") + 1)))
              .where((F.col("label") == len(FAMILIES)) | (F.col("size") > 4) | (F.col("at") == 1))
              .select(F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("text"), "label"))
    lines = (sample_texts(docs, "text", max_lines // 10)
             .select(F.explode(F.slice(F.split("text", "\n"), 1, 10)).alias("text")).where(~speaks_of_licences(F.col("text")))
             .withColumn("label", F.lit(float(len(FAMILIES)))))
    # a whole notice counts as much as all its pieces
    return whole.withColumn("copies", F.explode(F.sequence(F.lit(1), F.lit(8)))).drop("copies").union(pieces).union(lines)


def fit(docs: DataFrame, max_lines: int = 5_000) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and how sure it must be of a family.  max_lines bounds the lines taken from the corpus."""
    known = stored(with_terms(examples(docs, max_lines), "text").select("text", "features", "label"), "licence_examples")
    held_out = (F.pmod(F.xxhash64("text"), F.lit(5)) == 0) & (F.col("label") == len(FAMILIES))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(known.where(~held_out))
    sure = F.array_max(F.slice(vector_to_array("probability"), 1, len(FAMILIES)))
    bar = model.transform(known.where(held_out)).agg(F.percentile(sure, 0.99)).first()[0]
    return model, max(bar or 0.0, 0.5)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: id, paragraph (its line, from 0), family, probability, and the share of word pairs
    in common with the family's closest notice."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model, bar = fit(chosen)
    lines = (chosen.select("id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")).where(speaks_of_licences(F.col("line")))
             .withColumn("row", F.monotonically_increasing_id()).withColumn("line", F.explode(windows(F.col("line"))))
             .where(speaks_of_licences(F.col("line"))))
    chances = F.slice(vector_to_array("probability"), 1, len(FAMILIES))
    judged = (model.transform(with_terms(lines, "line")).withColumn("chances", chances)
              .withColumn("probability", F.array_max("chances")).where(F.col("probability") >= bar)
              .withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("chances", F.col("probability")).cast("int"))))

    # each family's notices beside the general ones
    templates = [{"family": f, "notice": t, "general": g} for f in FAMILIES for g, notices in ((False, NOTICES[f]), (True, NOTICES["unknown"])) for t in notices]
    pairs = words_and_pairs(F.col("notice"))[1]
    notices = (small_table(docs.sparkSession, templates, "family string, notice string, general boolean").groupBy("family")
               .agg(F.collect_list(F.when(~F.col("general"), pairs)).alias("own"), F.collect_list(F.when(F.col("general"), pairs)).alias("general")))
    shared = lambda notices: F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect(n, "pairs")) / F.least(F.size(n), F.size("pairs"))))
    confirmed = F.col("own_share") >= LEAST_SHARED
    return (judged.join(F.broadcast(notices), "family").withColumns({"own_share": shared("own"), "general_share": shared("general")})
            .withColumn("shared", F.when(confirmed, F.col("own_share")).otherwise(F.col("general_share")))
            .withColumn("family", F.when(confirmed, F.col("family")).otherwise("unknown")).where(F.col("shared") >= LEAST_SHARED)
            .groupBy("row").agg(F.max_by(F.struct("id", "paragraph", "family", "probability", "shared"),
                                         F.struct(F.col("family") != "unknown", "probability", "shared")).alias("best"))
            .select("best.*"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan_licences(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
