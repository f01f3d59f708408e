"""Quality rules judged by host.

Every document is measured by simple rules.  Rule failures are counted per host, each host's failure
rates are shrunk towards the corpus with an empirical beta prior (so that a host with three documents
isn't condemned by two of them), and the hosts' verdicts are joined back to their documents.

Nulls: a null text has no words and fails the base rule; documents with a null host form one host.
Repeated rows each count and each get a verdict.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import BYTE_BASE, BYTE_VALUES, between, chunks, mix, window_codes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

#: The most documents that the average may count for.
MOST_WEIGHT = 1000.0
#: Rule failures counted per host.
RULES = {
    "base": "n_words < 50 OR 100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text of a batch.

    Words are runs of characters other than ASCII white space, lines are cut at line feeds and count if
    they have a word, and a line that equals an earlier one is a duplicate.  A word is repeated if it
    lies in a three-word window that the text holds twice or more."""
    parts: dict[str, list[np.ndarray]] = {m: [] for m in MEASURES}
    for c in chunks(texts):
        n, owner = len(c.rows), c.owners()
        count = lambda where: np.bincount(where, minlength=n)[:n]
        byte_sum = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[c.bounds])
        white = (c.data == 32) | ((c.data >= 9) & (c.data <= 13))
        parts["n_words"].append(c.counts)
        parts["word_chars"].append(byte_sum(((c.data & 0xC0) != 0x80) & ~white))
        parts["n_symbols"].append(byte_sum(SYMBOLS[c.data]))

        cuts = np.unique(np.concatenate([np.flatnonzero(c.data == 10) + 1, c.bounds]))
        begin, end = cuts[:-1], cuts[1:]
        end = end - (c.data[end - 1] == 10) if len(end) else end
        filled = np.searchsorted(c.start, end) > np.searchsorted(c.start, begin)
        begin, end = begin[filled], end[filled]
        of = np.searchsorted(c.bounds, begin, "right") - 1
        codes = mix(between(c.byte_sums, begin, end, BYTE_BASE) + BYTE_VALUES[of % 256] * of.astype(np.uint64))
        parts["n_lines"].append(count(of))
        parts["n_dup_lines"].append(count(of) - count(of[np.unique(codes, return_index=True)[1]]))

        starts = np.flatnonzero(c.room() >= 3)
        codes = window_codes(c.codes, 3)[starts] + BYTE_VALUES[owner[starts] % 256] * owner[starts].astype(np.uint64)
        order = np.argsort(codes)
        same = codes[order][1:] == codes[order][:-1]
        twice = np.zeros(len(starts), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(owner) + 3, bool)
        for k in range(3):
            covered[starts[twice] + k] = True
        parts["n_repeat_words"].append(count(owner[covered[:len(owner)]]))
    return {m: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for m, v in parts.items()}


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, host, measures) of every document."""
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": b.column(0), "host": b.column(1), **measure(b.column(2))})

    kinds = dict(chosen.dtypes)
    schema = f"doc_id {kinds['doc_id']}, host {kinds['host']}, " + ", ".join(f"{m} long" for m in MEASURES)
    return chosen.mapInArrow(run, schema)


def prior_weight(mean: float, hosts: int, documents: int, squares: float, spread: float) -> float:
    """How many documents the average counts for in a host's rate: the size of the beta prior, by the method of moments.

    squares: the sum of the hosts' squared documents; spread: the sum over hosts of documents times squared distance
    from the average.  Part of the spread is mere chance, the more the smaller the hosts are; only the rest tells how
    much hosts really differ.  If nothing is left, hosts are taken to be alike."""
    chance = mean * (1 - mean)
    room = chance * (documents - squares / max(documents, 1) - (hosts - 1))
    alike = (spread - chance * (hosts - 1)) / room if room > 0 else 0.0
    return MOST_WEIGHT if alike <= 0 else min((1 - min(alike, 1.0)) / alike, MOST_WEIGHT)


def host_rates(measures: DataFrame) -> DataFrame:
    """Per host: documents, and for each rule its failures and its shrunk failure rate, the mean of the host's posterior."""
    hosts = measures.groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.expr(rule)).alias(f"{name}_failures") for name, rule in RULES.items()])
    n = F.col("n").cast("double")
    stats = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("documents"), F.sum(n * n).alias("squares"), *[x for name in RULES for x in (
        F.sum(f"{name}_failures").alias(f"{name}_sum"), F.sum(F.col(f"{name}_failures") * F.col(f"{name}_failures") / n).alias(f"{name}_squares"))]).first()
    for name in RULES:
        documents = stats.documents or 0
        mean = (stats[f"{name}_sum"] or 0) / max(documents, 1)
        spread = (stats[f"{name}_squares"] or 0.0) - mean * mean * documents
        weight = prior_weight(mean, stats.hosts, documents, stats.squares or 0.0, spread)
        hosts = hosts.withColumn(f"{name}_rate",
                                 (F.col(f"{name}_failures") + F.lit(weight * mean)) / (F.col("n") + F.lit(weight)))
    return hosts


def judge_by_host(docs: DataFrame, max_rate: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """One row per document: its measures, base_failed, the host's verdict host_ok, and kept.

    A host is rejected if its shrunk failure rate of any rule exceeds max_rate.  The measures are stored
    once in the checkpoint folder, as both the hosts' counts and the result need them."""
    measures = stored(measured(docs, id_col, text_col, host_col), "measures")
    bad = " OR ".join(f"{name}_rate > {max_rate}" for name in RULES)
    verdicts = host_rates(measures).select(F.col("host").alias("verdict_host"), (~F.expr(bad)).alias("host_ok"))
    return (measures.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
            .drop("verdict_host")
            .withColumn("base_failed", F.expr(RULES["base"]))
            .withColumn("kept", ~F.col("base_failed") & F.col("host_ok")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_by_host(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
