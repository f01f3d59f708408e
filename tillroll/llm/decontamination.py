"""Finds benchmark items in documents by greedy string tiling.

Documents and items are cut into words without case and punctuation.  Five-word windows that a document
shares with an item are the seeds that join them.  Each joined pair is then tiled: the longest match not
yet covered is marked on both sides, again and again, with Karp-Rabin fingerprints of running windows,
until no match of five words is left.  The share of the item that its tiles cover doesn't depend on their
order, so a passage whose sentences were moved about is found as well.  An item under five words is one seed.

An item that is covered far enough shares many of its seeds, so at least one of its rarest.  Only on those are
documents and items joined: a phrase that many of both have makes no pairs.

Windows of documents are first held against a bitmap of the items' windows.  Its size is fixed, whatever
the number of items; it only saves rows, as the join on seeds is exact.  What is kept of a document are the
runs of words that may be in an item, all that tiling needs.

Nulls: a null text is empty.  Items without words are never found.  Repeated rows and
rows with a null id are each judged for themselves.  Without items every document is clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import FOLDED, PUNCTUATION, Chunk, chunks, lists, window_codes

SEED = 5
BITS = 24


def windows_of(c: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of some words begin that stay within a text, and their fingerprints."""
    starts = np.flatnonzero(c.room() >= size)
    return starts, window_codes(c.codes, size)[starts]


def seeds_of(c: Chunk, short: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of each item of a chunk one after the other, and how many it has.

    short: for each length under five words, which words belong to an item of that length."""
    found = [windows_of(c, SEED)] + [(at[mask[at]], codes[mask[at]]) for n, mask in short.items() for at, codes in [windows_of(c, n)]]
    starts, codes = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(starts, kind="stable")
    return codes[order], np.bincount(c.owners()[starts], minlength=len(c.rows))[:len(c.rows)]


def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, text) to (item, its words' fingerprints, its seeds' fingerprints)."""
    for b in batches:
        for c in chunks(b.column(1), PUNCTUATION, FOLDED):
            codes, counts = seeds_of(c, {n: np.repeat(c.counts == n, c.counts) for n in range(1, SEED)})
            yield pa.RecordBatch.from_arrays(
                [b.column(0).slice(c.rows.start, len(c.rows)), lists(c.codes.view(np.int64), c.counts),
                 lists(codes.view(np.int64), counts)], ["item", "item_words", "seeds"])


def bitmap(seeds: DataFrame) -> np.ndarray:
    """Which values the first BITS bits of the seeds have; at most 2**(BITS - 6) rows come to the driver."""
    bit = F.shiftrightunsigned("seed", 64 - BITS)
    cells = (seeds.groupBy(F.shiftright(bit, 6).alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - BITS}) & 63))")).alias("bits"))
             .toArrow())
    words = np.zeros(1 << (BITS - 6), np.int64)
    words[np.asarray(cells.column("cell"))] = np.asarray(cells.column("bits"))
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two lists of word fingerprints: (start in item, start in text, length)."""
    used_item, used_text = np.zeros(len(item) + 1, np.int64), np.zeros(len(text) + 1, np.int64)
    found, most = [], min(len(item), len(text))

    def matches(size: int) -> tuple[np.ndarray, np.ndarray]:
        free = []
        for words, used in ((item, used_item), (text, used_text)):
            covered = np.concatenate([[0], np.cumsum(used[:-1])])
            at = np.flatnonzero(covered[size:] == covered[:-size])
            free.append((at, window_codes(words, size)[at]))
        (a, a_codes), (b, b_codes) = free
        order = np.argsort(b_codes, kind="stable")
        place = np.minimum(np.searchsorted(b_codes[order], a_codes), max(len(b) - 1, 0))
        if not len(b):
            return a[:0], b
        other = order[place]
        same = b_codes[other] == a_codes
        return a[same], b[other[same]]

    while most >= least:
        low, high = least - 1, most  # the longest size with a match
        while low < high:
            middle = (low + high + 1) // 2
            if len(matches(middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        for a, b in zip(*matches(low)):
            if not used_item[a:a + low].any() and not used_text[b:b + low].any():
                used_item[a:a + low] = used_text[b:b + low] = 1
                found.append((int(a), int(b), low))
        most = low
    return found


def covered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, item, item_words, words) to (row, item, share of the item's words that tiles cover)."""
    for b in batches:
        pairs = zip(b.column(2), b.column(3))
        as_codes = lambda x: np.asarray(x.values).view(np.uint64)
        shares = [sum(t[2] for t in tiles(as_codes(i), as_codes(w), min(SEED, len(i)))) / len(i) for i, w in pairs]
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(shares, pa.float64())], ["row", "item", "coverage"])


def find_benchmark_items(docs: DataFrame, items: DataFrame, min_coverage: float = 0.6, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, contaminated, n_items (items covered to min_coverage), and the item covered most
    with its coverage; null and 0 if none reaches min_coverage."""
    known = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                   .mapInArrow(item_rows, f"item {dict(items.dtypes)[item_col]}, item_words array<long>, seeds array<long>"),
                   "benchmark").withColumn("item_row", F.monotonically_increasing_id())
    seeds = known.select("item_row", F.size("item_words").alias("n_words"), F.explode("seeds").alias("seed"))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(seeds))
    sizes = [r[0] for r in seeds.select(F.least("n_words", F.lit(SEED))).distinct().collect()]  # five at most

    def seeded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for c in chunks(b.column(1), PUNCTUATION, FOLDED):
                n, owner = len(c.rows), c.owners()
                covered = np.zeros(len(owner) + SEED, bool)
                hits = []
                for size in sizes:
                    at, codes = windows_of(c, size)
                    known = shared.value[codes >> np.uint64(64 - BITS)]
                    hits.append((at[known], codes[known]))
                    for k in range(size):
                        covered[at[known] + k] = True
                hit, codes = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
                order = np.argsort(hit, kind="stable")
                hit, codes = hit[order], codes[order]
                covered = covered[:len(owner)]
                # one word after each run stays as a gap that no item has
                gap = np.zeros(len(owner), bool)
                gap[1:] = covered[:-1] & ~covered[1:]
                words = np.where(gap, np.uint64(0), c.codes)[covered | gap]
                count = lambda where: np.bincount(owner[where], minlength=n)[:n]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(c.rows.start, n), lists(codes.view(np.int64), count(hit)),
                     lists(words.view(np.int64), count(np.flatnonzero(covered | gap)))], ["id", "seeds", "words"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    seeded = stored(chosen.mapInArrow(seeded_rows, f"id {dict(chosen.dtypes)['id']}, seeds array<long>, words array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "seeded")
    document_seeds = seeded.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
    frequency = document_seeds.groupBy("seed").agg(F.count("*").alias("documents"))
    # n shared seeds cover SEED * n words of an item at most, so it can lack all but `needed` of them: the most frequent are left out
    needed = F.ceil(F.col("n_words") * min_coverage / SEED)
    common_first = Window.partitionBy("item_row").orderBy(F.desc("documents"), "seed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rare = (seeds.groupBy("item_row", "n_words", "seed").agg(F.count("*").alias("times")).join(frequency, "seed", "left")
            .withColumn("so_far", F.sum("times").over(common_first)).where(F.col("so_far") >= needed).select("item_row", "seed"))
    pairs = document_seeds.join(rare, "seed").select("row", "item_row").distinct()
    covered = (pairs.join(known, "item_row").join(seeded.select("row", "words"), "row")
               .select("row", "item", "item_words", "words")
               .mapInArrow(covered_rows, f"row long, item {dict(known.dtypes)['item']}, coverage double")
               .where(F.col("coverage") >= min_coverage))
    best = covered.groupBy("row").agg(
        F.count("*").alias("n_items"), F.max_by("item", F.struct("coverage", -F.xxhash64("item"))).alias("item"),
        F.max("coverage").alias("coverage"))
    return seeded.select("row", "id").join(best, "row", "left").select(
        "id", F.col("n_items").isNotNull().alias("contaminated"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.col("item").alias("item_id"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns.

    Texts are told apart by a digest, so documents without an id or with another's are judged by their own text."""
    digest = F.unhex(F.md5("text"))
    bad = (find_benchmark_items(docs.select(digest.alias("digest"), "text"), items, id_col="digest")
           .where("contaminated").select(F.col("id").alias("bad_digest")).distinct())
    return docs.join(bad, F.unhex(F.md5(docs["text"])) == bad["bad_digest"], "left_anti")


def decontaminate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold an item of the benchmark."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
                                ).withColumnRenamed("id", "doc_id")
