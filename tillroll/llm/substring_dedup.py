"""Removal of repeated passages by relative Lempel-Ziv parsing.

The reference is the corpus itself: an index from the fingerprint of every 20-word window to the place
where it stands first.  The index is dealt out in blocks by fingerprint.  Each document is parsed against
all blocks into copied factors, the longest runs whose every window stands earlier somewhere, and the
words between them.  Consecutive windows are each looked up, also those that cross from one source to the
next, so a copied passage is found whole where two sources meet at a factor's boundary.

To keep the index small, windows are looked up in two steps.  A window's anchor is its six-word gram with
the least fingerprint, so equal windows have equal anchors.  Only windows whose anchor occurs elsewhere
enter the index, which leaves out nearly all text that stands only once.  An index entry is one row per
distinct window, and only first places are sent back to documents; a passage that a third of all
documents share is combined before each shuffle and never gathers in one task.

Earlier means a smaller id, or an earlier place in the same document.  Nulls: a null text is empty; a
document with a null id is returned whole and counts for no other.  Rows with the same id and text are one
document seen twice and are both treated as its first occurrence; ids must tell different texts apart.
Texts under 20 words are returned whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.llm.words import BYTE_VALUES, Chunk, chunks, flat, lists, mix, window_codes

WINDOW, GRAM = 20, 6


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


class Windows:
    """The windows of a chunk: the word each starts at, its document, and the word its anchor starts at.

    keys: for every word that starts a gram, the gram's fingerprint, told apart by document."""

    def __init__(self, c: Chunk):
        self.first, self.starts = c.first, np.flatnonzero(c.room() >= WINDOW)
        self.owner = c.owners()
        self.grams = window_codes(c.codes, GRAM)
        if len(self.starts):
            low = np.uint64((1 << len(self.grams).bit_length()) - 1)
            places = np.arange(len(self.grams), dtype=np.uint64)
            least = sliding_least((self.grams & ~low) | places, WINDOW - GRAM + 1)
            self.anchors = (least[self.starts] & low).astype(np.int64)
        else:
            self.anchors = self.starts
        self.of = self.owner[self.starts]

    def own(self, codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return mix(codes + BYTE_VALUES[owner & 255] * owner.astype(np.uint64))

    def repeated(self, column: pa.Array) -> np.ndarray:
        """Which windows have an anchor at one of the places that `column` lists for their document."""
        words = places_in(self, column)
        words = words[words < len(self.grams)]
        keys = self.own(self.grams[self.anchors], self.of)
        return np.isin(keys, self.own(self.grams[words], self.owner[words]))


def places_in(w: Windows, column: pa.Array) -> np.ndarray:
    """A list column of places in documents as words of the chunk."""
    values, bounds = flat(column)
    counts = np.diff(bounds)
    base, room = np.repeat(w.first[:-1], counts), np.repeat(np.diff(w.first), counts)
    return (base + values)[values < room].astype(np.int64)


def first_of_each(codes: np.ndarray, owner: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index of each distinct code of a document, and how often the code occurs there."""
    _, index, times = np.unique(own, return_index=True, return_counts=True)
    return index, times


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to the document's distinct anchors: fingerprint, times (2 for more), id, first place."""
    for b in batches:
        for c in chunks(b.column(1)):
            w = Windows(c)
            at = w.anchors[np.concatenate([[True], w.anchors[1:] != w.anchors[:-1]])] if len(w.anchors) else w.anchors
            index, times = first_of_each(w.grams[at], w.owner[at], w.own(w.grams[at], w.owner[at]))
            at = at[index]
            yield pa.RecordBatch.from_pydict({
                "code": w.grams[at].view(np.int64), "times": np.minimum(times, 2),
                "id": b.column(0).take(pa.array(c.rows.start + w.owner[at])),
                "at": (at - w.first[w.owner[at]]).astype(np.int32)})


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, anchors) to the document's distinct windows on repeated anchors, with their first place."""
    for b in batches:
        for c in chunks(b.column(1)):
            w = Windows(c)
            chosen = w.repeated(b.column(2).slice(c.rows.start, len(c.rows)))
            at, of = w.starts[chosen], w.of[chosen]
            codes = window_codes(c.codes, WINDOW)[at]
            index, _ = first_of_each(codes, of, w.own(codes, of))
            at, of = at[index], of[index]
            yield pa.RecordBatch.from_pydict({
                "code": codes[index].view(np.int64), "id": b.column(0).take(pa.array(c.rows.start + of)),
                "at": (at - w.first[of]).astype(np.int32)})


def parsed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, carried, anchors, firsts) to (id, text without copied factors, carried, n_words, starts, lengths)."""
    for b in batches:
        for c in chunks(b.column(1)):
            rows = slice(c.rows.start, len(c.rows))
            w = Windows(c)
            copied = w.repeated(b.column(3).slice(rows.start, rows.stop))
            at = w.starts[copied]
            at = at[~np.isin(at, places_in(w, b.column(4).slice(rows.start, rows.stop)))]
            n = len(c.start)
            steps = np.zeros(n + 1, np.int64)
            np.add.at(steps, at, 1)
            np.add.at(steps, np.minimum(at + WINDOW, n), -1)
            gone = np.cumsum(steps[:n]) > 0

            edge = np.zeros(n + 1, bool)  # a factor ends with its document
            edge[c.first] = True
            begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
            ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
            of = w.owner[begins]

            # a removed factor's bytes go up to the next word, or to the document's end
            flips = np.zeros(len(c.data) + 1, np.int8)
            last = c.bounds[of + 1]
            upto = np.where(ends == c.first[of + 1], last, c.start[np.minimum(ends, max(n - 1, 0))]) if n else ends
            np.add.at(flips, c.start[begins], 1)
            np.add.at(flips, upto, -1)
            keep = np.cumsum(flips[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[c.bounds]
            text = pa.LargeStringArray.from_buffers(
                len(c.rows), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(c.data[keep])).cast(pa.string())
            factors = np.bincount(of, minlength=len(c.rows))
            part = b.slice(rows.start, rows.stop)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), text, part.column(2), pa.array(c.counts), lists(begins - c.first[of], factors),
                 lists(ends - begins, factors)], ["id", "text", "carried", "n_words", "starts", "lengths"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: id, text without its copied factors, carried (a struct of the columns named in
    carry), n_words of the whole text, and the factors' starts and lengths in words."""
    rest = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(True)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rest.alias("carried"))
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}
    places = chosen.select("id", "text").mapInArrow(
        anchor_rows, f"code long, times long, id {kinds['id']}, at int").where("id IS NOT NULL")
    shared = places.groupBy("code").agg(F.sum("times").alias("times")).where("times > 1")
    anchors = (places.join(shared, "code", "left_semi")
               .groupBy("id").agg(F.collect_list("at").alias("anchors")))
    with_anchors = chosen.join(anchors, "id", "left")
    index = (with_anchors.select("id", "text", "anchors")
             .mapInArrow(window_rows, f"code long, id {kinds['id']}, at int").where("id IS NOT NULL")
             .groupBy("code").agg(F.min("id").alias("id"), F.min_by("at", "id").alias("at")))
    firsts = index.groupBy("id").agg(F.collect_list("at").alias("firsts"))
    return (with_anchors.join(firsts, "id", "left").select("id", "text", "carried", "anchors", "firsts")
            .mapInArrow(parsed_rows, f"id {kinds['id']}, text string, carried {kinds['carried']}, n_words long, "
                                     "starts array<long>, lengths array<long>"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, n_chars and others) without passages that stand earlier; those left without a word go."""
    parsed = drop_repeated_passages(docs, carry=tuple(docs.columns)).where((F.col("n_words") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    own = {"text": F.when(F.col("carried.text").isNotNull(), F.col("text")), "n_chars": F.char_length("text")}
    return parsed.select(*[
        (own[f.name].cast(f.dataType) if f.name in own else F.col("carried")[f.name]).alias(f.name) for f in docs.schema])


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are removed, as counts and a digest."""
    parsed = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    kept = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    removed = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    return parsed.select(F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"),
                         F.sha2(kept, 256).alias("kept_sha256"))
