"""Hard negatives for contrastive training, by threshold joins of anchors with all vectors.

The join finds all vectors whose inner product with an anchor reaches a threshold.  The threshold starts high and
is lowered only for anchors whose windows are not full yet, down to the least score that could matter.

Vectors are indexed by dimension, light dimensions first.  Leading dimensions that are too light to reach the
threshold by themselves are left out of the index.  Partial scores are summed over the indexed dimensions; a pair is
dropped once the norms of what is left out can't lift it to the threshold, and only the others are finished.

Vectors and anchors are dealt into blocks of bounded size that meet pairwise.  A pair of blocks keeps no more rows per
anchor than asked for, so a large group of copies never adds up.

Rows with a null id, label or vector, or with null or non-finite components, take no part; nor do vectors of another
length than the anchor's.  Repeated rows count each; a row is left out of its own anchor's matches by its id.
Equal scores are ordered by id.  Without anchors or vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Rows and anchors per block, and anchors that are joined at a time.
BLOCK, TILE = 16_384, 64
#: By what thresholds are lowered, and the part of the largest possible score below which they fall to the least useful one.
LOWERED, LEAST_STEP = 0.7, 0.05


class Vectors(NamedTuple):
    """Vectors with their ids, labels, and the norm of each one's first j dimensions for every j."""

    id: np.ndarray
    label: np.ndarray
    x: np.ndarray
    norm: np.ndarray


class Pairs(NamedTuple):
    anchor: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def where(self, mask: np.ndarray) -> "Pairs":
        return Pairs(self.anchor[mask], self.row[mask], self.score[mask])


def with_norms(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> Vectors:
    norm = np.zeros((len(x), x.shape[1] + 1))
    np.sqrt(np.cumsum(x * x, axis=1), out=norm[:, 1:])
    return Vectors(ids, labels, x, norm)


def reaching(rows: Vectors, anchors: Vectors, least: np.ndarray) -> Pairs:
    """All pairs whose inner product reaches the anchor's least score."""
    size = anchors.norm[:, -1]
    light = rows.norm.max(axis=0)[None, :] * size[:, None] < least[:, None]
    left_out = max(int(light.all(axis=0).sum()) - 1, 0)
    partial = anchors.x[:, left_out:] @ rows.x[:, left_out:].T
    bar = least[:, None] - anchors.norm[:, left_out, None] * rows.norm[None, :, left_out] * (1 + 1e-9)
    a, r = np.nonzero(partial >= bar)
    if len(a) > partial.size // 20:  # so many are left that finishing all is cheaper
        partial += anchors.x[:, :left_out] @ rows.x[:, :left_out].T
        score = partial[a, r]
    else:
        score = partial[a, r] + np.einsum("ij,ij->i", anchors.x[a, :left_out], rows.x[r, :left_out])
    return Pairs(a, r, score).where(score >= least[a])


def first(pairs: Pairs, rows: Vectors, k: int) -> Pairs:
    """Each anchor's k pairs with the highest scores, ties by id."""
    order = np.lexsort((rows.id[pairs.row], -pairs.score, pairs.anchor))
    pairs = pairs.where(order)
    begin = np.searchsorted(pairs.anchor, pairs.anchor)
    return pairs.where(np.arange(len(order)) - begin < k)


def fill(rows: Vectors, anchors: Vectors, start: np.ndarray, end: np.ndarray, n_windows: int, k: int,
         choose: Callable[[Pairs, int], Pairs]) -> list[tuple[int, Pairs]]:
    """Lower each anchor's threshold from start to end until each of its windows holds k pairs: (window, pairs).

    choose(pairs, w) leaves the pairs that belong to window w."""
    found = []
    for at in range(0, len(anchors.id), TILE):
        going = np.arange(at, min(at + TILE, len(anchors.id)))
        least = np.maximum(start[going], end[going])
        highest = anchors.norm[going, -1] * rows.norm[:, -1].max()
        while len(going):
            part = reaching(rows, Vectors(*(v[going] for v in anchors)), least)
            part = part._replace(anchor=going[part.anchor])
            windows = [first(choose(part, w), rows, k) for w in range(n_windows)]
            full = np.all([np.bincount(p.anchor, minlength=len(anchors.id))[going] >= k for p in windows], axis=0)
            done = full | (least <= end[going])
            settled = np.zeros(len(anchors.id), bool)
            settled[going[done]] = True
            found += [(w, p.where(settled[p.anchor])) for w, p in enumerate(windows)]
            going, least, highest = going[~done], least[~done] * LOWERED, highest[~done]
            least = np.where(least < LEAST_STEP * highest, end[going], np.maximum(least, end[going]))
    return found


def vectors_of(rows: pa.Table, anchors: pa.Table) -> tuple[Vectors, Vectors]:
    """Both tables with light dimensions first and comparable labels."""
    x, a = (np.asarray(t.column("vector").combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1) for t in (rows, anchors))
    order = np.argsort((x * x).sum(axis=0), kind="stable")
    labels = np.unique(np.concatenate([np.asarray(rows.column("label")), np.asarray(anchors.column("label"))]), return_inverse=True)[1]
    return (with_norms(np.asarray(rows.column("id")), labels[:len(x)], x[:, order]),
            with_norms(np.asarray(anchors.column("id")), labels[len(x):], a[:, order]))


def best_positives(rows: Vectors, anchors: Vectors, k: int) -> Pairs:
    """Each anchor's k most alike other rows of its label, but none with a negative score."""
    def choose(pairs: Pairs, _: int) -> Pairs:
        return pairs.where((rows.label[pairs.row] == anchors.label[pairs.anchor]) & (rows.id[pairs.row] != anchors.id[pairs.anchor]))
    highest = anchors.norm[:, -1] * rows.norm[:, -1].max()
    found = [p for _, p in fill(rows, anchors, 0.8 * highest, np.zeros(len(highest)), 1, k, choose)]
    return Pairs(*(np.concatenate(c) for c in zip(*found)))


def best_negatives(rows: Vectors, anchors: Vectors, positive: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, Pairs]:
    """For every positive score of an anchor (NaN: none) the k highest rows of other labels between low and high percent of it."""
    def choose(pairs: Pairs, w: int) -> Pairs:
        score, p = 100 * pairs.score, positive[pairs.anchor, w]
        return pairs.where((rows.label[pairs.row] != anchors.label[pairs.anchor]) & (low * p <= score) & (score <= high * p))
    start, end = np.nanmax(positive, axis=1) * high / 100, np.nanmin(positive, axis=1) * low / 100 * (1 - 1e-12)
    found = fill(rows, anchors, start * 0.9, end, positive.shape[1], k, choose)
    return np.concatenate([np.full(len(p.anchor), w) for w, p in found]), Pairs(*(np.concatenate(c) for c in zip(*[p for _, p in found])))


def blocks_of(df: DataFrame) -> int:
    return -(-df.count() // BLOCK) or 1


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its first positives the most alike rows of other labels that are still clearly less
    alike than the positive: anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    Scores are inner products.  Positives are the most alike other rows of the anchor's label; a negative's score lies
    between low and high percent of the positive's.  A positive with a negative score has no such rows."""
    def proper(df: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")) \
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)) \
            .withColumn("size", F.size("vector"))

    rows, asked = stored(proper(vectors), "vectors"), stored(proper(anchors), "anchors")
    n_rows, n_anchors = blocks_of(rows), blocks_of(asked)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["size", "row_block", "anchor_block"]
    spread = rows.withColumn("row_block", block(n_rows)).withColumn("anchor_block", every(n_anchors)).groupBy(*key)
    meet = lambda asked: spread.cogroup(asked.withColumn("anchor_block", block(n_anchors)).withColumn("row_block", every(n_rows)).groupBy(*key))
    id_type = dict(rows.dtypes)["id"]

    def match(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score"]
        if not rows.num_rows or not anchors.num_rows:
            return pa.table([anchors.column("id")[:0], rows.column("id")[:0], pa.array([], pa.float64())], names)
        r, a = vectors_of(rows, anchors)
        p = best_positives(r, a, positives)
        return pa.table([pa.array(a.id[p.anchor]), pa.array(r.id[p.row]), pa.array(p.score)], names)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matched = (meet(asked).applyInArrow(match, f"anchor_id {id_type}, positive_id {id_type}, positive_score double")
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
               .groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("found"))
               .select("id", F.col("found.positive_id").alias("positive"), F.col("found.positive_score").alias("score")))
    known = stored(asked.dropDuplicates(["id"]).join(matched, "id"), "positives")

    def contrast(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not rows.num_rows or not anchors.num_rows:
            none = pa.array([], pa.float64())
            return pa.table([anchors.column("id")[:0], rows.column("id")[:0], none, rows.column("id")[:0], none], names)
        r, a = vectors_of(rows, anchors)
        lists = anchors.column("score").combine_chunks()
        filled = np.arange(positives) < np.asarray(lists.value_lengths())[:, None]
        score, ids = np.full(filled.shape, np.nan), np.zeros(filled.shape, a.id.dtype)
        score[filled], ids[filled] = np.asarray(lists.flatten()), np.asarray(anchors.column("positive").combine_chunks().flatten())
        w, p = best_negatives(r, a, score, negatives, low, high)
        return pa.table([pa.array(c) for c in (a.id[p.anchor], ids[p.anchor, w], score[p.anchor, w], r.id[p.row], p.score)], names)

    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (meet(known).applyInArrow(contrast, f"anchor_id {id_type}, positive_id {id_type}, positive_score double, "
                                               f"negative_id {id_type}, negative_score double")
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
