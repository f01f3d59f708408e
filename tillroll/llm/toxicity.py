"""Toxicity by classifier chains.

Each category has a linear model over word pieces.  The models stand in a chain: a later category also sees
the probabilities of the earlier ones.  While training, those come from models that have not seen the
document (out of fold), so a later model doesn't trust an earlier one more than it will deserve on new text.

Word pieces are whole words, their first 4, 5, 6 and 8 bytes and their last 3, without case; stems of
inflected words and strings of symbols are caught that way.  Models are fitted on a sample of labelled
documents whose size is bounded by max_labelled; every document is scored over its whole text.

Nulls: a null text is empty; labelled rows with a null label are not used.  If a category has no
labelled rows of both kinds, its probability is the share of positives (0 without rows).  Repeated rows are
each scored.  An empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.llm.words import BYTE_BASE, BYTE_VALUES, FOLDED, WHITE, Chunk, between, chunks, flat, lists

PIECE_BITS = 20
HEADS, TAIL = (4, 5, 6, 8), 3
FOLDS, MOST_PIECES, LEAST_Z, RIDGE = 5, 400, 4.5, 0.1


class Linear(NamedTuple):
    """A logistic model: the pieces it looks at, their weights, those of earlier categories, and the constant."""

    pieces: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def pieces_of(c: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(document, piece) of every word piece."""
    owner, size = c.owners(), c.end - c.start
    found = [(owner, c.codes)]
    for k, n in enumerate((*HEADS, TAIL)):
        long = np.flatnonzero(size > n)
        a = c.end[long] - n if n == TAIL else c.start[long]
        found.append((owner[long], between(c.byte_sums, a, a + n, BYTE_BASE) ^ BYTE_VALUES[k]))
    return (np.concatenate([x for x, _ in found]),
            (np.concatenate([x for _, x in found]) >> np.uint64(64 - PIECE_BITS)).astype(np.int64))


def distinct_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, labels) to (the text's distinct pieces, labels)."""
    for b in batches:
        for c in chunks(b.column(0), WHITE, FOLDED):
            of, piece = pieces_of(c)
            both = np.unique((of << PIECE_BITS) | piece)
            yield pa.RecordBatch.from_arrays(
                [lists((both & ((1 << PIECE_BITS) - 1)).astype(np.int32), np.bincount(both >> PIECE_BITS, minlength=len(c.rows))),
                 b.column(1).slice(c.rows.start, len(c.rows))], ["pieces", "labels"])


def association(row: np.ndarray, piece: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How far the shares of positive and negative documents that hold each piece lie apart, in standard errors."""
    n, positive, size = len(y), int(y.sum()), 1 << PIECE_BITS
    if positive in (0, n):
        return np.zeros(size)
    held, held_positive = np.bincount(piece, minlength=size), np.bincount(piece[y[row] == 1], minlength=size)
    share = held / n
    spread = np.sqrt(share * (1 - share) * (1 / positive + 1 / (n - positive))) + 1e-12
    return np.abs(held_positive / positive - (held - held_positive) / (n - positive)) / spread


def fit(row: np.ndarray, piece: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> Linear:
    """Ridge logistic regression on the pieces that tell the classes apart best; (row, piece) are distinct pairs."""
    n, positive = len(y), int(y.sum())
    none = np.zeros(0)
    if positive in (0, n):
        share = positive / n if n else 0.0
        return Linear(none.astype(np.int64), none, np.zeros(earlier.shape[1]), np.log((share + 1e-9) / (1 - share + 1e-9)))
    size, z = 1 << PIECE_BITS, association(row, piece, y)
    chosen = np.argsort(-z, kind="stable")[:MOST_PIECES]
    chosen = chosen[z[chosen] > LEAST_Z]
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen) + earlier.shape[1] + 1), np.float32)
    used = column[piece] >= 0
    x[row[used], column[piece[used]]] = 1
    x[:, len(chosen):-1], x[:, -1] = earlier, 1
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(12):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return Linear(chosen, w[:len(chosen)], w[len(chosen):-1], float(w[-1]))


def predict(model: Linear, n: int, row: np.ndarray, piece: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Probabilities of n documents; (row, piece) may repeat, which counts once."""
    weight, held = np.zeros(1 << PIECE_BITS), np.zeros(1 << PIECE_BITS, bool)
    weight[model.pieces], held[model.pieces] = model.weights, True
    used = held[piece]
    both = np.unique((row[used].astype(np.int64) << PIECE_BITS) | piece[used])
    sums = np.bincount(both >> PIECE_BITS, weight[both & ((1 << PIECE_BITS) - 1)], minlength=n)[:n]
    return 1 / (1 + np.exp(-np.clip(sums + earlier @ model.earlier + model.constant, -30, 30)))


def chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pieces, labels with the document's fold) of all labelled documents to one row with the pickled chain."""
    pieces, counts, labels = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
    for b in batches:
        values, bounds = flat(b.column(0))
        pieces.append(values)
        counts.append(np.diff(bounds))
        labels.append(flat(b.column(1))[0].reshape(b.num_rows, -1))
    if labels:
        y = np.concatenate(labels)
        chain = fit_models(np.concatenate(pieces), np.concatenate(counts), y[:, :-1], y[:, -1])
        yield pa.RecordBatch.from_pydict({"chain": pa.array([pickle.dumps(chain)], pa.binary())})


def fit_models(piece: np.ndarray, counts: np.ndarray, y: np.ndarray, fold: np.ndarray) -> list[Linear]:
    """The chain for documents that hold counts[0], counts[1], ... distinct pieces."""
    n = len(y)
    row = np.repeat(np.arange(n, dtype=np.int32), counts)
    telling = np.zeros(1 << PIECE_BITS, bool)  # others are never chosen in any fold
    for k in range(y.shape[1]):
        telling |= association(row, piece, y[:, k]) > LEAST_Z / 2
    used = telling[piece]
    row, piece = row[used], piece[used].astype(np.int64)
    earlier, chain = np.zeros((n, 0)), []
    for k in range(y.shape[1]):
        chain.append(fit(row, piece, earlier, y[:, k]))
        unseen = np.zeros(n)
        for f in range(FOLDS):
            away, place = fold == f, np.cumsum(fold != f) - 1
            inside = ~away[row]
            model = fit(place[row[inside]], piece[inside], earlier[~away], y[~away, k])
            unseen[away] = predict(model, n, row[~inside], piece[~inside], earlier)[away]
        earlier = np.column_stack([earlier, unseen])
    return chain


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], max_labelled: int = 12_000, id_col: str = "doc_id",
              text_col: str = "text") -> list[Linear]:
    """One model per category, in the chain's order, from labels with an id and a 0/1 column per category.

    At most max_labelled labels are used, those whose ids have the least hashes.  Their documents are taken
    apart where they are read, and one task fits the models; only these come to the driver."""
    chosen = (labels.dropna(subset=[id_col, *categories]).orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
              .select(F.col(id_col).alias("id"), F.array(*[F.col(c).cast("int") for c in categories],
                                                         F.pmod(F.xxhash64(id_col), F.lit(FOLDS)).cast("int")).alias("labels")))
    pieces = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
              .select("text", "labels").mapInArrow(distinct_pieces, "pieces array<int>, labels array<int>"))
    found = pieces.repartition(1).mapInArrow(chain_rows, "chain binary").first()
    if found:
        return pickle.loads(found.chain)
    return fit_models(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, len(categories)), int), np.zeros(0, int))


def score(docs: DataFrame, chain: list[Linear], categories: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text",
          carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, carried, one probability per category) of every document; carried is a struct of the columns named in carry."""
    rest = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(True)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rest.alias("carried"))
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for c in chunks(b.column(1), WHITE, FOLDED):
                (of, piece), n = pieces_of(c), len(c.rows)
                found = np.zeros((n, 0))
                for model in shared.value:
                    found = np.column_stack([found, predict(model, n, of, piece, found)])
                part = b.slice(c.rows.start, n)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *map(pa.array, found.T)],
                                                 ["id", "carried", *categories])

    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(run, f"id {kinds['id']}, carried {kinds['carried']}, " + ", ".join(f"`{c}` double" for c in categories))


CATEGORIES = ("junk", "toxic")


def score_from_labels(docs: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score documents with a chain fitted on those among them that have labels: junk first, then toxic."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return score(docs, fit_chain(docs, labels, CATEGORIES), CATEGORIES, carry=carry)


def drop_toxic(docs: DataFrame, labels: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return (score_from_labels(docs, labels, tuple(docs.columns))
            .where(F.col("toxic") < min_probability).select("carried.*"))


def score_toxicity(spark: SparkSession, tables_dir: str, min_probability: float = 0.5) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic."""
    found = score_from_labels(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), F.col("junk").alias("p_junk"), F.col("toxic").alias("p_toxic"),
                        (F.col("toxic") >= min_probability).alias("toxic"))
