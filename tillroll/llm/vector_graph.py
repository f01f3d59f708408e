"""Approximate nearest neighbours on robustly pruned graphs, one per shard of the vectors.

Vectors join a shard's graph in batches.  A greedy search of the graph so far proposes a vector's neighbours;
of these, pruning keeps the nearest and drops whatever is much nearer to a kept one than to the vector, so edges
lead in many directions.  Edges are added backwards too, and crowded lists are pruned the same way.  A query
walks each shard's graph with a beam of candidates; those that it ends with are measured exactly.

Vectors are dealt to shards by their hash, so shards are even and none outgrows a task.  Equal vectors are one
node, which names the least ids among them: a vector with millions of copies is as cheap as any other.

Vectors that are null, empty or zero, or hold null or non-finite components, take no part.  Vectors of different
lengths have no distance and are kept in graphs of their own.  Repeated rows count as equal vectors.  Without
vectors or queries the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored

#: Vectors per shard, and queries that search it in one task.
SHARD, QUERIES = 4_096, 65_536
#: Neighbours per node; how much nearer to a kept neighbour another must be to be dropped, in squares; size of the first batch.
DEGREE, RELAXED, FIRST = 28, 1.2, 64
#: Candidates that searches keep, nodes they leave at a time, and queries that walk side by side.
BUILD_BEAM, SEARCH_BEAM, STEP, PART = 32, 160, 16, 256
FAR = np.float32(np.inf)


class Nearest(NamedTuple):
    """Per query the nodes a search ended with, nearest first, and their squared distances (infinite: none)."""

    node: np.ndarray
    distance: np.ndarray


def search(edges: np.ndarray, starts: np.ndarray, n_queries: int, beam: int,
           distance: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Nearest:
    """Walk a graph from the start nodes towards all queries at once, keeping `beam` candidates for each.

    distance(queries, nodes) measures each query against its row of nodes."""
    node = np.zeros((n_queries, beam), np.int64)
    near = np.full((n_queries, beam), FAR)
    walked = np.ones((n_queries, beam), bool)
    met = np.zeros((n_queries, len(edges)), bool)
    met[:, starts] = True
    node[:, :len(starts)], walked[:, :len(starts)] = starts, False
    near[:, :len(starts)] = distance(np.arange(n_queries), node[:, :len(starts)])
    going = np.arange(n_queries)
    while True:
        # every query walks on from its nearest nodes that it has not left yet
        rank = np.where(walked[going], FAR, near[going])
        pick = np.argpartition(rank, STEP - 1, axis=1)[:, :STEP]
        fresh = np.take_along_axis(rank, pick, 1) < FAR
        more = fresh.any(axis=1)
        going, pick, fresh = going[more], pick[more], fresh[more]
        if not len(going):
            break
        rows = going[:, None]
        walked[rows, pick] = True
        ahead = np.where(fresh[:, :, None], edges[node[rows, pick]], -1).reshape(len(going), -1)
        ahead = -np.sort(-np.where(met[rows, ahead], -1, ahead), axis=1)
        ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
        ahead = -np.sort(-ahead, axis=1)[:, :max(int((ahead >= 0).sum(axis=1).max()), 1)]
        real = ahead >= 0
        met[np.broadcast_to(rows, ahead.shape)[real], ahead[real]] = True
        both = np.concatenate([near[going], np.where(real, distance(going, ahead), FAR)], axis=1)
        best = np.argpartition(both, beam - 1, axis=1)[:, :beam]
        near[going] = np.take_along_axis(both, best, 1)
        node[going] = np.take_along_axis(np.concatenate([node[going], ahead], 1), best, 1)
        walked[going] = np.take_along_axis(np.concatenate([walked[going], ~real], 1), best, 1)
    order = np.argsort(near, axis=1)
    return Nearest(np.take_along_axis(node, order, 1), np.take_along_axis(near, order, 1))


def prune(node: np.ndarray, near: np.ndarray, apart: np.ndarray, degree: int) -> np.ndarray:
    """The neighbours that each row's candidates leave it, padded with -1.

    near: the candidates' squared distances, ascending, infinite for none; apart: squared distances of all vectors."""
    kept = np.full((len(node), degree), -1, np.int64)
    left, every = near < FAR, np.arange(len(node))
    for k in range(degree):
        first = left.argmax(axis=1)
        some = left[every, first]
        if not some.any():
            break
        chosen = node[every, first]
        kept[some, k] = chosen[some]
        left[every, first] = False
        left &= RELAXED * apart[chosen[:, None], node] > near
    return kept


def build(x: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """The edges of a shard's graph: a row of nodes per vector, padded with -1."""
    n = len(x)
    squares = np.einsum("ij,ij->i", x, x)
    # a shard is small enough to hold all distances, which searches, pruning and backward edges share
    apart = x @ (-2 * x.T)
    apart += squares
    apart += squares[:, None]
    np.maximum(apart, 0, out=apart)
    edges = np.full((n, degree), -1, np.int64)
    done = 0
    while done < n:
        new = np.arange(done, min(max(2 * done, FIRST), n))
        if done:
            found = search(edges[:done], starts_of(done), len(new), beam, lambda rows, nodes: apart[new[rows][:, None], nodes])
            node, near = found.node, found.distance
        else:
            near = np.where(np.eye(len(new), dtype=bool), FAR, apart[new][:, new])
            node = near.argsort(axis=1)
            near = np.take_along_axis(near, node, 1)
        edges[new] = prune(node, near, apart, degree)
        if done:
            add_backwards(edges, new, apart)
        done = int(new[-1]) + 1
    return edges


def add_backwards(edges: np.ndarray, new: np.ndarray, apart: np.ndarray) -> None:
    """Let the neighbours of new nodes know them, and prune the lists that this makes too long."""
    degree = edges.shape[1]
    source, at = np.nonzero(edges[new] >= 0)
    source, target = new[source], edges[new][source, at]
    old = np.unique(target)
    row, at = np.nonzero(edges[old] >= 0)
    target, source = np.concatenate([target, old[row]]), np.concatenate([source, edges[old][row, at]])
    order = np.lexsort((apart[target, source], target))
    target, source = target[order], source[order]
    begin = np.searchsorted(target, old)
    place = np.arange(len(target)) - np.repeat(begin, np.diff(np.append(begin, len(target))))
    near_enough = place < 3 * degree
    row, place, source = np.searchsorted(old, target[near_enough]), place[near_enough], source[near_enough]
    node, near = np.zeros((len(old), 3 * degree), np.int64), np.full((len(old), 3 * degree), FAR)
    node[row, place], near[row, place] = source, apart[old[row], source]
    crowded = (near < FAR).sum(axis=1) > degree
    edges[old] = np.where(near < FAR, node, -1)[:, :degree]
    edges[old[crowded]] = prune(node[crowded], near[crowded], apart, degree)


def starts_of(n: int) -> np.ndarray:
    """Nodes spread over a graph, from which searches start."""
    return np.unique(np.linspace(0, n - 1, min(n, STEP)).astype(np.int64))


def nearest_in(x: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = SEARCH_BEAM) -> Nearest:
    """What a graph finds for queries, with exact distances in place of squared ones."""
    squares, narrow = np.einsum("ij,ij->i", x, x).astype(np.float32), x.astype(np.float32)
    found = []
    for at in range(0, len(queries), PART):
        q = queries[at:at + PART]
        q32 = q.astype(np.float32)
        size = np.einsum("ij,ij->i", q32, q32)

        def distance(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return np.maximum(squares[nodes] + size[rows][:, None] - 2 * np.matmul(narrow[nodes], q32[rows][:, :, None])[:, :, 0], 0)

        part = search(edges, starts_of(len(x)), len(q), beam, distance)
        exact = np.sqrt(((x[part.node] - q[:, None, :]) ** 2).sum(axis=2))
        found.append((part.node, np.where(part.distance < FAR, exact, np.inf)))
    return Nearest(np.concatenate([n for n, _ in found]), np.concatenate([d for _, d in found]))


def proper(vector: Column) -> Column:
    """Whether a vector has a direction: some component is not zero, and all are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(n, -1)


def index(vectors: DataFrame, copies: int = 11, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The graphs of all vectors: a row per different vector with its length (size), shard, place there, the least
    `copies` ids that have it (ids), itself (vector) and the places that its edges lead to (edges)."""
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(proper(F.col("vector")))
    least = Window.partitionBy("vector").orderBy("id")
    nodes = stored(chosen.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= copies)
                   .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "different_vectors")
    shards = -(-nodes.count() // SHARD) or 1
    kind = dict(nodes.dtypes)["ids"]

    def run(table: pa.Table) -> pa.Table:
        n = table.num_rows
        edges = build(matrix(table.column("vector"), n).astype(np.float32))
        real = edges >= 0
        offsets = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(edges[real], pa.int32()))
        return pa.table([table.column("size"), table.column("shard"), pa.array(np.arange(n, dtype=np.int32)), table.column("ids"),
                         table.column("vector"), lists], ["size", "shard", "place", "ids", "vector", "edges"])

    dealt = nodes.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "ids", "vector")
    return stored(dealt.groupBy("size", "shard").applyInArrow(
        run, f"size int, shard int, place int, ids {kind}, vector array<double>, edges array<int>"), "vector_graphs")


def find_nearest(graphs: DataFrame, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query, its own row left out: query_id, rank from 1, vec_id, score (the
    Euclidean distance).  Of equally near ones the least id comes first.  The index must hold more than k ids per vector."""
    asked = stored(queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
                   .where(proper(F.col("vector"))).withColumn("size", F.size("vector")), "queries")
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(graphs.agg(F.max("shard")).first()[0] or 0))))
    repeated = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    ids, query = dict(graphs.dtypes)["ids"], dict(asked.dtypes)["query_id"]

    def run(graph: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", asked.schema.field("query_id").type), ("ids", graph.schema.field("ids").type), ("score", pa.float64())])
        if not graph.num_rows or not asked.num_rows:
            return schema.empty_table()
        graph = graph.sort_by("place")
        lists = graph.column("edges").combine_chunks()
        counts = np.asarray(lists.value_lengths())
        edges = np.full((graph.num_rows, max(int(counts.max()), 1)), -1, np.int64)
        edges[np.arange(edges.shape[1]) < counts[:, None]] = np.asarray(lists.flatten())
        found = nearest_in(matrix(graph.column("vector"), graph.num_rows), edges, matrix(asked.column("vector"), asked.num_rows), beam)
        # the query itself may be among the nearest, and others just as near must not be cut off
        last = np.sort(found.distance, axis=1)[:, min(k, found.distance.shape[1] - 1)]
        row, at = np.nonzero((found.distance <= last[:, None]) & (found.distance < np.inf))
        return pa.table([asked.column("query_id").take(pa.array(row)), graph.column("ids").take(pa.array(found.node[row, at])),
                         pa.array(found.distance[row, at])], schema=schema)

    key = ["size", "shard", "block"]
    found = repeated.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(run, f"query_id {query}, ids {ids}, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id IS NULL OR query_id IS NULL OR vec_id != query_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return find_nearest(index(vectors), vectors.where("vec_id % 100 = 0"))
