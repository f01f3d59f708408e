"""Set-similarity join of documents by their five-word shingles, with chosen paths.

Every set of shingles is split recursively: at each node of a tree, coordinates of the set's min-hash
sketch are drawn at random, each with a chance that makes 1/threshold draws on average, and the set goes
down one branch for every token drawn.  Similar sets draw the same tokens and meet in a leaf.  The tree is
deep enough for unlike sets to part, which depends on the number of sets, and is grown anew in as many runs
as the wanted recall takes.  Draws depend on the path alone, so each set finds its leaves by itself.

In a leaf the sketches of all pairs are compared.  A crowded leaf, as a passage makes that many longer
documents hold, is split by as many draws again.  Before that, sets close to the leaf's least set are linked
to it and leave, as whatever is like them is linked to it too; so large groups of near copies don't stay
together through all draws.  Sets with roughly alike sketches form loose classes.  In a loose class all pairs are compared exactly, in blocks of bounded size, and only counts of links and a spanning
forest leave a block: the pairs of a large group of near copies are never written out.  Equal sets are
one set throughout, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import BYTE_VALUES, WORD_BASE, Chunk, between, chunks, lists, mix, prefix_sums, window_codes

SHINGLE, SKETCH, BLOCK = 5, 64, 512
#: Leaves with more sets are split further.
CROWD = 256
MULTIPLIERS = mix(np.arange(1000, 1000 + SKETCH, dtype=np.uint64)) | np.uint64(1)
COORDINATES = mix(np.arange(5000, 5000 + SKETCH, dtype=np.uint64))


def shingles(c: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles one after the other, and how many it has.

    A text of one to four words has one shingle of all its words."""
    n, owner = len(c.rows), c.owners()
    starts = np.flatnonzero(c.room() >= SHINGLE)
    codes, of = window_codes(c.codes, SHINGLE)[starts], owner[starts]
    short = np.flatnonzero((c.counts > 0) & (c.counts < SHINGLE))
    if len(short):
        whole = between(prefix_sums(c.codes, WORD_BASE), c.first[short], c.first[short + 1], WORD_BASE)
        codes, of = np.concatenate([codes, whole]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        codes, of = codes[order], of[order]
    _, index = np.unique(mix(codes + BYTE_VALUES[of & 255] * of.astype(np.uint64)), return_index=True)
    index.sort()
    return codes[index], np.bincount(of[index], minlength=n)[:n]


def sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, the set's fingerprint, its sketch); texts without words share the fingerprint 0."""
    for b in batches:
        for c in chunks(b.column(1)):
            codes, counts = shingles(c)
            filled = counts > 0
            begins = (np.cumsum(counts) - counts)[filled]
            sets, sketch = np.zeros(len(counts), np.uint64), np.zeros((len(counts), SKETCH), np.uint32)
            if len(begins):
                sets[filled] = mix(np.add.reduceat(mix(codes), begins)) | np.uint64(1)
                for k, m in enumerate(MULTIPLIERS):
                    sketch[filled, k] = np.minimum.reduceat(codes * m, begins) >> np.uint64(32)
            yield pa.RecordBatch.from_pydict({
                "id": b.column(0).slice(c.rows.start, len(c.rows)), "set": sets.view(np.int64),
                "sketch": pa.array([x.tobytes() for x in sketch], pa.binary())})


def sketches_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SKETCH)


def briefs_of(column: pa.Array) -> np.ndarray:
    """The lowest bytes of sketches, which suffice to compare them."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def survival(depth: int, threshold: float) -> float:
    """The chance that two sets at the threshold share a leaf of one tree."""
    p = 1.0
    for _ in range(depth):
        p = 1 - (1 - p / (threshold * SKETCH)) ** (threshold * SKETCH)
    return p


def plan(n_sets: int, threshold: float, recall: float) -> tuple[int, int]:
    """Depth of the trees, and number of runs for the recall, also where crowded leaves double the depth."""
    depth = max(2, math.ceil(math.log(max(n_sets, 2), 32)))
    return depth, math.ceil(math.log(1 - recall) / math.log(1 - survival(2 * depth, threshold)))


def roots(runs: int, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Every set at the root of every tree: (index of the set, fingerprint of the path)."""
    return np.repeat(np.arange(n_sets), runs), np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64)), n_sets)


def leaves(sketch: np.ndarray, of: np.ndarray, path: np.ndarray, depth: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that sets reach from the given nodes: (index of the set, fingerprint of the path)."""
    bar = np.uint64(int(2 ** 64 / (threshold * SKETCH)))
    for _ in range(depth):
        node, drawn = np.nonzero(mix(path[:, None] + COORDINATES) < bar)
        token = sketch[of[node], drawn].astype(np.uint64)
        path = mix(path[node] * np.uint64(WORD_BASE) + mix(token + COORDINATES[drawn]))
        of = of[node]
    return of, path


def least_alike(threshold: float) -> float:
    """The share of equal coordinates from which sketches are roughly alike."""
    return 2 * threshold - 1.1


def close(threshold: float) -> float:
    """The share of equal coordinates from which all that reaches the threshold with one set is roughly like the other.

    Shares of unequal coordinates add up at most, and those of a pair at the threshold vary by chance."""
    return threshold - 0.1 + 3.5 * math.sqrt(threshold * (1 - threshold) / SKETCH)


def forest(leaf: np.ndarray, brief: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a leaf with roughly alike sketches; rows are ordered by leaf."""
    root, at, step = np.arange(len(leaf)), np.arange(len(leaf)), 0
    found = [(at[:0], at[:0])]
    while len(at):
        step += 1
        at = at[at + step < len(leaf)]
        at = at[leaf[at] == leaf[at + step]]
        a = at[root[at] != root[at + step]]
        a = a[(brief[a] == brief[a + step]).mean(axis=1) >= least_alike(threshold)]
        found.append((a, a + step))
        while (root[a] != root[a + step]).any():
            low = np.minimum(root[a], root[a + step])
            for end in (root[a], root[a + step]):
                np.minimum.at(root, end, low)
            while (root[root] != root).any():
                root = root[root]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def links_within(codes: list[np.ndarray], sides: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, as a matrix; pairs of one side count only if there is one side."""
    n, sizes = len(codes), np.array([len(x) for x in codes])
    _, column = np.unique(np.concatenate(codes), return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    shared = np.bincount(column) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        held = np.zeros((n, min(width, int(column[-1]) + 1 - begin)), np.float32)
        held[row[part], column[part] - begin] = 1
        common += held @ held.T
    alike = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(alike, False)
    return alike & (sides[:, None] != sides[None, :]) if sides.min() != sides.max() else alike


def compare(threshold: float):
    """Compares the sets of a block or of two blocks of a loose class: (set, number of links found here, the
    least set it is connected to here, whether the class has other blocks)."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        sets = np.asarray(table.column("set"))
        values = table.column("codes").combine_chunks()
        codes = np.split(np.asarray(values.flatten()), np.cumsum(np.asarray(values.value_lengths()))[:-1])
        alike = links_within(codes, np.asarray(table.column("side")), threshold)
        root = sets.copy()
        while True:
            least = np.minimum(root, np.where(alike, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pa.table({"set": sets, "links": alike.sum(axis=1).astype(np.int64), "root": root,
                         "split": np.full(len(sets), key[1].as_py() > 1)})
    return run


def meetings(reached: DataFrame) -> DataFrame:
    """The sets that are not alone in a leaf, with the leaf's least set and size."""
    reached = stored(reached, "leaves")
    met = reached.groupBy("leaf").agg(F.min("set").alias("least"), F.count("*").alias("n")).where("n > 1")
    return reached.join(met, "leaf").select("leaf", "set", "least", "n")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, class_id (the least id among the documents it is linked to, directly or
    through others) and n_links (how many different sets of shingles reach the threshold with its own).

    Nulls: a null text has no words, and texts without words are one class; a document with a null id gets
    a class but can't name one.  Documents that share an id are told apart by their texts.  Repeated rows each get a
    row.  An empty table gives an empty result."""
    labelled = classes(docs, threshold, recall, id_col, text_col)
    names = labelled.groupBy("root").agg(F.min("id.id").alias("class_id"))
    return labelled.join(names, "root").select("id.id", "class_id", "n_links")


def identity(id_col: Column, text_col: Column) -> Column:
    """A document's id and a digest of its text, as ids may be null or shared."""
    return F.struct(id_col.alias("id"), F.unhex(F.md5(text_col)).alias("digest"))


def classes(docs: DataFrame, threshold: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its identity (id), a number for its class (root) and n_links."""
    chosen = docs.select(identity(F.col(id_col), F.col(text_col)).alias("id"), F.col(text_col).alias("text"))
    kind = dict(chosen.dtypes)["id"]
    sketched = stored(chosen.mapInArrow(sketch_rows, f"id {kind}, set long, sketch binary"), "sketches")
    sets = sketched.where("set != 0").groupBy("set").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    depth, runs = plan(sketched.agg(F.approx_count_distinct("set")).first()[0], threshold, recall)

    def leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                of, path = leaves(sketches_of(part.column(1)), *roots(runs, part.num_rows), depth, threshold)
                yield pa.RecordBatch.from_pydict({"leaf": path.view(np.int64), "set": part.column(0).take(pa.array(of))})

    def brief_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            low = (sketches_of(b.column(1)) & 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"set": b.column(0), "brief": pa.array([x.tobytes() for x in low], pa.binary())})

    def against_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            agree = (briefs_of(b.column(3)) == briefs_of(b.column(4))).mean(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns[:4], pa.array(agree)], ["leaf", "set", "least", "brief", "agree"])

    def deeper_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            start = np.asarray(b.column(0)).view(np.uint64)
            of, path = leaves(briefs_of(b.column(2)), np.arange(b.num_rows), start, depth, threshold)
            yield pa.RecordBatch.from_pydict({"leaf": path.view(np.int64), "set": b.column(1).take(pa.array(of))})

    def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for b in chain(batches, [None]):
            table = pa.Table.from_batches([*rest, b] if b else rest) if b or rest else None
            if not table:
                continue
            leaf = np.asarray(table.column(0))
            # the last leaf may go on in the next batch
            whole = int(np.argmax(leaf == leaf[-1])) if b else len(leaf)
            rest = table.slice(whole).to_batches()
            sets_here = np.asarray(table.column(1))
            x, y = forest(leaf[:whole], briefs_of(table.column(2))[:whole], threshold)
            yield pa.RecordBatch.from_pydict({"a": sets_here[x], "b": sets_here[y]})

    brief = stored(sets.select("set", "sketch").mapInArrow(brief_rows, "set long, brief binary"), "briefs")
    met = stored(meetings(sets.select("set", "sketch").mapInArrow(leaf_rows, "leaf long, set long")), "meetings")
    crowded = stored(met.where(F.col("n") > CROWD).join(brief, "set").join(brief.toDF("least", "least_brief"), "least")
                     .select("leaf", "set", "least", "brief", "least_brief")
                     .mapInArrow(against_least, "leaf long, set long, least long, brief binary, agree double"), "crowded_leaves")
    deeper = meetings(crowded.where(F.col("agree") < close(threshold)).select("leaf", "set", "brief")
                      .mapInArrow(deeper_rows, "leaf long, set long"))
    blocks = F.ceil(F.col("n") / CROWD)
    compared = (met.where(F.col("n") <= CROWD).union(deeper).withColumn("side", F.pmod(F.xxhash64("set"), blocks))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
                .select(F.when(F.col("n") <= CROWD, F.col("leaf"))
                        .otherwise(F.xxhash64("leaf", F.least("side", "other"), F.greatest("side", "other"))).alias("leaf"), "set")
                .join(brief, "set").select("leaf", "set", "brief").repartition("leaf").sortWithinPartitions("leaf"))
    loose = components(compared.mapInArrow(connected, "a long, b long").union(
        crowded.where(F.col("agree") >= least_alike(threshold)).select("set", "least")))

    size = loose.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (loose.join(size, "root").join(sets.select("set", "id"), F.col("node") == F.col("set"))
               .select("id", F.struct("set", "root", "blocks").alias("member")))

    def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for c in chunks(b.column(0)):
                codes, counts = shingles(c)
                yield pa.RecordBatch.from_arrays(
                    [b.column(1).slice(c.rows.start, len(c.rows)), lists(codes.view(np.int64), counts)], ["member", "codes"])

    member = dict(members.dtypes)["member"]
    # of repeated rows one text is enough
    held = (chosen.join(members, "id").select("text", "member").dropDuplicates(["member"]).mapInArrow(set_rows, f"member {member}, codes array<long>")
            .select("member.*", "codes").withColumn("side", F.pmod(F.xxhash64("set"), "blocks")))
    found = stored(
        held.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("set", "codes", "side", "root", "blocks", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .groupBy("root", "blocks", "low", "high").applyInArrow(compare(threshold), "set long, links long, root long, split boolean"),
        "links")
    joined = components(found.where("split AND set != root").select(F.col("set").alias("a"), F.col("root").alias("b")))
    linked = (found.groupBy("set").agg(F.sum("links").alias("links"), F.min("root").alias("root"))
              .join(joined.withColumnsRenamed({"node": "set", "root": "far"}), "set", "left")
              .select("set", "links", F.coalesce("far", "root").alias("root")))
    return (sketched.select("id", "set").join(linked, "set", "left")
            .select("id", F.coalesce("root", "set").alias("root"), F.coalesce("links", F.lit(0)).alias("n_links")))


def one_per_class(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns: that with the least id, or any if none has an id."""
    found = stored(classes(docs, threshold, recall, id_col, text_col), "near_duplicates")
    same_text = found.groupBy("root", "id").agg(F.count("*").alias("copies"))
    stays = (same_text.groupBy("root").agg(F.min(F.struct(F.col("id.id").isNull().alias("nameless"), "id", "copies")).alias("first"))
             .select(F.col("first.id").alias("kept_id"), F.col("first.copies").alias("copies")))
    marked = docs.select(F.struct(*docs.columns).alias("row"), identity(F.col(id_col), F.col(text_col)).alias("kept_id"))
    once = marked.join(stays.where("copies = 1"), "kept_id", "left_semi")
    repeated = marked.join(stays.where("copies > 1"), "kept_id", "left_semi").dropDuplicates(["kept_id"])
    return once.unionByName(repeated).select("row.*")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class and the number of links of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
