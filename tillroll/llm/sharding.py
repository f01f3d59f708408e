"""A uniform random shuffle of rows into shards of exact size.

How many rows go from each input partition to each shard is drawn first, as a matrix of hypergeometric
counts whose rows add up to the partitions and whose columns add up to the shards.  Each partition then
permutes its own rows and deals them out by its row of the matrix, and each shard permutes what it gets.
The outcome is distributed like one shuffle of all rows, but sizes are exact and only counts meet.

Shard sizes differ by one row at most.  Repeated rows and nulls are rows like others; an empty table gives
an empty result.  Added columns replace columns of the same name.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, small_table, stored
from tillroll.session import scratch_path

#: A shard numbers its rows in cells of about this many.
CELL_ROWS = 500_000
#: Rows of the matrix that are written at once.
PIECE = 20_000
#: Counts from which numpy draws no hypergeometric numbers.
LARGE = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows taken without return are good ones; by inversion, for counts of any size."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    share = good / (good + bad)
    spread = 12 * (draws * share * (1 - share)) ** 0.5 + 12
    k = np.arange(max(low, int(draws * share - spread)), min(high, int(draws * share + spread)) + 1, dtype=np.float64)
    step = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[:-1] + 1) - np.log(bad - draws + k[:-1] + 1)
    weight = np.concatenate([[0.0], np.cumsum(step)])
    total = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(np.searchsorted(total, rng.random() * total[-1], "right"), len(k) - 1)])


def deal(rng: np.random.Generator, room: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How many of each group's draws fall to each shard, if a group (a row of `room`) holds so many places per shard."""
    taken, rest, left = np.zeros_like(room), room.sum(axis=1), draws.copy()
    for s in range(room.shape[1]):
        good = room[:, s]
        rest = rest - good
        large = (good >= LARGE) | (rest >= LARGE)
        taken[:, s] = rng.hypergeometric(*(np.where(large, 0, x) for x in (good, rest, left)))
        for g in np.flatnonzero(large):
            taken[g, s] = hypergeometric(rng, int(good[g]), int(rest[g]), int(left[g]))
        left = left - taken[:, s]
    return taken


def communication_matrix(partitions: list[int], n_shards: int, seed: int) -> np.ndarray:
    """How many rows of each partition go to each shard.

    The shards' room is split between two halves of the partitions, then within each half, and so on; all groups
    of a level are drawn at once, so a million partitions take seconds."""
    rng, n = np.random.default_rng(seed), sum(partitions)
    levels = max(len(partitions) - 1, 0).bit_length()
    sizes = np.zeros(1 << levels, np.int64)
    sizes[:len(partitions)] = partitions
    room = np.array([[n // n_shards + (s < n % n_shards) for s in range(n_shards)]], np.int64)
    for level in reversed(range(levels)):
        first = deal(rng, room, sizes.reshape(-1, 1 << level).sum(axis=1)[::2])
        room = np.stack([first, room - first], axis=1).reshape(-1, n_shards)
    return room[:len(partitions)]


def stored_matrix(spark: SparkSession, parts: list[int], matrix: np.ndarray) -> DataFrame:
    """The matrix as a stored table: where each shard's rows end in a partition's order (ends).

    It is written in pieces, so no plan holds more than one of them."""
    path = scratch_path(spark, "shard-matrix")
    schema = "part int, ends array<long>"
    for i in range(0, max(len(parts), 1), PIECE):
        ends = np.cumsum(matrix[i:i + PIECE], axis=1).tolist()
        small_table(spark, [{"part": p, "ends": e} for p, e in zip(parts[i:i + PIECE], ends)], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """The rows with shard (from 0) and slot (their place in the shard, from 0 without gaps).

    Rows are stored once with their partition, so that a task run again deals them out alike."""
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = stored(rows.select(F.struct(*columns).alias("row"), F.spark_partition_id().alias("part"),
                                F.monotonically_increasing_id().alias("at")), "shards")
    counts = placed.groupBy("part").count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in counts], n_shards, seed)
    dealt = stored_matrix(rows.sparkSession, [r.part for r in counts], matrix)

    order = F.xxhash64(F.lit(seed), "at")
    rank = F.row_number().over(Window.partitionBy("part").orderBy(order, "at"))
    sent = (placed.withColumn("rank", rank).join(dealt, "part")
            .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank")))))

    cells = max(1, sum(r["count"] for r in counts) // (n_shards * CELL_ROWS))
    again = F.xxhash64(F.lit(seed + 1), "at")
    sent = sent.select("row", "shard", "at", again.alias("key"), F.pmod(F.xxhash64(F.lit(seed + 2), "at"), F.lit(cells)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "at"))
    return (sent.withColumn("place", place).join(offsets, ["shard", "cell"])
            .select("row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
