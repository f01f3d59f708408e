"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, root) of every node in an edge table (a, b) of longs; root is the component's least node.

    Each round first points all larger neighbours of a node to its least neighbour, then all smaller ones
    (alternating large and small stars), which takes a number of rounds in the logarithm of the component's
    size.  Every round's edges are written to the checkpoint folder, so no round depends on an executor."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    for _ in range(max_rounds):
        seen = Observation()
        pairs = stored(pairs.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38)")).alias("code")),
                       "components")
        now = seen.get
        if not now["n"] or now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        before = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        pairs = (large.join(least, "a").where("b != least").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
                 .union(least).distinct())
    raise RuntimeError(f"components still change after {max_rounds} rounds")
