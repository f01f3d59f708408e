"""Keep one row per key, chosen by an ordering.

Implemented as ``row_number() = 1`` over a window partitioned by the key.
Spark plans this with a map-side ``WindowGroupLimit``: each map task keeps
only its best row per key before the shuffle, so a key repeated millions of
times (a hot group of exact copies) shrinks to one row per map task instead
of landing whole in one task.  (An aggregate such as ``min_by`` over a wide
struct would do the same but falls back to sort-based aggregation.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(c: Column) -> list[Column]:
    """Ordering parts that sort a column ascending with nulls last."""
    return [c.isNull(), c]


def rank_of(c: Column, values: Sequence[str]) -> Column:
    """Position of a value in ``values``; unknown values rank last."""
    expr = F.lit(len(values))
    for pos in reversed(range(len(values))):
        expr = F.when(c == F.lit(values[pos]), F.lit(pos)).otherwise(expr)
    return expr


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (null equals null): the row whose ``order`` is smallest."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*keys, *[c for c in df.columns if c not in keys]))


def keep_first_per_key_together(df: DataFrame, keys: Sequence[str], order: Sequence[Column], most: int = 1_000_000) -> DataFrame:
    """As ``keep_first_per_key``, with all kept rows of a value of the first key column beside each other.

    Rows meet by that column alone, so neighbours are alike and pack well, in the shuffle and in files written from
    the result.  Values with more than ``most`` rows would fill single tasks: theirs meet by the whole key."""
    first = keys[0]
    frequent = F.broadcast(df.groupBy(first).count().where(F.col("count") > most).select(F.col(first).alias("_frequent")))
    same = F.col(first).eqNullSafe(F.col("_frequent"))
    rest = df.join(frequent, same, "left_anti").repartition(first)
    return keep_first_per_key(rest, keys, order).unionByName(keep_first_per_key(df.join(frequent, same, "left_semi"), keys, order))
