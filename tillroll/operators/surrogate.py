"""Stable surrogate ids for new rows.

New keys get dense ids above the table's current maximum, in key order,
without funnelling rows through one task:

1. range-partition the new rows by key and sort within partitions;
2. checkpoint them, so partitions and their order are fixed from here on;
3. count rows per partition (one small row per partition) and turn the
   counts into per-partition offsets;
4. id = current maximum + offset of the row's partition + its position
   inside the partition (the low bits of ``monotonically_increasing_id``).

Only the per-partition counts reach the driver; their number is bounded by
the partition count, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_MOST_TASKS = 1 << 20


def current_max(df: DataFrame, id_col: str) -> int:
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def appended_id(start_after: int) -> Column:
    """A unique id above ``start_after`` for each row of a table that is about to be written once.

    Ids have gaps, and cost neither a sort nor a shuffle.  Tasks take turns, so ids use up a million numbers per row
    of the fullest task, however many tasks there are.  Running out of numbers is an error."""
    task = F.spark_partition_id()
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    turn = F.when(task < _MOST_TASKS, task).otherwise(F.raise_error(F.lit(f"more than {_MOST_TASKS} tasks write ids")).cast("int"))
    return F.lit(start_after + 1) + position * F.lit(_MOST_TASKS) + turn


def assign_ids(new_rows: DataFrame, key: str | list[str], id_col: str, start_after: int,
               partitions: int | None = None) -> DataFrame:
    """``new_rows`` plus ``id_col``: dense ids start_after+1, start_after+2,
    ... in ascending key order.  Keys must be unique among ``new_rows``.

    Without ``partitions``, Spark chooses their number by the size of the rows."""
    spark = new_rows.sparkSession
    checkpoint_root(spark)
    keys = [key] if isinstance(key, str) else list(key)
    ranges = new_rows.repartitionByRange(partitions, *keys) if partitions else new_rows.repartitionByRange(*keys)
    ordered = ranges.sortWithinPartitions(*keys).checkpoint(eager=True)
    counts = (
        ordered.groupBy(F.spark_partition_id().alias("_pid")).count()
        .collect()
    )
    offsets, running = [], start_after
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    if not offsets:
        return ordered.withColumn(id_col, F.lit(None).cast("long")).limit(0)
    offset_df = spark.createDataFrame(offsets, T.StructType([
        T.StructField("_pid", T.IntegerType(), False), T.StructField("_offset", T.LongType(), False),
    ]))
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    with_pos = ordered.select("*", F.spark_partition_id().alias("_pid"), position.alias("_pos"))
    # The offset table has one row per partition: a size fixed by the
    # partition count, so broadcasting it is always safe.
    return (
        with_pos.join(F.broadcast(offset_df), "_pid")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )
