"""Type-1 merge of a batch into a target table on a business key.

Plain Parquet tables cannot be updated in place, so a merge is a function
``(target, batch) -> new target``: one full outer join on the key, then per
column the batch value (update or insert) or the target value (untouched).
A null in the batch overwrites too -- values are chosen by whether the key
is in the batch, never by ``coalesce``.

New keys get stable surrogate ids above the target's maximum
(``operators.surrogate``); matched keys keep their id and creation stamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.surrogate import assign_ids, current_max
from tillroll.session import caching_few_partitions

INSERT, UPDATE, KEEP = "insert", "update", "keep"


class DuplicateBatchKey(ValueError):
    """The batch repeats a business key, so the merge result is undefined."""


@dataclass
class MergeResult:
    table: DataFrame          # the new target, with the target's columns
    actions: DataFrame        # key and action ('insert', 'update', 'keep')
    _merged: DataFrame | None = None

    def counts(self) -> dict:
        """Inserted and updated rows; every match counts as updated."""
        source = self._merged if self._merged is not None else self.actions
        row = source.agg(
            F.count_if(F.col("_action") == INSERT).alias("insertadas"),
            F.count_if(F.col("_action") == UPDATE).alias("actualizadas"),
        ).first()
        return {"insertadas": int(row[0]), "actualizadas": int(row[1])}

    def release(self) -> None:
        if self._merged is not None:
            self._merged.unpersist()


def check_unique(batch: DataFrame, key: str) -> None:
    """Raise DuplicateBatchKey if the batch repeats a key value."""
    dup = batch.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateBatchKey(f"batch repeats {key} {dup[0][key]!r}")


def merge(target: DataFrame, batch: DataFrame, key: str, id_col: str, update_cols: Sequence[str],
          insert_values: dict | None = None, update_values: dict | None = None,
          check_batch_unique: bool = True) -> MergeResult:
    """Upsert ``batch`` into ``target`` on ``key``.

    * key in both: columns in ``update_cols`` take the batch value, columns
      in ``update_values`` take that expression, the rest keep the target's;
    * key only in the batch: inserted with the batch's values, then
      ``insert_values`` expressions, and a new id;
    * key only in the target: unchanged.

    With ``update_cols`` empty and no ``update_values`` this is an
    insert-only load that leaves existing rows untouched."""
    if check_batch_unique:
        check_unique(batch, key)
    insert_values = insert_values or {}
    update_values = update_values or {}
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias("_in_b"))
    joined = t.join(b, F.col(f"t_{key}") == F.col(f"b_{key}"), "full_outer")
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    action = F.when(in_t & in_b, F.lit(UPDATE)).when(in_b, F.lit(INSERT)).otherwise(F.lit(KEEP))

    out = []
    for c in cols:
        tc = F.col(f"t_{c}")
        bc = F.col(f"b_{c}") if c in batch.columns else None
        if c == key:
            value = F.coalesce(tc, F.col(f"b_{key}"))
        elif c == id_col:
            value = tc
        else:
            new_value = insert_values.get(c, bc if bc is not None else F.lit(None))
            if c in update_values:
                upd = update_values[c]
            elif c in update_cols and bc is not None:
                upd = bc
            else:
                upd = tc
            value = F.when(~in_t, new_value).when(in_b, upd).otherwise(tc)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    with caching_few_partitions(target.sparkSession):
        merged = joined.select(*out, action.alias("_action")).persist(StorageLevel.MEMORY_AND_DISK)

    start = current_max(target, id_col)
    new_rows = assign_ids(merged.filter(F.col("_action") == INSERT).drop(id_col), key, id_col, start)
    table = merged.filter(F.col("_action") != INSERT).unionByName(new_rows).select(*cols, "_action")
    return MergeResult(table=table.drop("_action"), actions=table.select(key, "_action"), _merged=merged)
