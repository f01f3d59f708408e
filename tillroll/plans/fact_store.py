"""The files of the fact table: parts by run and month, and lists of retired facts.

Layout under the warehouse's root folder::

    facts/run=<n>/mes=<yyyy-MM>/      facts that run n wrote, ordered by source and invoice number
    retired/run=<n>/mes=<yyyy-MM>/    ids of facts that run n retired

Neither is ever changed.  What is visible is a list of parts, which each run publishes anew: loading adds parts,
retiring adds lists that readers subtract, and compaction puts one part in the place of many.  A reader names
the months it needs, and only their folders are opened.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.surrogate import appended_id
from tillroll.plans.clean import DERIVED, with_derived
from tillroll.schemas import FACT_TRANSACCIONES
from tillroll.sources.staging import COMPRESSION

FACTS, RETIRED = "facts", "retired"
MONTH = "mes"
SMALL_FILE = 64 << 20
PARTS = T.StructType([T.StructField("tabla", T.StringType()), T.StructField("corrida", T.LongType()), T.StructField("mes", T.StringType()),
                      T.StructField("filas", T.LongType()), T.StructField("ultimo_id", T.LongType())])
RETIRED_IDS = T.StructType([T.StructField("transaccion_id", T.LongType())])


class Part(NamedTuple):
    """A table's rows, or a month of them, as one run wrote them."""

    table: str
    run: int
    month: str | None = None
    rows: int | None = None
    last_id: int | None = None


def month_of(day) -> F.Column:
    return F.date_format(day, "yyyy-MM")


def file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """The sizes of the data files in a folder, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getLen() for f in listed if not f.getPath().getName().startswith(("_", "."))]


class FactStore:
    """Reads and writes parts of the fact table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def folder(self, table: str, run: int, month: str | None = None) -> str:
        path = os.path.join(self.root, table, f"run={run}")
        return os.path.join(path, f"{MONTH}={month}") if month else path

    def _open(self, parts: Iterable[Part], schema: T.StructType) -> DataFrame:
        paths = {self.folder(p.table, p.run, p.month): p.table for p in parts}
        if not paths:
            return self.spark.createDataFrame([], schema)
        base = os.path.join(self.root, next(iter(paths.values())))
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())

    def read(self, parts: Iterable[Part], months: Collection[str] | None = None) -> DataFrame:
        """The visible facts of the given months, or of all."""
        chosen = [p for p in parts if months is None or p.month in months]
        facts, retired = ([p for p in chosen if p.table == t] for t in (FACTS, RETIRED))
        touched = {p.month for p in retired}
        whole = self._open([p for p in facts if p.month not in touched], FACT_TRANSACCIONES)
        if not retired:
            return whole
        left = self._open([p for p in facts if p.month in touched], FACT_TRANSACCIONES).join(
            self._open(retired, RETIRED_IDS), "transaccion_id", "left_anti").select(*whole.columns)
        return whole.unionByName(left) if len(touched) < len({p.month for p in facts}) else left

    def _write(self, table: str, run: int, rows: DataFrame) -> list[Part]:
        """Write rows that have a month, and list what was written."""
        path = self.folder(table, run)
        # leftovers of a run that died under the same number must not mix in
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(path, compression=COMPRESSION)
        schema = T.StructType([*RETIRED_IDS.fields, T.StructField(MONTH, T.StringType())])
        written = self.spark.read.schema(schema).parquet(path).groupBy(MONTH).agg(F.count("*").alias("n"), F.max("transaccion_id").alias("last"))
        return [Part(table, run, r[MONTH], r.n, r.last) for r in written.collect()]  # a row per month

    def append(self, run: int, facts: DataFrame, last_id: int) -> list[Part]:
        """Write new facts, with ids above the last one.

        facts: with the codes of products and customers.  What follows from other columns is left out while rows move to
        their months, and worked out again as they are written."""
        by_month = (facts.drop("transaccion_id", *DERIVED).withColumn(MONTH, month_of("fecha_dia")).hint("rebalance", MONTH)
                    .sortWithinPartitions(MONTH, "fuente", "invoice_no"))
        return self._write(FACTS, run, with_derived(by_month).withColumn("transaccion_id", appended_id(last_id)).select(*FACT_TRANSACCIONES.fieldNames(), MONTH))

    def retire(self, run: int, facts: DataFrame) -> list[Part]:
        """Note facts as retired."""
        return self._write(RETIRED, run, facts.select("transaccion_id", month_of("fecha_dia").alias(MONTH)).hint("rebalance", MONTH))

    def rewrite(self, run: int, parts: list[Part], months: Collection[str], facts: DataFrame) -> list[Part]:
        """Put changed facts, which keep their ids, in the place of all that some months held.  Returns the parts visible then."""
        by_month = facts.withColumn(MONTH, month_of("fecha_dia")).hint("rebalance", MONTH).sortWithinPartitions(MONTH, "fuente", "invoice_no")
        return [p for p in parts if p.month not in months] + self._write(FACTS, run, by_month.select(*FACT_TRANSACCIONES.fieldNames(), MONTH))

    def file_sizes(self, parts: Iterable[Part]) -> dict[str, list[int]]:
        """The file sizes of each month's facts."""
        found: dict[str, list[int]] = {}
        for p in parts:
            if p.table == FACTS:
                found.setdefault(p.month, []).extend(file_sizes(self.spark, self.folder(FACTS, p.run, p.month)))
        return found

    def compact(self, run: int, parts: list[Part], small: int = SMALL_FILE) -> list[Part]:
        """Put few large files in the place of a month's many small ones, leaving out retired facts.

        Months with at most one small file and no retired fact stay as they are.  Returns the parts visible then."""
        sizes = self.file_sizes(parts)
        retired = {p.month for p in parts if p.table == RETIRED}
        scattered = {m: sum(s) // (2 * small) or 1 for m, s in sizes.items() if m in retired or sum(x < small for x in s) > 1}
        if not scattered:
            return parts
        # a file holds twice the least size on average, so that uneven ones are still large
        files = F.create_map(*[F.lit(x) for pair in scattered.items() for x in pair])
        facts = self.read(parts, scattered).withColumn(MONTH, month_of("fecha_dia"))
        spread = facts.repartition(MONTH, F.pmod(F.xxhash64("invoice_no", "transaccion_id"), files[F.col(MONTH)]))
        written = self._write(FACTS, run, spread.sortWithinPartitions(MONTH, "fuente", "invoice_no"))
        return [p for p in parts if p.month is None or p.month not in scattered] + written
