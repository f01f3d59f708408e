"""The star-schema warehouse and its idempotent daily load.

Layout under one root folder::

    facts/, retired/             fact lines by run and month, see ``fact_store``
    snapshots/run=<n>/<table>/   dim_producto, dim_cliente, log_rechazos as run n left them
    snapshots/run=<n>/partes/    the list of what is visible after run n
    staging/run=<n>/<table>/     the transform's staged tables of run n
    etl_auditoria/               append-only audit rows

A stored fact never changes: everything an update could set follows from the
quantity and price in its natural key.  So a run appends only the facts whose
keys are new, and looks for those keys in the months of its own lines.  The
other tables are small beside the fact; a run that changes one writes its
complete new state.  History lines take priority over daily lines across runs
as they do within one, see ``supersede``.

Appending the ``OK`` audit row comes last and publishes the run's list of
parts.  Readers use the list of the latest ``OK`` run (run 0 is the empty,
seeded warehouse written by ``init``).  A run that fails or is stopped midway
appends an ``ERROR`` row instead; what it wrote is never read.  One writer at
a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.merge import MergeResult, merge
from tillroll.operators.surrogate import appended_id, current_max
from tillroll.plans import customer_history, drift, erasure, price_corrections, quality, supersede
from tillroll.plans.clean import StagedTables, transform
from tillroll.plans.fact_store import FACTS, MONTH, PARTS, RETIRED, FactStore, Part, month_of
from tillroll.schemas import (
    AUDIT_ERROR, AUDIT_OK, CLIENTES_OLVIDADOS, ETL_AUDITORIA, GUEST_CUSTOMER, HIST_CLIENTE, PRECIOS_CORREGIDOS, SOURCE_DAILY,
    SOURCE_HISTORY, WAREHOUSE_TABLES,
)
from tillroll.session import freeing_shuffles
from tillroll.sources.raw import RawSources, conformed_lines
from tillroll.sources.staging import COMPRESSION, stage

PROCESS_NAME = "carga_diaria"
RUN_SOURCES = f"{SOURCE_DAILY}+{SOURCE_HISTORY}"
FACT = "fact_transacciones"
SCHEMAS = WAREHOUSE_TABLES | {customer_history.TABLE: HIST_CLIENTE, drift.TABLE: "sketch binary",
                              price_corrections.TABLE: PRECIOS_CORREGIDOS, erasure.TABLE: CLIENTES_OLVIDADOS}
COUNTS = ("filas_leidas", "filas_validas", "filas_insertadas", "filas_actualizadas", "filas_rechazadas")
GUEST_SPREAD = 4096


class LoadInterrupted(RuntimeError):
    """Raised by the ``stop_after`` hook to stop a run at a given step."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system (local, HDFS, object
    store) the session's Hadoop configuration resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder; false if there is none."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder, or none if it is missing."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [f.getPath().getName() for f in listed if f.isDirectory()]


def utc_now() -> dt.datetime:
    """The time now with its zone, so that no reader takes it for local time."""
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class Run:
    """A run under way: its number, the published run it builds on, its start, the counts of its audit row, and the
    parts that it will publish, at first those of the base."""

    run_id: int
    base: int
    started: dt.datetime
    counts: dict
    parts: list[Part]
    also: list[dict] = field(default_factory=list)  # audit rows of other runs that are published with it

    @property
    def last_id(self) -> int:
        return max((p.last_id for p in self.parts if p.table == FACTS), default=0)


class Warehouse:
    """A warehouse rooted at one folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts = FactStore(spark, root)
        self._parts: dict[int, list[Part]] = {}
        self._made: list[str] = []  # folders that did not exist before runs of this object

    # -- layout
    def snapshot_dir(self, run_id: int) -> str:
        return os.path.join(self.root, "snapshots", f"run={run_id}")

    def staging_dir(self, run_id: int) -> str:
        return os.path.join(self.root, "staging", f"run={run_id}")

    def run_facts_dir(self, run_id: int) -> str:
        return self.facts.folder(FACTS, run_id)

    @property
    def audit_dir(self) -> str:
        return os.path.join(self.root, "etl_auditoria")

    # -- state
    def is_initialised(self) -> bool:
        """The audit folder is written last by ``init``, so it marks a
        complete initialisation on any file system Spark can read."""
        return path_exists(self.spark, self.audit_dir)

    def init(self, run_ts: dt.datetime | None = None) -> "Warehouse":
        """Create the empty tables and seed the guest customer once."""
        if self.is_initialised():
            return self
        run_ts = run_ts or utc_now()
        self._note_new(self.snapshot_dir(0))
        guest = self.spark.createDataFrame([(1, GUEST_CUSTOMER, None, True, run_ts, run_ts)], WAREHOUSE_TABLES["dim_cliente"])
        self._publish_parts(0, [self.write_snapshot(0, "dim_cliente", guest.coalesce(1))[0]])
        self.spark.createDataFrame([], ETL_AUDITORIA).write.mode("append").parquet(self.audit_dir)
        return self

    def audit(self) -> DataFrame:
        return self.spark.read.schema(ETL_AUDITORIA).parquet(self.audit_dir)

    def published_run(self) -> int:
        return current_max(self.audit().where(F.col("estado") == AUDIT_OK), "auditoria_id")

    def next_run_id(self) -> int:
        return current_max(self.audit(), "auditoria_id") + 1

    def parts(self, run_id: int) -> list[Part]:
        """What is visible after a run: a row per month and run that still has facts of its own, and one per other table."""
        if run_id not in self._parts:
            rows = self.spark.read.schema(PARTS).parquet(os.path.join(self.snapshot_dir(run_id), "partes")).collect()
            self._parts[run_id] = [Part(*r) for r in rows]
        return self._parts[run_id]

    def _publish_parts(self, run_id: int, parts: list[Part]) -> None:
        self.spark.createDataFrame(parts, PARTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(self.snapshot_dir(run_id), "partes"))

    def write_snapshot(self, run_id: int, name: str, df: DataFrame) -> tuple[Part, DataFrame]:
        """Write a table's new state; returns its part and the table read back."""
        return Part(name, run_id), write_table(df, os.path.join(self.snapshot_dir(run_id), name))

    def _note_new(self, *folders: str) -> None:
        self._made += [f for f in folders if not path_exists(self.spark, f)]

    @contextmanager
    def audited_run(self, process: str, number: int | None = None) -> Iterator[Run]:
        """Number a run and end it with its audit row: ``OK``, which publishes all it wrote, or ``ERROR``."""
        self.init()
        base = self.published_run()
        run = Run(number or self.next_run_id(), base, utc_now(), dict.fromkeys(COUNTS, 0), list(self.parts(base)))
        self._note_new(self.staging_dir(run.run_id), self.snapshot_dir(run.run_id), self.run_facts_dir(run.run_id),
                       self.facts.folder(RETIRED, run.run_id))

        def end(estado: str, mensaje: str | None) -> None:
            row = {"auditoria_id": run.run_id, "proceso": process, **run.counts, "estado": estado, "mensaje": mensaje}
            common = {"fuente": RUN_SOURCES, "proceso": process, "fecha_inicio": run.started, "fecha_fin": utc_now()}
            self.append_audit([common | r for r in [*(run.also if estado == AUDIT_OK else []), row]])
        try:
            with freeing_shuffles(self.spark):
                yield run
                self._publish_parts(run.run_id, run.parts)
        except Exception as exc:
            end(AUDIT_ERROR, f"{type(exc).__name__}: {exc}")
            raise
        end(AUDIT_OK, None)

    def replace(self, run: Run, name: str, df: DataFrame) -> DataFrame:
        """Write a table's new state as part of a run."""
        part, written = self.write_snapshot(run.run_id, name, df)
        run.parts = [p for p in run.parts if p.table != name] + [part]
        return written

    def append_facts(self, run: Run, facts: DataFrame) -> int:
        """Write new facts as part of a run; returns their number."""
        added = self.facts.append(run.run_id, facts, run.last_id)
        run.parts = run.parts + added
        return sum(p.rows for p in added)

    def compact(self) -> None:
        """Merge the small files that runs left in the fact table, as a run of its own.

        Readers see the same rows before, during and after; old files stay for readers that began earlier."""
        with self.audited_run("compactacion") as run:
            run.parts = self.facts.compact(run.run_id, run.parts)

    def clean_up(self) -> list[str]:
        """Delete what runs of this object left and no published table needs: staged tables, superseded snapshots
        and all that failed runs wrote.  Returns the deleted folders.  Folders that other processes made are
        left alone.  Frames that were read from a superseded run can't be read any more."""
        run = self.published_run()
        needed = {self.snapshot_dir(run): {"partes"}}  # folders of runs, and what they hold that is still read
        for p in self.parts(run):
            inside = (self.facts.folder(p.table, p.run), f"{MONTH}={p.month}") if p.table in (FACTS, RETIRED) else (self.snapshot_dir(p.run), p.table)
            needed.setdefault(inside[0], set()).add(inside[1])
        spare = [f for f in self._made if f not in needed]
        spare += [os.path.join(f, name) for f in self._made if f in needed for name in subfolders(self.spark, f) if name not in needed[f]]
        self._made = [f for f in self._made if f in needed]
        return [f for f in spare if delete_folder(self.spark, f)]

    def table(self, name: str, run_id: int | None = None) -> DataFrame:
        """A table as published by a run, the latest by default."""
        run = self.published_run() if run_id is None else run_id
        return self.open(self.parts(run), name)

    def open(self, parts: list[Part], name: str) -> DataFrame:
        """A table as a list of parts has it."""
        if name == FACT:
            return self.facts.read(parts)
        writer = next((p.run for p in parts if p.table == name), None)
        if writer is None:  # nothing was written to it yet
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(os.path.join(self.snapshot_dir(writer), name))

    def tables(self) -> dict[str, DataFrame]:
        parts = self.parts(self.published_run())
        names = [*WAREHOUSE_TABLES, *(n for n in (customer_history.TABLE,) if any(p.table == n for p in parts))]
        return {name: self.open(parts, name) for name in names} | {"etl_auditoria": self.audit()}

    def create_views(self) -> None:
        """Name the published tables and two report views in the session, for ``spark.sql``."""
        from tillroll.plans import analytics
        t = self.tables()
        for name, df in t.items():
            df.createOrReplaceTempView(name)
        analytics.sales_detail_view(t[FACT], t["dim_producto"], t["dim_cliente"]).createOrReplaceTempView("vw_ventas_detalle")
        analytics.monthly_revenue_view(t[FACT]).createOrReplaceTempView("vw_revenue_mensual")

    def append_audit(self, rows: list[dict]) -> None:
        self.spark.createDataFrame([tuple(row.get(f.name) for f in ETL_AUDITORIA.fields) for row in rows],
                                   ETL_AUDITORIA).coalesce(1).write.mode("append").parquet(self.audit_dir)

    def row_counts(self) -> DataFrame:
        """One row per warehouse table with its published row count."""
        parts = [self.table(n).agg(F.lit(n).alias("tabla"), F.count(F.lit(1)).alias("filas"))
                 for n in WAREHOUSE_TABLES]
        parts.append(self.audit().agg(F.lit("etl_auditoria").alias("tabla"), F.count(F.lit(1)).alias("filas")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


@dataclass
class LoadResult:
    run_id: int
    counts: dict = field(default_factory=dict)
    gate: quality.GateResult | None = None
    constraints: list | None = None


def product_batch(staged: StagedTables) -> DataFrame:
    return staged.product.select("stock_code", F.col("nombre_canonico").alias("nombre"),
                                 "categoria", "activo")


def lookup_surrogate_keys(fact: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Attach producto_id and cliente_id by exact code and customer text over
    the whole stored dimensions; no match gives null.  Spark broadcasts a
    dimension only while its measured size is under the broadcast threshold
    and shuffles it otherwise.

    Guests share one customer key and may be a large part of all lines.  They
    get the stored guest's id directly; for the join their key is replaced by
    one of many that match nothing, so that they spread over all tasks."""
    guest = customer.where(F.col("customer_id") == GUEST_CUSTOMER).agg(F.max("cliente_id")).first()[0]
    is_guest = F.col("customer_id") == GUEST_CUSTOMER
    spread = F.concat(F.lit(f"{GUEST_CUSTOMER}/"), F.pmod(F.xxhash64("natural_key"), F.lit(GUEST_SPREAD)))
    named = customer.where(~is_guest).select(F.col("customer_id").alias("_customer"), "cliente_id")
    return (
        fact.join(product.select("stock_code", "producto_id"), "stock_code", "left")
        .withColumn("_customer", F.when(is_guest, spread).otherwise(F.col("customer_id")))
        .join(named, "_customer", "left").drop("_customer")
        .withColumn("cliente_id", F.when(is_guest, F.lit(guest).cast("long")).otherwise(F.col("cliente_id")))
    )


def split_orphans(keyed_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    has_both = F.col("producto_id").isNotNull() & F.col("cliente_id").isNotNull()
    return keyed_fact.filter(has_both), keyed_fact.filter(~has_both)


def merge_products(target: DataFrame, batch: DataFrame, run_ts, check_batch_unique: bool = True):
    ts = F.lit(run_ts).cast("timestamp")
    return merge(target, batch, "stock_code", "producto_id", ("nombre", "categoria", "activo"),
                 insert_values={"fecha_creacion": ts, "fecha_actualizacion": ts},
                 update_values={"fecha_actualizacion": ts}, check_batch_unique=check_batch_unique)


def merge_customers(target: DataFrame, batch: DataFrame, run_ts, check_batch_unique: bool = True):
    ts = F.lit(run_ts).cast("timestamp")
    return merge(target, batch, "customer_id", "cliente_id", ("pais", "es_invitado"),
                 insert_values={"fecha_creacion": ts, "fecha_actualizacion": ts},
                 update_values={"fecha_actualizacion": ts}, check_batch_unique=check_batch_unique)


def new_facts(stored: DataFrame, batch: DataFrame, run_ts, staging_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """The batch's facts whose natural keys are not stored yet.

    The new keys are staged first.  Most loads bring few, and then Spark need not shuffle whole facts to pick theirs.
    They are found among ``staged``, stored facts that the batch was picked from, if given: that spares picking it twice."""
    keys = stage((batch if staged is None else staged).select("natural_key").join(stored.select("natural_key"), "natural_key", "left_anti"), staging_dir, "claves_nuevas")
    return (batch.join(keys, "natural_key", "left_semi")
            .withColumn("fecha_carga", F.lit(run_ts).cast("timestamp")))


def count_by_month(facts: DataFrame) -> dict[str, int]:
    """How many facts lie in each calendar month."""
    days = facts.groupBy("fecha_dia").count()  # a day's month is worked out once, not for each fact
    return {r[0]: r[1] for r in days.groupBy(month_of("fecha_dia")).agg(F.sum("count")).collect()}


def replace_rejects_by_source(target: DataFrame, batch: DataFrame, run_ts,
                              sources: list[str] | None = None) -> tuple[DataFrame, int]:
    """Remove stored rejects of every source that has rejects in the batch
    (or of ``sources`` when given), then add the batch with new ids."""
    if sources is None:
        # the distinct source tags of the batch: a handful of values
        sources = [r[0] for r in batch.select("fuente").distinct().collect()]
    kept = target.filter(~F.coalesce(F.col("fuente").isin(*sources), F.lit(False))) if sources else target
    new = batch.withColumn("fecha_carga", F.lit(run_ts).cast("timestamp"))
    with_ids = new.withColumn("rechazo_id", appended_id(current_max(target, "rechazo_id")))
    cols = WAREHOUSE_TABLES["log_rechazos"].fieldNames()
    return kept.select(*cols).unionByName(with_ids.select(*cols)), batch.count()


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def released(merged: MergeResult, written: DataFrame) -> DataFrame:
    """The written table, once the merge's cached rows are freed."""
    merged.release()
    return written


def run_load(warehouse: Warehouse, sources: RawSources, run_ts: dt.datetime | None = None,
             stop_after: str | None = None, categorize=None, insert_only: bool = False,
             min_price=None, default_country: str | None = None, rules=None,
             price_gate: bool = False, logger=print) -> LoadResult:
    """The daily job: transform, gate, merge and publish one run.

    Steps: stage the four transform outputs; run the quality gate and check
    the table constraints (both raise before any warehouse write); upsert
    products, then customers; look up surrogate ids and drop orphan facts;
    append new facts; replace rejects of the sources that have rejects;
    append the ``OK`` audit row, which publishes the run.  Any failure appends an
    ``ERROR`` row with the message and leaves the published state as it was.

    ``categorize`` (products -> products) sets categories before the product
    upsert; ``insert_only`` counts facts that are stored already as ignored
    instead of updated; ``min_price``, ``default_country`` and ``rules`` switch on the
    optional cleaning rules; ``price_gate`` refuses lines whose prices are unlike those of earlier loads with this
    gate, before anything is written; ``stop_after='dimensions'`` stops the run once the dimensions
    are written, as an interrupted run would."""
    with warehouse.audited_run(PROCESS_NAME) as run:
        run_ts = run_ts or run.started
        if price_gate:
            check_prices(warehouse, run, sources)
        staged = transform(sources, warehouse.staging_dir(run.run_id), min_price, default_country, rules,
                           amend=lambda lines: erasure.keep_forgotten(warehouse, lines))
        gate = quality.run_gate(staged.fact, staged.rejects, logger=logger)
        report = quality.enforce_constraints(staged.product, staged.customer, staged.fact, staged.rejects, keys_checked=True)
        done = merge_staged(warehouse, run, staged, run_ts, categorize, stop_after)
        known = done["conocidas"]
        run.counts.update(filas_leidas=staged.counts["filas_leidas"], filas_validas=staged.counts["filas_validas"],
                          filas_insertadas=done["insertadas"], filas_actualizadas=0 if insert_only else known,
                          filas_rechazadas=done["rechazadas"])
    return LoadResult(run_id=run.run_id, gate=gate, constraints=report,
                      counts={**run.counts, "duplicados": staged.counts["duplicados"], "filas_ignoradas": known if insert_only else 0,
                              "huerfanos": done["huerfanos"], "reemplazadas": done["reemplazadas"]})


def check_prices(warehouse: Warehouse, run: Run, sources: RawSources) -> None:
    """Compare the prices of a run's lines with those of earlier runs, and remember them if they pass."""
    known = [p for p in run.parts if p.table == drift.TABLE]
    before = bytes(warehouse.open(known, drift.TABLE).first().sketch) if known else None
    new = drift.price_sketch(conformed_lines(sources)).first().sketch
    verdict = drift.judge(warehouse.spark, bytes(new) if new else None, before)
    verdict.enforce()
    if verdict.together:
        warehouse.replace(run, drift.TABLE, warehouse.spark.createDataFrame([(bytearray(verdict.together),)], SCHEMAS[drift.TABLE]))


def merge_staged(warehouse: Warehouse, run: Run, staged: StagedTables, run_ts, categorize=None, stop_after: str | None = None) -> dict:
    """Merge a run's staged tables into the warehouse: dimensions, facts, then rejects.

    Returns how many facts were added (insertadas), known before (conocidas), without a dimension row (huerfanos) or
    left to history lines stored earlier (reemplazadas), and how many rejects were logged (rechazadas)."""
    base = run.base
    batch = product_batch(staged)
    if categorize is not None:
        batch = categorize(batch)
    # staged dimensions are grouped by their key, so their keys are unique
    merged = merge_products(warehouse.table("dim_producto", base), batch, run_ts, check_batch_unique=False)
    product = released(merged, warehouse.replace(run, "dim_producto", merged.table))
    merged = merge_customers(warehouse.table("dim_cliente", base), staged.customer, run_ts, check_batch_unique=False)
    customer = released(merged, warehouse.replace(run, "dim_cliente", merged.table))
    if stop_after == "dimensions":
        raise LoadInterrupted("run stopped after the dimensions were written")

    facts, _ = split_orphans(lookup_surrogate_keys(staged.fact, product, customer))
    rejects, log = staged.rejects, warehouse.table("log_rechazos", base)
    found = left = facts.count() if run.last_id else None
    stored, retired = run.parts, None
    if run.last_id:  # an empty warehouse has nothing that lines could replace or repeat
        facts = price_corrections.without_outdated(warehouse, run, facts)
        staging_dir = warehouse.staging_dir(run.run_id)
        facts, rejects, log, retired = supersede.apply_priority(facts, rejects, warehouse.facts.read(stored), log, product, staging_dir)
        rejects = stage(rejects, staging_dir, "rechazos_nuevos")  # read several times below
        months = count_by_month(facts)
        left = sum(months.values())
        run.parts = stored + warehouse.facts.retire(run.run_id, retired)
        facts = new_facts(warehouse.facts.read(stored, months), facts, run_ts, staging_dir, staged.fact)
    else:
        facts = facts.withColumn("fecha_carga", F.lit(run_ts).cast("timestamp"))
    added = warehouse.append_facts(run, facts)
    if left is None:  # all that were found were added
        found = left = added
    customer_history.keep_up(warehouse, run, retired)

    rejects, logged = replace_rejects_by_source(log, rejects, run_ts)
    warehouse.replace(run, "log_rechazos", rejects)
    return {"insertadas": added, "conocidas": left - added, "huerfanos": staged.counts["filas_validas"] - found,
            "reemplazadas": found - left, "rechazadas": logged}


# ---------------------------------------------------------- reference SQL
# Row counts of the warehouse after one load of the raw sources into an
# empty warehouse, in DuckDB SQL.

def _warehouse_sql(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


WAREHOUSE_DAILY_LOAD_SQL = _warehouse_sql("""
SELECT 'dim_producto' AS tabla, count(*) AS filas FROM product
UNION ALL SELECT 'dim_cliente', (SELECT count(*) FROM customer)
                 + CASE WHEN (SELECT count(*) FROM customer WHERE customer_id = 'UNKNOWN') = 0 THEN 1 ELSE 0 END
UNION ALL SELECT 'fact_transacciones', (SELECT count(*) FROM fact)
UNION ALL SELECT 'log_rechazos', (SELECT count(*) FROM rejected)
UNION ALL SELECT 'etl_auditoria', 1""")

RESTART_AFTER_FAILED_LOAD_SQL = WAREHOUSE_DAILY_LOAD_SQL.replace(
    "SELECT 'etl_auditoria', 1", "SELECT 'etl_auditoria', 2")

RUN_COUNTS_SQL = _warehouse_sql("""
SELECT (SELECT count(*) FROM conformed) AS filas_leidas,
       (SELECT count(*) FROM conformed) - (SELECT count(*) FROM classified) AS duplicados,
       (SELECT count(*) FROM valid) AS filas_validas, (SELECT count(*) FROM rejected) AS filas_rechazadas,
       CAST(0 AS BIGINT) AS huerfanos""")

STAGED_TRANSFORM_SQL = _warehouse_sql("""
SELECT (SELECT count(*) FROM conformed) AS filas_leidas,
       (SELECT count(*) FROM conformed) - (SELECT count(*) FROM classified) AS duplicados,
       (SELECT count(*) FROM valid) AS filas_validas, (SELECT count(*) FROM rejected) AS filas_rechazadas""")

WAREHOUSE_RERUN_SQL = _warehouse_sql("""
SELECT 1 AS corrida, (SELECT count(*) FROM conformed) AS filas_leidas, (SELECT count(*) FROM valid) AS filas_validas,
       (SELECT count(*) FROM valid) AS filas_insertadas, 0 AS filas_actualizadas,
       (SELECT count(*) FROM rejected) AS filas_rechazadas
UNION ALL
SELECT 2, (SELECT count(*) FROM conformed), (SELECT count(*) FROM valid), 0, (SELECT count(*) FROM valid),
       (SELECT count(*) FROM rejected)""")
