"""Dated versions of customers: in which country each one bought, and from when to when.

The customer dimension keeps the latest country only.  Here a customer's facts, in order of time, name countries;
each longest run of one country is a version.  A version begins with its first fact, the first one with the
customer's earliest fact, and ends where the next begins.  Facts without a country belong to the version they fall in.

Once a warehouse tracks its customers, every load keeps the table up to date.  Facts later than all that is known of
a customer continue the stored versions.  Only customers with late or retired facts are worked out from all their facts.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import GUEST_CUSTOMER, HIST_CLIENTE, MONEY_SUM

if TYPE_CHECKING:
    from tillroll.plans.warehouse import Run, Warehouse

TABLE = "hist_cliente"


def sightings(facts: DataFrame, customer: DataFrame) -> DataFrame:
    """When each customer was seen, and in which country; of several at one time the least counts.  Guests have no history."""
    seen = facts.where(F.col("fecha_utc").isNotNull()).groupBy("cliente_id", "fecha_utc").agg(F.min("pais").alias("pais"))
    return seen.join(customer.where(F.col("customer_id") == GUEST_CUSTOMER).select("cliente_id"), "cliente_id", "left_anti")


def versions(seen: DataFrame) -> DataFrame:
    """The versions that sightings (cliente_id, fecha_utc, pais) make."""
    before = Window.partitionBy("cliente_id").orderBy("fecha_utc").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("cliente_id").orderBy("fecha_utc")
    span = seen.groupBy("cliente_id").agg(F.min("fecha_utc").alias("primero"), F.max("fecha_utc").alias("ultimo"))
    starts = (seen.where(F.col("pais").isNotNull())
              .withColumn("antes", F.last("pais").over(before)).where("antes IS NULL OR antes != pais")
              .withColumn("version", F.row_number().over(in_order)).withColumn("hasta", F.lead("fecha_utc").over(in_order)))
    return span.join(starts, "cliente_id", "left").select(
        "cliente_id", F.coalesce("version", F.lit(1)).alias("version"), "pais",
        F.when(F.col("version") > 1, F.col("fecha_utc")).otherwise(F.col("primero")).alias("desde"), "hasta", "ultimo")


def continued(known: DataFrame, new: DataFrame, retired: DataFrame, all_facts: DataFrame, customer: DataFrame) -> DataFrame:
    """The stored versions after a load.

    new, retired: the facts that the load added and retired; all_facts: those visible after it."""
    new = sightings(new, customer)
    latest = known.groupBy("cliente_id").agg(F.max("ultimo").alias("ultimo"))
    late = (new.join(latest, "cliente_id").where("fecha_utc <= ultimo").select("cliente_id")
            .union(retired.select("cliente_id")).distinct())
    touched = new.select("cliente_id").union(late).distinct()
    # a version's start stands for all its facts
    started = known.join(new.select("cliente_id").distinct(), "cliente_id", "left_semi").select("cliente_id", F.col("desde").alias("fecha_utc"), "pais")
    on_time = started.union(new).join(late, "cliente_id", "left_anti")
    again = sightings(all_facts.join(late, "cliente_id", "left_semi"), customer)
    return known.join(touched, "cliente_id", "left_anti").unionByName(versions(on_time.unionByName(again)))


def track_customers(warehouse: Warehouse) -> None:
    """Work out the versions of all customers, and keep them from now on."""
    with warehouse.audited_run("historia_clientes") as run:
        seen = sightings(warehouse.table("fact_transacciones", run.base), warehouse.table("dim_cliente", run.base))
        warehouse.replace(run, TABLE, versions(seen).select(*HIST_CLIENTE.fieldNames()))


def keep_up(warehouse: Warehouse, run: Run, retired: DataFrame | None) -> None:
    """Bring the versions up to date with the facts that a run added and retired, if the warehouse tracks its customers."""
    if not any(p.table == TABLE for p in run.parts):
        return
    new = warehouse.facts.read([p for p in run.parts if p.run == run.run_id and p.table == "facts"])
    after = continued(warehouse.table(TABLE, run.base), new, new.limit(0) if retired is None else retired,
                      warehouse.facts.read(run.parts), warehouse.open(run.parts, "dim_cliente"))
    warehouse.replace(run, TABLE, after.select(*HIST_CLIENTE.fieldNames()))


def sales_by_version(known: DataFrame, facts: DataFrame, customer: DataFrame) -> DataFrame:
    """Each version with the number and net revenue of the facts that fall in it."""
    # one row per customer and time before they meet
    sold = (facts.where(F.col("fecha_utc").isNotNull()).groupBy("cliente_id", "fecha_utc")
            .agg(F.count("*").alias("n"), F.sum(F.coalesce("revenue_neto", F.lit(0))).alias("neto")))
    inside = (F.col("fecha_utc") >= F.col("desde")) & (F.col("hasta").isNull() | (F.col("fecha_utc") < F.col("hasta")))
    return (known.join(sold, "cliente_id").where(inside).groupBy("cliente_id", "version", "pais", "desde", "hasta")
            .agg(F.sum("n").alias("lineas"), F.sum("neto").cast(MONEY_SUM).alias("revenue_neto"))
            .join(customer.select("cliente_id", "customer_id"), "cliente_id")
            .select("customer_id", "version", "pais", "desde", "hasta", "lineas", "revenue_neto"))


# ---------------------------------------------------------- reference SQL

def _with_clean(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


CUSTOMER_HISTORY_SQL = _with_clean("""
, mine AS (SELECT customer_id, fecha_utc, pais, revenue_neto FROM fact WHERE fecha_utc IS NOT NULL AND customer_id <> 'UNKNOWN'),
seen AS (SELECT customer_id, fecha_utc, min(pais) AS pais FROM mine WHERE pais IS NOT NULL GROUP BY ALL),
starts AS (SELECT * FROM (SELECT *, lag(pais) OVER (PARTITION BY customer_id ORDER BY fecha_utc) AS antes FROM seen)
           WHERE antes IS NULL OR antes <> pais),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY fecha_utc) AS version,
             lead(fecha_utc) OVER (PARTITION BY customer_id ORDER BY fecha_utc) AS hasta FROM starts),
versions AS (SELECT customer_id, coalesce(version, 1) AS version, pais, CASE WHEN version > 1 THEN fecha_utc ELSE primero END AS desde, hasta
             FROM (SELECT customer_id, min(fecha_utc) AS primero FROM mine GROUP BY 1) LEFT JOIN numbered USING (customer_id))
SELECT v.customer_id, v.version, v.pais, v.desde, v.hasta, count(*) AS lineas, sum(coalesce(m.revenue_neto, 0)) AS revenue_neto
FROM versions v JOIN mine m ON m.customer_id = v.customer_id AND m.fecha_utc >= v.desde AND (v.hasta IS NULL OR m.fecha_utc < v.hasta)
GROUP BY ALL""")
