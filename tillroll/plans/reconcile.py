"""Comparison of the history and daily sources, invoice by invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.clean import DEDUP_KEY, with_clean
from tillroll.schemas import SOURCE_DAILY, SOURCE_HISTORY

AMOUNT = "decimal(38,4)"


def shared_days(prepared: DataFrame) -> DataFrame:
    """The lines whose day lies in the span of days of both sources."""
    day = lambda fuente: F.when(F.col("fuente") == fuente, F.col("fecha_dia"))
    span = prepared.agg(F.min(day(SOURCE_HISTORY)).alias("h0"), F.max(day(SOURCE_HISTORY)).alias("h1"),
                        F.min(day(SOURCE_DAILY)).alias("d0"), F.max(day(SOURCE_DAILY)).alias("d1")).first()
    if None in span:
        return prepared.limit(0)
    return prepared.where(F.col("fecha_dia").between(max(span.h0, span.d0), min(span.h1, span.d1)))


def reconcile_sources(prepared: DataFrame) -> DataFrame:
    """One row per invoice whose lines differ between the sources on days that both cover.

    A line that a source repeats counts once.  Lines meet by their key in one aggregate, so the sources
    aren't joined and an invoice of any size is combined before it is shuffled."""
    lines = shared_days(prepared).groupBy(*DEDUP_KEY).agg(
        F.max(F.col("fuente") == SOURCE_HISTORY).alias("h"), F.max(F.col("fuente") == SOURCE_DAILY).alias("d"))
    amount = F.col("quantity") * F.col("unit_price")
    total = lambda side: F.coalesce(F.sum(F.when(F.col(side), amount)), F.lit(0)).cast(AMOUNT)
    invoices = lines.groupBy("invoice_no").agg(
        F.count_if("h").alias("lineas_historico"), F.count_if("d").alias("lineas_diarias"),
        F.count_if(F.col("h") & F.col("d")).alias("lineas_comunes"),
        total("h").alias("importe_historico"), total("d").alias("importe_diarias"))
    same = (F.col("lineas_historico") == F.col("lineas_comunes")) & (F.col("lineas_diarias") == F.col("lineas_comunes"))
    return invoices.where(~same).withColumn(
        "estado", F.when(F.col("lineas_diarias") == 0, F.lit("SOLO_HISTORICO"))
        .when(F.col("lineas_historico") == 0, F.lit("SOLO_DIARIAS")).otherwise(F.lit("DIFERENTE")))


# ---------------------------------------------------------- reference SQL

RECONCILE_SOURCES_SQL = with_clean("""
, span AS (
  SELECT greatest(min(fecha_utc::DATE) FILTER (fuente = 'historico'), min(fecha_utc::DATE) FILTER (fuente <> 'historico')) AS a,
         least(max(fecha_utc::DATE) FILTER (fuente = 'historico'), max(fecha_utc::DATE) FILTER (fuente <> 'historico')) AS b
  FROM prepared),
h AS (SELECT DISTINCT invoice_no, stock_code, quantity, unit_price FROM prepared, span
      WHERE fuente = 'historico' AND fecha_utc::DATE BETWEEN a AND b),
d AS (SELECT DISTINCT invoice_no, stock_code, quantity, unit_price FROM prepared, span
      WHERE fuente <> 'historico' AND fecha_utc::DATE BETWEEN a AND b),
c AS (SELECT invoice_no, count(*) AS n FROM (SELECT * FROM h INTERSECT SELECT * FROM d) GROUP BY 1),
hs AS (SELECT invoice_no, count(*) AS n, coalesce(sum(quantity * unit_price), 0) AS v FROM h GROUP BY 1),
ds AS (SELECT invoice_no, count(*) AS n, coalesce(sum(quantity * unit_price), 0) AS v FROM d GROUP BY 1)
SELECT invoice_no, coalesce(hs.n, 0) AS lineas_historico, coalesce(ds.n, 0) AS lineas_diarias, coalesce(c.n, 0) AS lineas_comunes,
       coalesce(hs.v, 0) AS importe_historico, coalesce(ds.v, 0) AS importe_diarias,
       CASE WHEN ds.n IS NULL THEN 'SOLO_HISTORICO' WHEN hs.n IS NULL THEN 'SOLO_DIARIAS' ELSE 'DIFERENTE' END AS estado
FROM hs FULL JOIN ds USING (invoice_no) LEFT JOIN c USING (invoice_no)
WHERE coalesce(hs.n, 0) <> coalesce(c.n, 0) OR coalesce(ds.n, 0) <> coalesce(c.n, 0)
""")
