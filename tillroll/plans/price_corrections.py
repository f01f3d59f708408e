"""Sales and returns stored at a price that the daily file has corrected since.

History and daily lines that differ in price are different lines to a load, so both are stored.  Here the history
line is retired once the daily file has its invoice, product and quantity at other prices only.  What was retired is
remembered, so later loads of the same history leave it out.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import customer_history
from tillroll.plans.clean import classify, prepare_lines, reject_reason
from tillroll.plans.supersede import KEY, invoices_near
from tillroll.schemas import DAILY, PRECIOS_CORREGIDOS, SOURCE_HISTORY
from tillroll.sources import raw
from tillroll.sources.staging import stage

if TYPE_CHECKING:
    from tillroll.plans.warehouse import Run, Warehouse

TABLE = "precios_corregidos"
PROCESS_NAME = "correccion_precios"
LINE = list(KEY[:3])


def priced_lines(daily: DataFrame) -> DataFrame:
    """The different valid lines of a raw daily file that have a quantity and a price."""
    lines = prepare_lines(raw.conform(daily, DAILY)).where("quantity IS NOT NULL AND unit_price IS NOT NULL")
    return (lines.where(reject_reason(classify(F.col("quantity")), F.col("unit_price")).isNull())
            .select("invoice_no", "stock_code", F.col("quantity").alias("cantidad"), F.col("unit_price").alias("precio_unitario")).distinct())


def outdated_facts(fact: DataFrame, product: DataFrame, priced: DataFrame) -> DataFrame:
    """History facts whose line the priced lines have, but never at the fact's price; with the least of their prices."""
    stored = invoices_near(fact.where(F.col("fuente") == SOURCE_HISTORY), priced).join(product.select("producto_id", "stock_code"), "producto_id")
    lowest = priced.groupBy(*LINE).agg(F.min("precio_unitario").alias("precio_corregido"))
    return (stored.where("precio_unitario IS NOT NULL").join(lowest, LINE).join(priced, list(KEY), "left_anti")
            .select("transaccion_id", "cliente_id", "fecha_dia", *LINE, F.col("precio_unitario").alias("precio_anterior"), "precio_corregido",
                    F.col("revenue_neto").alias("revenue_retirado")))


def apply_price_corrections(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Retire the facts whose price a raw daily file corrects; returns them with both prices.

    Like a load, the run is published by its audit row, with all its changes or none."""
    with warehouse.audited_run(PROCESS_NAME) as run:
        priced = stage(priced_lines(daily), warehouse.staging_dir(run.run_id), "precios_diarios")
        found = outdated_facts(warehouse.table("fact_transacciones", run.base), warehouse.table("dim_producto", run.base), priced)
        found = stage(found, warehouse.staging_dir(run.run_id), TABLE)
        run.parts = run.parts + warehouse.facts.retire(run.run_id, found)
        known = warehouse.table(TABLE, run.base).unionByName(found.select(*PRECIOS_CORREGIDOS.fieldNames()))
        warehouse.replace(run, TABLE, known)
        customer_history.keep_up(warehouse, run, found)
        run.counts.update(filas_leidas=priced.count(), filas_actualizadas=found.count())
    return found.drop("transaccion_id", "cliente_id", "fecha_dia")


def without_outdated(warehouse: Warehouse, run: Run, facts: DataFrame) -> DataFrame:
    """A load's facts without history lines at prices that were corrected before."""
    if not any(p.table == TABLE for p in run.parts):
        return facts
    outdated = (warehouse.table(TABLE, run.base).withColumnRenamed("precio_anterior", "precio_unitario")
                .select(*KEY, F.lit(SOURCE_HISTORY).alias("fuente")))
    return facts.join(outdated, [*KEY, "fuente"], "left_anti").select(*facts.columns)


# ---------------------------------------------------------- reference SQL

def _with_clean(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


PRICE_CORRECTIONS_SQL = _with_clean("""
, priced AS (SELECT invoice_no, stock_code, quantity, unit_price FROM prepared
             WHERE fuente = 'transacciones_diarias' AND quantity IS NOT NULL AND (unit_price > 0 OR quantity <= 0 AND unit_price IS NOT NULL))
SELECT f.invoice_no, f.stock_code, f.cantidad, f.precio_unitario AS precio_anterior, min(p.unit_price) AS precio_corregido,
       any_value(f.revenue_neto) AS revenue_retirado
FROM fact f JOIN priced p ON p.invoice_no = f.invoice_no AND p.stock_code = f.stock_code AND p.quantity = f.cantidad
WHERE f.fuente = 'historico' AND f.precio_unitario IS NOT NULL
GROUP BY ALL HAVING NOT bool_or(p.unit_price = f.precio_unitario)""")
