"""Erasure of customers who have stopped trading, from every stored table.

Their facts pass to the guest, so revenue and line counts stay.  Facts, keys, quarantined lines and dimension rows that
name them are written anew, and the files that held them are deleted.  Later loads meet the same customers again in the
sources; they are known by a salted hash only and become guests before anything is stored.
"""

from __future__ import annotations

import uuid
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans import customer_history
from tillroll.plans.fact_store import FACTS, month_of
from tillroll.schemas import CLIENTES_OLVIDADOS, GUEST_CUSTOMER
from tillroll.sources.staging import stage

if TYPE_CHECKING:
    from tillroll.plans.warehouse import Warehouse

TABLE = "clientes_olvidados"
PROCESS_NAME = "olvido_clientes"
GUEST_SPREAD = 4096
#: The customer in a natural key stands before its last three parts, none of which holds a bar.
CUSTOMER_IN_KEY = r"\|[^|]*((\|[^|]*){3})$"


def inactive_customers(fact: DataFrame, customer: DataFrame, days: int) -> DataFrame:
    """Identified customers whose latest dated fact lies more than some days before the latest of all."""
    latest = fact.agg(F.max("fecha_dia")).first()[0]
    last = fact.groupBy("cliente_id").agg(F.max("fecha_dia").alias("ultimo")).where(F.datediff(F.lit(latest), F.col("ultimo")) > days)
    return customer.where(F.col("customer_id") != GUEST_CUSTOMER).join(last, "cliente_id").select("cliente_id", "customer_id")


def marked(rows: DataFrame, who: Column, guest, gone: DataFrame, spread_by: str) -> DataFrame:
    """Rows with ``_gone``, true if ``who`` is in the only column of ``gone``.

    Guests may be a large part of all rows.  They get one of many keys that match nothing, to spread over all tasks."""
    spread = F.concat(F.lit("guest/"), F.pmod(F.xxhash64(spread_by), F.lit(GUEST_SPREAD)))
    key = F.when(who.isNull() | (who == guest), spread).otherwise(who.cast("string"))
    found = gone.select(F.col(gone.columns[0]).cast("string").alias("_who"), F.lit(True).alias("_gone"))
    return rows.withColumn("_who", key).join(found, "_who", "left").drop("_who").withColumn("_gone", F.coalesce("_gone", F.lit(False)))


def forget_inactive_customers(warehouse: Warehouse, days: int = 365) -> None:
    """Erase customers without a fact in the last ``days`` days before the latest fact.

    The change is published by its audit row, whole or not at all; then the old files are deleted.  Only files that this
    warehouse object made can be deleted: run this from the process that loads, or delete older folders by hand."""
    with warehouse.audited_run(PROCESS_NAME) as run:
        customer, log = warehouse.table("dim_cliente", run.base), warehouse.table("log_rechazos", run.base)
        gone = stage(inactive_customers(warehouse.table("fact_transacciones", run.base), customer, days),
                     warehouse.staging_dir(run.run_id), "clientes_inactivos")
        guest = customer.where(F.col("customer_id") == GUEST_CUSTOMER).first().cliente_id

        # retired facts name customers too, so their months are written anew as well
        all_facts = warehouse.facts.read([p for p in run.parts if p.table == FACTS])
        months = {r[0] for r in all_facts.join(gone, "cliente_id", "left_semi").select(month_of("fecha_dia")).distinct().collect()}
        facts = marked(warehouse.facts.read(run.parts, months), F.col("cliente_id"), guest, gone.select("cliente_id"), "natural_key")
        unnamed = F.regexp_replace("natural_key", CUSTOMER_IN_KEY, f"|{GUEST_CUSTOMER}$1")
        run.parts = warehouse.facts.rewrite(run.run_id, run.parts, months, facts.withColumns({
            "natural_key": F.when(F.col("_gone"), unnamed).otherwise(F.col("natural_key")),
            "cliente_id": F.when(F.col("_gone"), F.lit(guest)).otherwise(F.col("cliente_id"))}).drop("_gone"))

        named = marked(log, F.get_json_object("payload_original", "$.customer_id"), GUEST_CUSTOMER, gone.select("customer_id"), "payload_original")
        # quotes inside values are escaped, so this finds the field alone
        payload = F.regexp_replace("payload_original", '"customer_id":"[^"]*"', f'"customer_id":"{GUEST_CUSTOMER}"')
        warehouse.replace(run, "log_rechazos", named.withColumn(
            "payload_original", F.when(F.col("_gone"), payload).otherwise(F.col("payload_original"))).select(*log.columns))
        for name in ("dim_cliente", customer_history.TABLE):
            if any(p.table == name for p in run.parts):
                rows = warehouse.table(name, run.base)
                warehouse.replace(run, name, rows.join(gone, "cliente_id", "left_anti").select(*rows.columns))

        known = warehouse.table(TABLE, run.base)
        first = known.first()
        salt = first.sal if first else uuid.uuid4().hex
        hashes = gone.select(F.lit(salt).alias("sal"), fingerprint(salt).alias("huella"))
        warehouse.replace(run, TABLE, known.unionByName(hashes).select(*CLIENTES_OLVIDADOS.fieldNames()))
        run.counts.update(filas_leidas=customer.count(), filas_actualizadas=gone.count())
    warehouse.clean_up()


def fingerprint(salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), F.col("customer_id")), 256)


def keep_forgotten(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Cleaned lines in which erased customers are guests."""
    known = warehouse.table(TABLE)
    first = known.first()
    if first is None:
        return lines
    who = F.when(F.col("customer_id") != GUEST_CUSTOMER, fingerprint(first.sal))
    again = marked(lines, who, GUEST_CUSTOMER, known.select("huella"), "invoice_no")
    return again.withColumn("customer_id", F.when(F.col("_gone"), F.lit(GUEST_CUSTOMER)).otherwise(F.col("customer_id"))).drop("_gone")


def sales_by_customer(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Every stored customer with the number and net revenue of their facts."""
    sums = fact.groupBy("cliente_id").agg(F.count("*").alias("lineas"), F.sum("revenue_neto").alias("revenue_neto"))
    return customer.join(sums, "cliente_id", "left").select(
        "customer_id", "es_invitado", F.coalesce("lineas", F.lit(0)).alias("lineas"),
        F.coalesce("revenue_neto", F.lit(0)).cast("decimal(38,2)").alias("revenue_neto"))


# ---------------------------------------------------------- reference SQL

def _with_clean(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


FORGET_INACTIVE_SQL = _with_clean("""
, latest AS (SELECT customer_id, max(fecha_dia) AS ultimo FROM fact GROUP BY 1),
left_over AS (SELECT revenue_neto, CASE WHEN date_diff('day', ultimo, (SELECT max(fecha_dia) FROM fact)) > 365 THEN 'UNKNOWN' ELSE customer_id END AS who
              FROM fact JOIN latest USING (customer_id))
SELECT who AS customer_id, who = 'UNKNOWN' AS es_invitado, count(*) AS lineas, sum(coalesce(revenue_neto, 0)) AS revenue_neto
FROM left_over GROUP BY who""")
