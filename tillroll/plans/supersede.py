"""History takes priority over the daily file across runs, as it does within one.

A sale may arrive twice: in a daily file, and later or earlier in a history file.  The two lines agree in invoice,
product code, quantity and price, though their natural keys differ.  Whichever comes first, only the history line
stays: later daily lines are left out, and stored daily facts and rejects that history now carries are retired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import SOURCE_DAILY, SOURCE_HISTORY
from tillroll.sources.staging import stage

KEY = ("invoice_no", "stock_code", "cantidad", "precio_unitario")


def with_key(rejects: DataFrame) -> DataFrame:
    """Rejects with the quantity and price of their stored payload."""
    value = lambda name, kind: F.get_json_object("payload_original", f"$.{name}").cast(kind)
    return rejects.withColumns({"cantidad": value("quantity", "int"), "precio_unitario": value("unit_price", "decimal(18,4)")})


def same_key(a: DataFrame, b: DataFrame) -> Column:
    """Whether two lines are the same sale; null equals null."""
    cond = F.lit(True)
    for c in KEY:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def invoices_near(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """The facts whose invoice numbers lie in the range of the lines', for each first letter.

    Stored files are ordered by invoice number, so others are skipped by their statistics."""
    ranges = (lines.where("invoice_no IS NOT NULL").groupBy(F.left("invoice_no", F.lit(1)))
              .agg(F.min("invoice_no").alias("low"), F.max("invoice_no").alias("high")).collect())  # a row per first letter
    near = F.lit(False)
    for r in ranges:
        near = near | F.col("invoice_no").between(r.low, r.high)
    return facts.where(near)


def apply_priority(facts: DataFrame, rejects: DataFrame, stored: DataFrame, log: DataFrame,
                   product: DataFrame, staging_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The batch's facts and rejects without daily lines that stored history carries, the stored log without daily
    rejects that the batch's history carries, and the stored daily facts that it carries, to be retired.

    facts: with ids of products; stored: all visible facts.  The keys of the daily lines to leave out, in the batch and
    in the log, are staged once, as both are read several times later; mostly they are few."""
    codes = product.select("producto_id", "stock_code")

    def keys(facts: DataFrame, rejects: DataFrame) -> DataFrame:
        return facts.select(*KEY).union(with_key(rejects).select(*KEY))

    def of(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("fuente") == source)

    daily = keys(of(facts, SOURCE_DAILY), of(rejects, SOURCE_DAILY))
    history = keys(of(facts, SOURCE_HISTORY), of(rejects, SOURCE_HISTORY))
    with_codes = lambda df: df.join(codes, "producto_id")
    stored_history = keys(with_codes(invoices_near(of(stored, SOURCE_HISTORY), daily)), of(log, SOURCE_HISTORY))

    def without(lines: DataFrame, others: DataFrame) -> DataFrame:
        mine, others = of(lines, SOURCE_DAILY), others.toDF(*KEY)
        return of(lines, SOURCE_HISTORY).union(mine.join(others, same_key(mine, others), "left_anti"))

    stored_history = stored_history.toDF(*KEY)
    replaced = stage(daily.join(stored_history, same_key(daily, stored_history), "left_semi"), staging_dir, "claves_reemplazadas")
    left_rejects = without(with_key(rejects), replaced).select(*rejects.columns)
    # the log is read several times later too, and mostly has few daily lines beside the batch's history
    logged = with_key(of(log, SOURCE_DAILY)).select(*KEY)
    settled = stage(history.join(logged, same_key(history, logged), "left_semi"), staging_dir, "rechazos_reemplazados")
    left_log = without(with_key(log), settled).select(*log.columns)
    stored_daily = with_codes(invoices_near(of(stored, SOURCE_DAILY), history))
    retired = stored_daily.join(history, same_key(stored_daily, history), "left_semi")
    return without(facts, replaced), left_rejects, left_log, retired


# ---------------------------------------------------------- reference SQL
# What is left once history has replaced daily lines: the facts of one load of everything.

def _with_clean(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


SUPERSEDE_BY_SOURCE_SQL = _with_clean("SELECT invoice_no, stock_code, cantidad, precio_unitario, fuente, revenue_neto FROM fact")
