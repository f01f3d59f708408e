"""Optional stricter quarantine rules.

Rules are tried in order and the first match gives the line's rule number;
rule 5 alone is the default quarantine (a sale with a price that is not
positive), so enabling more rules only adds lines.  Quantity 0 is never
rejected here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import SALE

# (rule number, reason text, predicate over a classified line)
EXTENDED_RULES = (
    (1, "codigo_vacio", lambda: F.col("stock_code").isNull() | (F.col("stock_code") == "")),
    (2, "fecha_no_parseable", lambda: F.col("fecha_utc").isNull()),
    (3, "cantidad_nula", lambda: F.col("quantity").isNull()),
    (4, "precio_nulo", lambda: F.col("unit_price").isNull()),
    (5, "precio_unitario_no_positivo_en_venta",
     lambda: (F.col("tipo_linea") == SALE) & (F.col("unit_price") <= 0)),
)
DEFAULT_RULES = (5,)
ALL_RULES = tuple(n for n, _, _ in EXTENDED_RULES)


def rule_number(enabled=ALL_RULES) -> Column:
    """The first enabled rule a line breaks, or null."""
    expr = F.lit(None).cast("int")
    for number, _, pred in reversed(EXTENDED_RULES):
        if number in enabled:
            expr = F.when(F.coalesce(pred(), F.lit(False)), F.lit(number)).otherwise(expr)
    return expr


def rule_reason(enabled=ALL_RULES) -> Column:
    expr = F.lit(None).cast("string")
    for number, reason, pred in reversed(EXTENDED_RULES):
        if number in enabled:
            expr = F.when(F.coalesce(pred(), F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def extended_rejects(classified: DataFrame, enabled=ALL_RULES) -> DataFrame:
    """Rejected lines under the enabled rules: dedup key, fuente and rule."""
    return (classified.withColumn("regla", rule_number(enabled)).filter(F.col("regla").isNotNull())
            .select("invoice_no", "stock_code", "quantity", "unit_price", "fuente", "regla"))
