"""Text forms used in keys and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
KEY_NULL = "NULL"
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss'+00:00'"


def shortest_decimal_text(c: Column) -> Column:
    """Shortest decimal text with at least one decimal place:
    2.5000 -> '2.5', 10.0000 -> '10.0', 0.1450 -> '0.145'."""
    trimmed = F.rtrim(c.cast("string"), F.lit("0"))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def key_part(c: Column) -> Column:
    """A key part as text, with 'NULL' for a missing value so that the key
    always keeps all of its parts."""
    return F.coalesce(c.cast("string"), F.lit(KEY_NULL))


def natural_key(fuente: Column, invoice_no: Column, stock_code: Column, customer_id: Column,
                fecha_utc: Column, quantity: Column, unit_price: Column) -> Column:
    """Idempotence key of a line: seven parts joined by vertical bars."""
    return F.concat_ws(
        KEY_SEPARATOR,
        key_part(fuente), key_part(invoice_no), key_part(stock_code), key_part(customer_id),
        key_part(F.date_format(fecha_utc, KEY_TIMESTAMP_FORMAT)),
        key_part(quantity), key_part(shortest_decimal_text(unit_price)),
    )
