"""Exact money arithmetic.

Money is decimal throughout.  Per-line revenue is rounded once to cents;
report ratios are rounded half away from zero from the exact quotient using
integer arithmetic, so no intermediate rounding can shift the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY, RETURN, SALE


def line_revenue(quantity: Column, unit_price: Column, line_type: Column):
    """(gross, returned, net) revenue of one line, each rounded to cents.

    Gross is quantity x price on sales, returned is |quantity| x price on
    returns; both are 0 on other lines.  A missing factor gives null."""
    gross = F.when(line_type == SALE, F.round(quantity.cast("decimal(10,0)") * unit_price, 2)) \
        .otherwise(F.lit(0)).cast(MONEY)
    returned = F.when(line_type == RETURN, F.round(F.abs(quantity).cast("decimal(10,0)") * unit_price, 2)) \
        .otherwise(F.lit(0)).cast(MONEY)
    return gross, returned, (gross - returned).cast(MONEY)


def _half_away_quotient(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for integral decimals, using
    integral division so that no digit is rounded along the way."""
    q = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return q * sign


def rounded_ratio(num: Column, den: Column, places: int = 2, factor: int = 1,
                  out_type: str = "decimal(20,2)") -> Column:
    """num / den x factor, rounded half away from zero to ``places``.

    Exact for decimal inputs: both sides are scaled to integers, and a zero
    or missing denominator gives null."""
    scale = 10 ** 4  # input scale: prices carry at most 4 places, money 2
    n = (num * F.lit(scale)).cast("decimal(38,0)")
    d = (den * F.lit(scale)).cast("decimal(38,0)")
    n = n * F.lit(factor * 10 ** places)
    q = _half_away_quotient(n, d)
    return F.when(d != 0, (q.cast("decimal(28,0)") / F.lit(10 ** places)).cast(out_type))
