"""A gate against deliveries whose prices are unlike everything loaded before, such as prices in pence.

A delivery that passes is added to a quantile sketch of all prices so far, a few kilobytes however many lines there
were.  The next one is compared with that sketch, so no stored line is read again.  A delivery is refused if its
median price is more than three times, or less than a third of, the median before it.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the sketches; ranks are then off by about 0.3%.
SKETCH_SIZE = 1_000
MOST = 3
TABLE = "boceto_precios"


class PriceDrift(RuntimeError):
    """A delivery's prices are unlike those before it; nothing of it may be written."""


class Verdict(NamedTuple):
    """A delivery's median price, the median of all before it, and the sketch of both together."""

    price: Decimal | None
    before: Decimal | None
    together: bytes | None

    @property
    def refused(self) -> bool:
        return None not in (self.price, self.before) and (self.price > MOST * self.before or self.price * MOST < self.before)

    def enforce(self) -> None:
        if self.refused:
            raise PriceDrift(f"the median price {self.price} is far from {self.before}, that of earlier deliveries")


def price_sketch(lines: DataFrame, *by: str) -> DataFrame:
    """Lines (lineas) and the sketch of their prices (null if they have none), per group or in all."""
    whole = (F.col("unit_price") * 10_000).cast("long")  # prices have four places
    sketch = F.kll_sketch_agg_bigint(whole, F.lit(SKETCH_SIZE))
    return lines.groupBy(*by).agg(F.count("*").alias("lineas"), F.when(F.count("unit_price") > 0, sketch).alias("sketch"))


def judge(spark: SparkSession, new: bytes | None, before: bytes | None) -> Verdict:
    """Compare the sketch of a delivery with that of all before it."""
    if new is None:
        return Verdict(None, _median(spark, before), before)
    if before is None:
        return Verdict(_median(spark, new), None, new)
    both = F.kll_sketch_merge_bigint(F.lit(bytearray(before)), F.lit(bytearray(new)))
    return Verdict(_median(spark, new), _median(spark, before), bytes(spark.range(1).select(both).first()[0]))


def _median(spark: SparkSession, sketch: bytes | None) -> Decimal | None:
    if sketch is None:
        return None
    return Decimal(spark.range(1).select(F.kll_sketch_get_quantile_bigint(F.lit(bytearray(sketch)), F.lit(0.5))).first()[0]) / 10_000


def judge_deliveries(known: DataFrame, deliveries: DataFrame, by: str) -> list[tuple]:
    """Each delivery in order: its value of ``by``, lines, median price, the median before it, and whether it is refused.

    known: lines loaded earlier.  All sketches are made in one pass; only they are compared one after the other."""
    spark = known.sparkSession
    first = price_sketch(known).first().sketch
    before, found = bytes(first) if first else None, []
    for row in price_sketch(deliveries, by).orderBy(by).collect():  # a row per delivery
        verdict = judge(spark, bytes(row.sketch) if row.sketch else None, before)
        found.append((row[by], row.lineas, verdict.price, verdict.before, verdict.refused))
        before = before if verdict.refused else verdict.together
    return found
