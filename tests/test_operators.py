"""Generic operators and column rules on small frames built here, with odd
rows (nulls, repeats, edge white space)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.keys import natural_key, shortest_decimal_text
from tillroll.functions.money import line_revenue, rounded_ratio
from tillroll.functions.parsing import normalize_code, parse_int, parse_price, parse_timestamp, resolve_customer
from tillroll.operators.dedup import keep_first_per_key, keep_first_per_key_together
from tillroll.operators.merge import DuplicateBatchKey, merge
from tillroll.operators.surrogate import assign_ids


def test_parsing_rules(spark):
    rows = [("7", "2.50", "12/1/2010 8:26", "17850.0", " a 1\t "),
            (" -3 ", "0.14567", "2010-12-01 08:26:00", "17850", None),
            ("1.5", "-401.64", "2/30/2010 8:26", None, "   "),
            (None, None, "junk", "-0.5", "007")]
    df = spark.createDataFrame(rows, "q string, p string, d string, c string, s string")
    out = df.select(parse_int(F.col("q")).alias("q"), parse_price(F.col("p")).alias("p"),
                    parse_timestamp(F.col("d")).alias("d"), resolve_customer(F.col("c")).alias("c"),
                    normalize_code(F.col("s")).alias("s")).collect()
    assert [r.q for r in out] == [7, -3, None, None]
    assert [r.p for r in out] == [Decimal("2.5000"), None, Decimal("-401.6400"), None]
    assert out[0].d == dt.datetime(2010, 12, 1, 8, 26) == out[1].d
    assert out[2].d is None and out[3].d is None
    assert [r.c for r in out] == ["17850", "17850", "UNKNOWN", "0"]
    assert [r.s for r in out] == ["A 1", None, "", "007"]


def test_non_numeric_customer_fails(spark):
    df = spark.createDataFrame([("abc",)], "c string")
    with pytest.raises(Exception, match="not a number"):
        df.select(resolve_customer(F.col("c"))).collect()


def test_money_and_keys(spark):
    df = spark.createDataFrame(
        [(3, Decimal("0.145"), "VENTA"), (-2, Decimal("2.5"), "DEVOLUCION"), (0, Decimal("1"), "AJUSTE"),
         (4, None, "VENTA")], "q int, p decimal(18,4), t string")
    g, r, n = line_revenue(F.col("q"), F.col("p"), F.col("t"))
    out = df.select(g.alias("g"), r.alias("r"), n.alias("n"), shortest_decimal_text(F.col("p")).alias("txt")).collect()
    assert [(x.g, x.r, x.n) for x in out[:3]] == [
        (Decimal("0.44"), Decimal("0.00"), Decimal("0.44")),
        (Decimal("0.00"), Decimal("5.00"), Decimal("-5.00")),
        (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))]
    assert out[3].g is None
    assert [x.txt for x in out] == ["0.145", "2.5", "1.0", None]
    key = spark.createDataFrame([(None,)], "x string").select(natural_key(
        F.lit("historico"), F.col("x"), F.lit("A100"), F.lit("501"),
        F.lit(dt.datetime(2009, 12, 1, 7, 45)).cast("timestamp"), F.lit(10), F.lit(Decimal("2.5")).cast("decimal(18,4)")
    ).alias("k")).first().k
    assert key == "historico|NULL|A100|501|2009-12-01 07:45:00+00:00|10|2.5"


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1"), Decimal("7")), (Decimal("1"), Decimal("8")),
                                (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("0"))],
                               "a decimal(28,2), b decimal(28,2)")
    out = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), factor=100)).collect()]
    assert out == [Decimal("14.29"), Decimal("12.50"), Decimal("-12.50"), None]


def test_keep_first_per_key_prefers_order_and_keeps_null_keys(spark):
    rows = [("1", None, "b", 1), ("1", None, "a", 0), ("1", None, "a", 0), (None, "x", "z", 5), (None, "x", "y", 6)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, v string, o int")
    out = sorted(keep_first_per_key(df, ["k1", "k2"], [F.col("o")]).collect(), key=repr)
    assert [(r.k1, r.k2, r.v) for r in out] == sorted([("1", None, "a"), (None, "x", "z")], key=repr)


def test_kept_rows_of_a_value_lie_together(spark):
    rows = [(None if i % 7 == 0 else i % 7, j % 40, j) for i in range(14) for j in range(80)] + [(9, 1, j) for j in range(500)]
    df = spark.createDataFrame(rows, "k1 int, k2 int, o int")
    plain = sorted(map(str, keep_first_per_key(df, ["k1", "k2"], [F.col("o")]).collect()))
    for most in (100, 300, 1000):  # all values, one of them or none are frequent
        assert sorted(map(str, keep_first_per_key_together(df, ["k1", "k2"], [F.col("o")], most).collect())) == plain
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = keep_first_per_key_together(df, ["k1", "k2"], [F.col("o")]).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({(r.k1, r.part) for r in kept}) == len({r.k1 for r in kept}) == 8


def test_assign_ids_dense_in_key_order(spark):
    df = spark.createDataFrame([(k,) for k in ["d", "a", "c", "b", "e"]], "k string")
    out = sorted((r.k, r.id) for r in assign_ids(df, "k", "id", 10, partitions=3).collect())
    assert out == [("a", 11), ("b", 12), ("c", 13), ("d", 14), ("e", 15)]


def test_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", "old", "x"), (2, "b", "keep", "y")], "id long, k string, v string, w string")
    batch = spark.createDataFrame([("a", None, "x2"), ("c", "new", "z")], "k string, v string, w string")
    res = merge(target, batch, "k", "id", update_cols=("v",))
    rows = {r.k: r for r in res.table.collect()}
    assert rows["a"].id == 1 and rows["a"].v is None and rows["a"].w == "x"  # a null overwrites; w is kept
    assert rows["b"].v == "keep"
    assert rows["c"].id == 3 and rows["c"].v == "new"
    assert res.counts() == {"insertadas": 1, "actualizadas": 1}
    res.release()
    insert_only = merge(target, batch, "k", "id", update_cols=())
    assert {r.k: r.v for r in insert_only.table.collect()}["a"] == "old"


def test_merge_of_small_tables_has_few_partitions(spark):
    target = spark.createDataFrame([(i, f"k{i}", "old") for i in range(1, 40)], "id long, k string, v string")
    batch = spark.createDataFrame([(f"k{i}", "new") for i in range(20, 60)], "k string, v string")
    res = merge(target, batch, "k", "id", update_cols=("v",))
    assert res.table.rdd.getNumPartitions() <= 3  # each is a file once the table is written
    assert sorted(r.id for r in res.table.collect()) == list(range(1, 60))
    res.release()


def test_merge_refuses_repeated_batch_keys(spark):
    target = spark.createDataFrame([], "id long, k string, v string")
    batch = spark.createDataFrame([("a", "1"), ("a", "2")], "k string, v string")
    with pytest.raises(DuplicateBatchKey):
        merge(target, batch, "k", "id", update_cols=("v",))


def test_extended_rules_only_add_rejects(spark):
    from tillroll.plans.clean import classified_lines
    rows = [("1", "", 5, Decimal("1.0"), "2010-12-01 08:00:00", "1", "historico"),
            ("2", "A", None, Decimal("1.0"), "2010-12-01 08:00:00", "1", "historico"),
            ("3", "A", 2, None, "2010-12-01 08:00:00", "1", "historico"),
            ("4", "A", 2, Decimal("0"), "2010-12-01 08:00:00", "1", "historico"),
            ("5", "A", 0, Decimal("1"), "2010-12-01 08:00:00", "1", "historico")]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string, quantity int, unit_price decimal(18,4), "
                                     "invoice_date string, customer_id string, fuente string")
    df = df.withColumn("fecha_utc", F.to_timestamp("invoice_date")).withColumn("country", F.lit("X"))
    default = {r.invoice_no: r.motivo for r in classified_lines(df).collect()}
    strict = {r.invoice_no: r.motivo for r in classified_lines(df, rules=(1, 2, 3, 4, 5)).collect()}
    from tillroll.plans.rules import extended_rejects
    undated = df.where("invoice_no = '5'").withColumn("fecha_utc", F.lit(None).cast("timestamp")).withColumn("invoice_no", F.lit("6"))
    numbered = extended_rejects(classified_lines(df.unionByName(undated))).collect()
    assert {r.invoice_no: r.regla for r in numbered} == {"1": 1, "6": 2, "2": 3, "3": 4, "4": 5}
    assert [k for k, v in default.items() if v] == ["4"]
    assert sorted(k for k, v in strict.items() if v) == ["1", "2", "3", "4"]  # quantity 0 is never rejected
