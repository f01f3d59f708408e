"""Keywords with signs inside or at their ends are found as whole words."""

from __future__ import annotations

from tillroll.plans.categories import categorize


def test_keywords_with_inner_punctuation(spark):
    names = [("1", "BLUE T-SHIRT LARGE"), ("2", "CD/DVD RACK"), ("3", "T-SHIRTS")]
    products = spark.createDataFrame([(c, n, None) for c, n in names], "stock_code string, nombre string, categoria string")
    known = spark.createDataFrame([], "stock_code string, categoria string")
    keywords = spark.createDataFrame([("T-SHIRT", "Ropa", 1), ("CD/DVD", "Electronica", 2)], "keyword string, categoria string, prioridad int")
    got = {r.stock_code: r.categoria for r in categorize(products, known, keywords).collect()}
    assert got == {"1": "Ropa", "2": "Electronica", "3": "SIN_CATEGORIA"}


def test_keywords_with_signs_at_their_ends(spark):
    names = {"1": "RIBBON 50% OFF", "2": "50%OFF RIBBON", "3": "150% COTTON", "4": "SHIRT (L)", "5": "SHIRT(L)", "6": "(L) SHIRT", "7": "50%", "8": "MUG (L)ARGE"}
    products = spark.createDataFrame([(c, n, None) for c, n in names.items()], "stock_code string, nombre string, categoria string")
    known = spark.createDataFrame([], "stock_code string, categoria string")
    keywords = spark.createDataFrame([("50%", "Papeleria", 1), ("(l)", "Ropa", 2)], "keyword string, categoria string, prioridad int")
    got = {r.stock_code: r.categoria for r in categorize(products, known, keywords).collect()}
    assert {c for c, k in got.items() if k == "Papeleria"} == {"1", "7"}
    assert {c for c, k in got.items() if k == "Ropa"} == {"4", "6"}
