"""The gate and the constraints find planted violations.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import quality
from tillroll.plans.warehouse import lookup_surrogate_keys, split_orphans

FACT = ("natural_key string, invoice_no string, stock_code string, customer_id string, fecha_utc timestamp, fecha_dia date, "
        "pais string, cantidad int, precio_unitario decimal(18,4), revenue_bruto decimal(18,2), "
        "revenue_devolucion decimal(18,2), revenue_neto decimal(18,2), tipo_linea string, fuente string")
GOOD = dict(natural_key="k", invoice_no="1", stock_code="A", customer_id="7", fecha_utc=dt.datetime(2010, 1, 2),
            fecha_dia=dt.date(2010, 1, 2), pais="France", cantidad=1, precio_unitario=Decimal(2), revenue_bruto=Decimal(2),
            revenue_devolucion=Decimal(0), revenue_neto=Decimal(2), tipo_linea="VENTA", fuente="historico")


def facts(spark, *changes):
    rows = [{**GOOD, "natural_key": f"k{i}", **c} for i, c in enumerate(changes)]
    return spark.createDataFrame([tuple(r.values()) for r in rows], FACT)


def rejects(spark, n=0, code="A"):
    return spark.createDataFrame([("historico", "9", code, "m", "{}")] * n,
                                 "fuente string, invoice_no string, stock_code string, motivo string, payload_original string")


def test_gate_names_every_failed_check(spark):
    bad = facts(spark, {}, {"precio_unitario": Decimal(0)}, {"fecha_utc": None}, {"stock_code": ""}, {"stock_code": None},
                {"natural_key": "k0"}, {"precio_unitario": Decimal(0), "tipo_linea": "DEVOLUCION"})
    found = {r.chequeo: (r.valor, r.falla, r.estado) for r in quality.gate_report(quality.staged_lines(bad, rejects(spark, 3))).collect()}
    assert found == {"precio_venta": (1, True, "ERROR"), "clave_unica": (1, True, "ERROR"), "fecha_nula": (1, True, "ERROR"),
                     "codigo_vacio": (2, True, "ERROR"), "tasa_rechazo": (Decimal("0.3"), False, "ERROR")}
    with pytest.raises(quality.QualityGateError, match="precio_venta.*clave_unica.*fecha_nula.*codigo_vacio"):
        quality.run_gate(bad, rejects(spark))
    said = []
    assert quality.run_gate(facts(spark, {}), rejects(spark, 1), said.append).failures == [] and len(said) == 1
    assert quality.run_gate(facts(spark), rejects(spark)).failures == []


def test_each_constraint_counts_its_violations(spark):
    product = spark.createDataFrame([("A",), ("A",), ("B" * 21,)], "stock_code string")
    customer = spark.createDataFrame([("7",), ("8" * 51,)], "customer_id string")
    fact = facts(spark, {}, {"pais": None}, {"natural_key": "k0"}, {"stock_code": "Z"}, {"customer_id": "9"}, {"customer_id": "9"},
                 {"precio_unitario": Decimal(-1)}, {"tipo_linea": "OTRA"}, {"invoice_no": "1" * 51}, {"stock_code": None, "pais": None})
    found = {r.regla: r.violaciones for r in quality.constraint_report(product, customer, fact, rejects(spark, 2, "C" * 51)).collect()}
    assert found == {"fact_no_nulos": 1, "fact_clave_unica": 1, "fact_fk_producto": 1, "fact_fk_cliente": 2,
                     "fact_precio_no_negativo": 1, "fact_tipo_linea": 1, "fact_longitudes": 1, "producto_codigo": 2,
                     "cliente_codigo": 1, "rechazo_longitudes": 2}
    with pytest.raises(quality.ConstraintViolation, match="fact_no_nulos=1"):
        quality.enforce_constraints(product, customer, fact, rejects(spark))


def test_facts_get_ids_and_orphans_part(spark):
    product = spark.createDataFrame([("A", 5)], "stock_code string, producto_id long")
    customer = spark.createDataFrame([("UNKNOWN", 1), ("7", 2)], "customer_id string, cliente_id long")
    fact = facts(spark, {}, {"customer_id": "UNKNOWN"}, {"customer_id": "8"}, {"stock_code": "Z"}, {"customer_id": None})
    keyed = lookup_surrogate_keys(fact, product, customer)
    assert {r.natural_key: (r.producto_id, r.cliente_id) for r in keyed.collect()} == {
        "k0": (5, 2), "k1": (5, 1), "k2": (5, None), "k3": (None, 2), "k4": (5, None)}
    kept, orphans = split_orphans(keyed)
    assert (kept.count(), orphans.count()) == (2, 3)
