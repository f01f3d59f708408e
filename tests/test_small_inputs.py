"""Jobs on a few made-up lines, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json
import time
from decimal import Decimal

import pytest

from tillroll.plans import analytics, clean, profiling
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import DAILY, HISTORY
from tillroll.sources.raw import RawSources, read_daily
from tillroll.sources.staging import stage

DAILY_ROWS = [("1", "A1", "MUG", "2", "12/1/2010 8:00", "0.0", "7", "France"), ("2", "9", None, "1", "never", "0.005", None, None),
              ("2", "9", None, "1", "12/3/2010 8:00", "2.5", None, "Spain"), ("3", "9", "x", "1", "12/3/2010 8:00", "2.5", None, "France")]


@pytest.fixture(scope="module")
def sources(spark):
    return RawSources(daily=spark.createDataFrame(DAILY_ROWS, DAILY.raw_schema), history=spark.createDataFrame([], HISTORY.raw_schema))


def of_daily(df):
    return [tuple(r)[1:] for r in df.where("fuente = 'transacciones_diarias'").collect()]


def test_profiles(sources):
    assert of_daily(profiling.profile_shape(sources))[0] == ("invoiceno", "string", 4, 8)
    assert dict(of_daily(profiling.profile_nulls(sources))) == {
        "invoiceno": 0, "stockcode": 0, "description": 2, "quantity": 0, "invoicedate": 0, "unitprice": 0, "customerid": 3, "country": 1}
    assert of_daily(profiling.profile_codes(sources)) == [(2, 1, Decimal("25.00"), ["9", "A1"])]
    assert of_daily(profiling.profile_dates(sources)) == [
        ("string", dt.datetime(2010, 12, 1, 8), dt.datetime(2010, 12, 3, 8), 1, ["12/1/2010 8:00", "12/3/2010 8:00", "never"])]
    assert of_daily(profiling.profile_countries(sources)) == [(1, "France", 2, 2), (2, "Spain", 1, 2)]
    assert dict(of_daily(profiling.profile_source(sources)))["precio"] == "unitprice"


def test_reject_payload_holds_the_cleaned_row(sources):
    rejects = clean.build_reject_log(clean.rejected_lines(clean.clean_lines(sources))).collect()
    assert [(r.invoice_no, r.motivo) for r in rejects] == [("1", "precio_unitario_no_positivo_en_venta")]
    assert json.loads(rejects[0].payload_original) == {
        "invoice_no": "1", "stock_code": "A1", "description": "MUG", "quantity": "2", "invoice_date": "12/1/2010 8:00",
        "unit_price": "0.0000", "customer_id": "7", "country": "France", "fuente": "transacciones_diarias",
        "fecha_utc": "2010-12-01 08:00:00", "fecha_dia": "2010-12-01", "es_invitado": "false", "tipo_linea": "VENTA"}


def test_least_price_and_default_country(sources):
    lines = clean.clean_lines(sources, min_price="0.01", default_country="Unknown").collect()
    assert sorted((r.unit_price, r.motivo is None, r.country) for r in lines if r.invoice_no < "3") == [
        (Decimal(0), False, "France"), (Decimal("0.005"), False, "Unknown"), (Decimal("2.5"), True, "Spain")]


def test_estimates_are_near_exact_counts(sources):
    fact = clean.transform(sources).fact
    country = {r.pais: (r.cantidad_facturas_aprox, r.cantidad_lineas) for r in analytics.approx_country_ticket(fact).collect()}
    assert country == {"France": (1.0, 1), "Spain": (1.0, 1), None: (1.0, 1)}
    assert sum(r.cantidad_lineas for r in analytics.approx_monthly_documents(fact).collect()) == 3


def test_staging_overwrites_and_headers_are_checked(spark, sources, tmp_path):
    for _ in range(2):
        staged = stage(sources.daily, str(tmp_path), "lines")
    assert sorted(map(repr, staged.collect())) == sorted(map(repr, sources.daily.collect()))
    sources.history.write.parquet(str(tmp_path / "daily_lines.parquet"))
    with pytest.raises(ValueError, match="header"):
        read_daily(spark, str(tmp_path))


def test_stamps_are_true_wherever_the_host_is(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        wh = Warehouse(spark, str(tmp_path / "wh"))
        with wh.audited_run("prueba"):
            pass
        stamps = [wh.audit().selectExpr("unix_timestamp(fecha_inicio)", "unix_timestamp(fecha_fin)").first(),
                  wh.table("dim_cliente", 0).selectExpr("unix_timestamp(fecha_creacion)").first()]
        assert all(abs(t - time.time()) < 600 for row in stamps for t in row)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_only_the_best_partners_of_a_product_move(spark):
    lines = [("1", 1), ("1", 2), ("1", 3), ("2", 1), ("2", 2), ("2", 2), ("3", 3), ("4", 4), (None, 1), (None, 3)]
    fact = spark.createDataFrame([("VENTA", *line) for line in lines] + [("DEVOLUCION", "5", 4)], "tipo_linea string, invoice_no string, producto_id long")
    product = spark.createDataFrame([(1, "D"), (2, "C"), (3, "B"), (4, "A")], "producto_id long, stock_code string")
    best = analytics.bought_together(fact, product, k=1)
    limits = best._jdf.queryExecution().executedPlan().toString().split("WindowGroupLimit")
    assert len(limits) == 3 and "Exchange" in limits[1]  # each task leaves out the others before rows move
    assert sorted((r.stock_code, r.otro_codigo, r.facturas_comunes, float(r.confianza_pct)) for r in best.collect()) == [
        ("B", "D", 2, 66.67), ("C", "D", 2, 100.0), ("D", "B", 2, 66.67)]
