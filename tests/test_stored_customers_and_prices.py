"""Corrected prices, erased customers, scores and forecasts.  All invoice lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tillroll.plans.erasure import forget_inactive_customers
from tillroll.plans.price_corrections import apply_price_corrections
from tillroll.plans.warehouse import Warehouse, run_load
from tillroll.schemas import DAILY, HISTORY
from tillroll.sources.raw import RawSources

HISTORY_ROWS = [
    ("100", "A", "MUG", "2", "2009-12-02 09:00:00", "1.50", "7001.0", "France"),   # 7001 stops trading
    ("100", "B", "TIN", "1", "2009-12-02 09:00:00", "0.00", "7001.0", "France"),
    ("101", "A", "MUG", "3", "2010-12-01 09:00:00", "1.50", "7002.0", "Spain"),
    ("102", "A", "MUG", "4", "2010-12-03 09:00:00", "1.50", None, "Italy")]
DAILY_ROWS = [
    ("101", "a", "MUG", "3", "12/1/2010 9:00", "1.25", "7002", "Spain"),   # corrected
    ("101", "A", "MUG", "3", "12/1/2010 9:00", "0.0", "7002", "Spain"),    # rejected, so no correction
    ("102", "A", "MUG", "4", "12/3/2010 9:00", "1.5", None, "Italy"),
    ("102", "A", "MUG", "4", "12/3/2010 9:00", "1.0", None, "Italy"),      # the stored price is there too
    ("103", "A", "MUG", "5", "1/5/2011 8:00", "1.5", "7002", "Spain")]


def quiet(_message):
    return None


@pytest.fixture(scope="module")
def sources(spark):
    return RawSources(daily=spark.createDataFrame(DAILY_ROWS, DAILY.raw_schema), history=spark.createDataFrame(HISTORY_ROWS, HISTORY.raw_schema))


@pytest.fixture
def loaded(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(wh, sources, logger=quiet)
    return wh


def facts(wh, *columns):
    return {tuple(r) for r in wh.table("fact_transacciones").select(*columns).collect()}


def test_corrected_prices_stay_corrected(loaded, sources):
    before = facts(loaded, "transaccion_id", "natural_key")
    found = apply_price_corrections(loaded, sources.daily).collect()
    assert [(r.invoice_no, str(r.precio_anterior), str(r.precio_corregido), str(r.revenue_retirado)) for r in found] == [("101", "1.5000", "1.2500", "4.50")]
    after = facts(loaded, "transaccion_id", "natural_key")
    assert after < before and len(before - after) == 1
    assert apply_price_corrections(loaded, sources.daily).isEmpty()
    assert run_load(loaded, sources, logger=quiet).counts["filas_insertadas"] == 0
    loaded.compact()
    run_load(loaded, sources, logger=quiet)
    assert facts(loaded, "transaccion_id", "natural_key") == after


def files_naming(spark, root, text):
    """Parquet files under a folder in which any column holds a text."""
    folders = {d for d, _, names in os.walk(root) if any(n.endswith(".parquet") for n in names)}
    return [d for d in sorted(folders) if not spark.read.parquet(d).where(F.to_json(F.struct("*")).contains(text)).isEmpty()]


def test_erased_customers_leave_no_trace_and_stay_erased(spark, loaded, sources):
    measures = ("transaccion_id", "invoice_no", "cantidad", "revenue_neto", "fecha_utc")
    before = facts(loaded, *measures)
    assert files_naming(spark, loaded.root, "7001")
    forget_inactive_customers(loaded)
    for _ in range(2):
        assert facts(loaded, *measures) == before
        assert files_naming(spark, loaded.root, "7001") == []
        assert {r.customer_id for r in loaded.table("dim_cliente").collect()} == {"UNKNOWN", "7002"}
        assert run_load(loaded, sources, logger=quiet).counts["filas_insertadas"] == 0
