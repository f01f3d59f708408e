"""Loads that build on each other: history after daily lines, one load per day, compaction, and dated customers.
All invoice lines are made up for the tests."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from tillroll.plans.customer_history import sales_by_version, sightings, track_customers, versions
from tillroll.plans.drift import PriceDrift
from tillroll.plans.supersede import apply_priority
from tillroll.plans.warehouse import Warehouse, run_load
from tillroll.schemas import DAILY, HISTORY
from tillroll.sources.raw import RawSources

HISTORY_ROWS = [
    ("100", "A", "MUG", "2", "2010-11-30 09:00:00", "1.50", "7.0", "France"),
    ("101", "A", "MUG", "3", "2010-12-01 09:00:00", "1.50", "7.0", "Spain"),
    ("101", "B", "TIN", "1", "2010-12-01 09:00:00", "0.00", None, "Spain"),
    ("102", "A", "MUG", "4", "2010-12-03 09:00:00", "1.50", "8.0", "Italy")]
DAILY_ROWS = [
    ("101", "a", "CUP", "3", "12/1/2010 9:00", "1.5", "7", "Spain"),   # history has it
    ("101", "B", "TIN", "1", "12/1/2010 9:00", "0.0", None, "Spain"),  # history rejects it too
    ("103", "A", "CUP", "1", "12/1/2010 10:00", "1.5", "9", "Spain"),
    ("103", "C", "BOX", "1", "12/1/2010 10:00", "2.5", "9", "Spain"),
    ("103", "D", "PEN", "1", "12/1/2010 10:00", "-1.0", "9", "Spain"),
    ("104", "C", "CAN", "5", "12/2/2010 10:00", "2.5", "9", "Malta"),
    ("104", "C", "CAN", "5", "12/2/2010 10:00", "2.5", "9", "Malta"),
    ("C105", "E", "JAR", "-1", "1/5/2011 8:00", "3.0", None, "Malta"),
    ("106", "A", "CUP", "1", "1/5/2011 8:00", "1.5", "7", "France")]


def quiet(_message):
    return None


@pytest.fixture(scope="module")
def sources(spark):
    return RawSources(daily=spark.createDataFrame(DAILY_ROWS, DAILY.raw_schema), history=spark.createDataFrame(HISTORY_ROWS, HISTORY.raw_schema))


@pytest.fixture(scope="module")
def empty(sources):
    return RawSources(daily=sources.daily.limit(0), history=sources.history.limit(0))


@pytest.fixture(scope="module")
def full(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(wh, sources, logger=quiet)
    return wh


def visible(wh):
    """Facts by natural key with measures, rejects by key, products and customers, without ids and times."""
    t = wh.tables()
    take = lambda name, *cols: sorted(map(repr, t[name].select(*cols).collect()))
    return (take("fact_transacciones", "natural_key", "pais", "revenue_neto", "fuente"), take("log_rechazos", "fuente", "invoice_no", "stock_code"),
            take("dim_producto", "stock_code", "nombre"), take("dim_cliente", "customer_id", "pais"))


def test_history_replaces_daily_lines_in_either_order(spark, sources, empty, full):
    daily, history = RawSources(sources.daily, empty.history), RawSources(empty.daily, sources.history)
    late = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(late, daily, logger=quiet)
    before = {r.natural_key: r.transaccion_id for r in late.table("fact_transacciones").collect()}
    assert len(before) == 6 and any("|101|" in k for k in before)
    track_customers(late)
    run_load(late, history, logger=quiet)
    assert visible(late)[:2] == visible(full)[:2]
    after = {r.natural_key: r.transaccion_id for r in late.table("fact_transacciones").collect()}
    assert {k: i for k, i in after.items() if k in before} == {k: i for k, i in before.items() if k in after}
    # the retired fact is gone from the customers' versions too
    assert dated(late) == dated(full, fresh=True)

    early = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(early, history, logger=quiet)
    counts = run_load(early, daily, logger=quiet).counts
    assert visible(early)[:2] == visible(full)[:2]
    assert (counts["filas_insertadas"], counts["reemplazadas"], counts["filas_rechazadas"]) == (5, 1, 1)

    # a load of one month opens that month's facts only
    stored = early.facts.read(early.parts(early.published_run()), {"2011-01"})
    assert {f.split("mes=")[1][:7] for f in stored.inputFiles()} == {"2011-01"}

    # compaction changes nothing that readers see, and a second one nothing at all
    seen, ids = visible(late), sorted(after.items())
    reader = late.table("fact_transacciones")
    late.compact()
    parts = late.parts(late.published_run())
    assert visible(late) == seen and sorted((r.natural_key, r.transaccion_id) for r in late.table("fact_transacciones").collect()) == ids
    assert all(len(s) == 1 for s in late.facts.file_sizes(parts).values()) and not any(p.table == "retired" for p in parts)
    assert reader.count() == len(ids)
    late.compact()
    assert late.parts(late.published_run()) == parts
    assert run_load(late, sources, logger=quiet).counts["filas_insertadas"] == 0


def dated(wh, fresh=False):
    t = wh.tables()
    known = versions(sightings(t["fact_transacciones"], t["dim_cliente"])) if fresh else t["hist_cliente"]
    return sorted((r.customer_id, r.version, r.pais, str(r.desde), str(r.hasta), r.lineas, str(r.revenue_neto))
                  for r in sales_by_version(known, t["fact_transacciones"], t["dim_cliente"]).collect())


def test_versions_of_customers(full):
    assert dated(full, fresh=True) == [
        ("7", 1, "France", "2010-11-30 09:00:00", "2010-12-01 09:00:00", 1, "3.00"),
        ("7", 2, "Spain", "2010-12-01 09:00:00", "2011-01-05 08:00:00", 1, "4.50"),
        ("7", 3, "France", "2011-01-05 08:00:00", "None", 1, "1.50"),
        ("8", 1, "Italy", "2010-12-03 09:00:00", "None", 1, "6.00"),
        ("9", 1, "Spain", "2010-12-01 10:00:00", "2010-12-02 10:00:00", 2, "4.00"),
        ("9", 2, "Malta", "2010-12-02 10:00:00", "None", 1, "12.50")]


def test_a_delivery_in_pence_is_refused(spark, sources, empty):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(wh, RawSources(empty.daily, sources.history), price_gate=True, logger=quiet)
    pence = spark.createDataFrame([("200", "A", "CUP", "1", "1/6/2011 8:00", "150", "7", "France")], DAILY.raw_schema)
    with pytest.raises(PriceDrift):
        run_load(wh, RawSources(pence, empty.history), price_gate=True, logger=quiet)
    assert wh.published_run() == 1 and wh.table("fact_transacciones").count() == 3


def test_log_is_settled_without_reading_the_batch_again(spark, tmp_path):
    line = "fuente string, invoice_no string, stock_code string, producto_id long, cantidad int, precio_unitario decimal(18,4)"
    batch = str(tmp_path / "batch")
    spark.createDataFrame([("historico", n, "A", 1, 2, Decimal(1)) for n in ("1", "2")], line).write.parquet(batch)
    payload = '{"quantity":"2","unit_price":"1.0000"}'
    log = spark.createDataFrame([(source, n, "A", payload) for source, n in
                                 (("transacciones_diarias", "1"), ("transacciones_diarias", "3"), ("historico", "2"), ("transacciones_diarias", None))],
                                "fuente string, invoice_no string, stock_code string, payload_original string")
    left = apply_priority(spark.read.parquet(batch), log.limit(0), spark.createDataFrame([], line).drop("stock_code"), log,
                          spark.createDataFrame([(1, "A")], "producto_id long, stock_code string"), str(tmp_path / "staging"))[2]
    assert {(r.fuente, r.invoice_no) for r in left.collect()} == {("transacciones_diarias", "3"), ("historico", "2"), ("transacciones_diarias", None)}
    assert not [f for f in left.inputFiles() if batch in f]
