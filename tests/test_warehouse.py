"""End-to-end loads of a small golden set of CSV exports and of the odd
tables.  The golden invoice lines below are made up for the test."""

from __future__ import annotations

import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import analytics, clean, quality, supersede
from tillroll.plans.fact_store import FactStore
from tillroll.plans.reprocess import decide, reprocess_rejects, restore
from tillroll.plans.warehouse import LoadInterrupted, Warehouse, new_facts, run_load
from tillroll.schemas import DAILY, HISTORY
from tillroll.sources.exports import stage_csv_exports
from tillroll.sources.raw import RawSources, read_csv_source, read_sources

HISTORY_1 = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A100,RED MUG,10,2009-12-01 07:45:00,2.50,501.0,United Kingdom
1001,A100,RED MUG,10,2009-12-01 07:45:00,2.50,501.0,United Kingdom
1001, b200 ,"LAMP, BLUE",2,2009-12-01 07:45:00,10.00,501.0,United Kingdom
C1002,A100,red mug,-2,2009-12-15 10:00:00,2.50,501.0,United Kingdom
"""
HISTORY_2 = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1003,A100,RED MUG ,4,2010-12-01 08:26:00,2.50,502.0,France
1003,300,,1,2010-12-01 08:26:00,5.00,502.0,France
1004,D400,FREE SAMPLE,5,2010-12-02 09:00:00,0.00,,United Kingdom
"""
DAILY_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1003,a100,RED MUG,4,12/1/2010 8:26,2.5,502,France
1005,B200,"LAMP, AZUL",3,1/5/2011 12:00,10.00,,España
C1006,E500,"7"" CAFÉ TIN",-1,1/6/2011 12:00,4.00,502,Germany
1007,A100,RED MUG,0,1/7/2011 12:00,2.50,501,United Kingdom
1008,A100,RED MUG,1,1/8/2011 12:00,-3.00,501,United Kingdom
C1009,B200,,-1,1/9/2011 12:00,10.00,,España
"""


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-golden-")
    paths = {}
    for name, text in (("h1", HISTORY_1), ("h2", HISTORY_2), ("d", DAILY_CSV)):
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w", encoding="iso-8859-1") as fh:
            fh.write(text)
    history = read_csv_source(spark, [paths["h1"], paths["h2"]], HISTORY)
    daily = read_csv_source(spark, paths["d"], DAILY)
    return RawSources(daily=daily, history=history)


def test_csv_dialects_read_latin1_and_quotes(golden):
    assert golden.history.count() == 7 and golden.daily.count() == 6
    texts = {r.description for r in golden.daily.collect()}
    assert '7" CAFÉ TIN' in texts and "LAMP, AZUL" in texts and None in texts


def test_a_run_leaves_no_shuffle_files(spark):
    """Those of a long run would add up on disk."""
    def files() -> int:
        stored = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return stored.mkString(" ").count("/shuffle_")

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-shuffles-")).init()
    with warehouse.audited_run("prueba"):
        before = files()
        rows = spark.range(1000).repartition(4, "id")
        assert rows.groupBy(F.col("id") % 7).count().count() == 7
        for _ in range(100):  # Spark deletes them in the background
            if files() <= before:
                break
            time.sleep(0.1)
        assert files() <= before


def test_stored_facts_get_what_follows_from_their_columns(spark, golden):
    """Rows move to their months without it.  The keys and revenues of a load are the ones to match."""
    fact = clean.transform(golden).fact.withColumns({"producto_id": F.lit(1), "cliente_id": F.lit(1), "fecha_carga": F.col("fecha_utc")})
    store = FactStore(spark, tempfile.mkdtemp(prefix="tillroll-facts-"))
    stored = store.read(store.append(1, fact.drop(*clean.DERIVED), 0))
    columns = [*clean.DERIVED, "invoice_no", "cantidad", "fecha_dia"]
    assert sorted(stored.select(columns).collect()) == sorted(fact.select(columns).collect())


def test_golden_load_rerun_and_reports(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    first = run_load(wh, golden, logger=lambda _m: None)
    assert first.counts["filas_leidas"] == 13
    assert first.counts["duplicados"] == 2
    assert first.counts["filas_rechazadas"] == 2 and first.counts["filas_validas"] == 9
    assert (first.counts["filas_insertadas"], first.counts["filas_actualizadas"]) == (9, 0)
    assert first.gate.advertencia and first.gate.tasa_rechazo == pytest.approx(0.1818)
    t = wh.tables()
    ids = {r.natural_key: r.transaccion_id for r in t["fact_transacciones"].collect()}
    assert "historico|1001|A100|501|2009-12-01 07:45:00+00:00|10|2.5" in ids
    products = {r.stock_code: r.nombre for r in t["dim_producto"].collect()}
    assert products == {"300": "SIN_DESCRIPCION", "A100": "RED MUG", "B200": "LAMP, AZUL", "E500": '7" CAFÉ TIN'}
    customers = {r.customer_id: (r.pais, r.es_invitado) for r in t["dim_cliente"].collect()}
    assert customers == {"501": ("United Kingdom", False), "502": ("France", False), "UNKNOWN": ("España", True)}
    rejects = sorted((r.fuente, r.invoice_no, r.stock_code) for r in t["log_rechazos"].collect())
    assert rejects == [("historico", "1004", "D400"), ("transacciones_diarias", "1008", "A100")]
    monthly = [tuple(r) for r in analytics.monthly_net_sales(t["fact_transacciones"]).collect()]
    assert [(str(m), b, d, n) for m, b, d, n in monthly] == [
        ("2009-12-01", Decimal("45.00"), Decimal("5.00"), Decimal("40.00")),
        ("2010-12-01", Decimal("15.00"), Decimal("0.00"), Decimal("15.00")),
        ("2011-01-01", Decimal("30.00"), Decimal("14.00"), Decimal("16.00"))]
    rate = [tuple(r) for r in analytics.top_products_by_return_rate(t["fact_transacciones"], t["dim_producto"]).collect()]
    assert [(r[0], r[2], r[3], r[4]) for r in rate] == [
        ("B200", 5, 1, Decimal("20.00")), ("A100", 14, 2, Decimal("14.29")), ("300", 1, 0, Decimal("0.00"))]

    second = run_load(wh, golden, logger=lambda _m: None)
    assert (second.counts["filas_insertadas"], second.counts["filas_actualizadas"]) == (0, 9)
    assert {p.run for p in wh.parts(2) if p.table == "facts"} == {1}  # known facts are not written again
    t2 = wh.tables()
    assert {r.natural_key: r.transaccion_id for r in t2["fact_transacciones"].collect()} == ids
    assert t2["log_rechazos"].count() == 2 and t2["etl_auditoria"].count() == 2
    guest_id = [r.cliente_id for r in t2["dim_cliente"].collect() if r.customer_id == "UNKNOWN"]
    assert guest_id == [1]  # the seeded guest keeps its id


def test_insert_only_reports_known_facts_as_ignored(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(wh, RawSources(daily=golden.daily.limit(0), history=golden.history), logger=lambda _m: None)
    counts = run_load(wh, golden, insert_only=True, logger=lambda _m: None).counts
    assert (counts["filas_insertadas"], counts["filas_actualizadas"], counts["filas_ignoradas"]) == (4, 0, 5)
    ids = [r.transaccion_id for r in wh.table("fact_transacciones").collect()]
    assert len(set(ids)) == 9
    wh.create_views()
    assert spark.sql("SELECT count(*) FROM vw_ventas_detalle").first()[0] == 9
    assert spark.sql("SELECT sum(cantidad_lineas) FROM vw_revenue_mensual").first()[0] == 9


def test_csv_with_line_breaks_and_missing_values(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "d.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:  # lines made up for the test
        fh.write(DAILY_CSV.splitlines()[0] + '\n1,A,"RED\n""MUG""",1,1/5/2011 12:00,2.5,NA,N/A\n2,B,na,1,1/5/2011 12:00,2.5,7,"NULL"\n')
    rows = read_csv_source(spark, path, DAILY, multi_line=True).orderBy("invoiceno").collect()
    assert [(r.description, r.customerid, r.country) for r in rows] == [('RED\n"MUG"', None, None), ("na", "7", None)]


def test_stopped_run_publishes_nothing_and_restart_completes(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    with pytest.raises(LoadInterrupted):
        run_load(wh, golden, stop_after="dimensions", logger=lambda _m: None)
    assert wh.published_run() == 0
    assert wh.tables()["dim_producto"].count() == 0
    run_load(wh, golden, logger=lambda _m: None)
    audit = sorted((r.auditoria_id, r.estado, r.mensaje is not None) for r in wh.audit().collect())
    assert audit == [(1, "ERROR", True), (2, "OK", False)]
    assert wh.tables()["fact_transacciones"].count() == 9


def test_odd_tables_block_the_load(spark, data_root):
    """The odd tables carry lines with no quantity, price or country, which
    the warehouse refuses: the run ends in ERROR and publishes nothing."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    with pytest.raises(quality.ConstraintViolation, match="fact_no_nulos"):
        run_load(wh, read_sources(spark, odd), logger=lambda _m: None)
    assert wh.published_run() == 0 and not os.path.exists(wh.snapshot_dir(1))
    assert [r.estado for r in wh.audit().collect()] == ["ERROR"]


def test_rejects_at_new_prices_then_clean_up(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-wh-"))
    run_load(wh, golden, logger=lambda _m: None)
    prices = spark.createDataFrame([("A100", Decimal("2.5"))], "stock_code string, precio decimal(18,4)")
    fate = {r.invoice_no: (r.unit_price, r.precio_corregido, r.estado) for r in reprocess_rejects(wh, prices).collect()}
    assert fate == {"1004": (Decimal(0), None, "PENDIENTE"), "1008": (Decimal(-3), Decimal("2.5"), "RECUPERADA")}
    facts = {r.natural_key: r for r in wh.table("fact_transacciones").collect()}
    assert len(facts) == 10 and facts["transacciones_diarias|1008|A100|501|2011-01-08 12:00:00+00:00|1|2.5"].revenue_neto == Decimal("2.5")
    assert [r.invoice_no for r in wh.table("log_rechazos").collect()] == ["1004"]
    assert [r.estado for r in reprocess_rejects(wh, prices).collect()] == ["PENDIENTE"]

    before = {n: sorted(map(str, t.collect())) for n, t in wh.tables().items()}
    other = os.path.join(wh.root, "snapshots", "kept")  # not made by a run
    os.mkdir(other)
    gone = wh.clean_up()
    assert wh.snapshot_dir(1) in gone and wh.staging_dir(3) in gone and wh.run_facts_dir(1) not in gone
    assert {n: sorted(map(str, t.collect())) for n, t in wh.tables().items()} == before
    assert wh.clean_up() == [] and os.path.isdir(other)


def test_lines_that_a_new_price_makes_equal(spark):
    payload = '{"invoice_no":"1","stock_code":"A","description":"X","quantity":"2","invoice_date":"d","unit_price":"%s","customer_id":"7",' \
              '"country":%s,"fuente":"historico","fecha_utc":"2011-01-08 12:00:00","fecha_dia":"2011-01-08","es_invitado":"false","tipo_linea":"VENTA"}'
    log = spark.createDataFrame([(1, payload % ("-1.0000", '"UK"')), (2, payload % ("0.0000", '"UK"')), (3, payload % ("0.0000", "null"))],
                                "rechazo_id long, payload_original string")
    prices = spark.createDataFrame([("A", 3)], "stock_code string, precio int")
    product = spark.createDataFrame([("A", 1)], "stock_code string, producto_id long")
    fact = spark.createDataFrame([("1", 1, 2, Decimal(3))], "invoice_no string, producto_id long, cantidad int, precio_unitario decimal(18,4)")
    fates = lambda f: {r.rechazo_id: r.estado for r in decide(restore(log, prices), f, product).collect()}
    assert fates(fact.limit(0)) == {1: "DUPLICADA", 2: "RECUPERADA", 3: "PENDIENTE"}
    assert fates(fact) == {1: "DUPLICADA", 2: "DUPLICADA", 3: "PENDIENTE"}


def test_exports_are_staged_and_bad_files_refused(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    files = {"h": HISTORY_1, "d": DAILY_CSV, "long": DAILY_CSV + "1,A,X,1,1/8/2011 12:00,1,2,France,more\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="iso-8859-1") as fh:
            fh.write(text)
    h, d, long = (os.path.join(folder, n) for n in files)
    staging = os.path.join(folder, "staging")
    for _ in range(2):  # staging tables are overwritten
        assert stage_csv_exports(spark, d, h, staging).count() == 10
    for bad_daily in (h, long):
        with pytest.raises(Exception):
            stage_csv_exports(spark, bad_daily, h, staging)


def test_cleaned_lines_are_stored_not_cached(golden, monkeypatch, tmp_path):
    def persist(*_):
        raise AssertionError("cached lines may take more room than the input")
    monkeypatch.setattr(type(golden.daily), "persist", persist)
    staged = clean.transform(golden, str(tmp_path))
    assert staged.fact.count() == staged.counts["filas_validas"] > 0


def test_few_new_facts_are_picked_without_a_shuffle(spark, tmp_path):
    key = F.col("id").cast("string").alias("natural_key")
    stored, batch = spark.range(3_000_000).select(key), spark.range(2_999_000, 3_000_002).select(key, F.lit("x").alias("pais"))
    new = new_facts(stored, batch, None, str(tmp_path))
    assert sorted(r.natural_key for r in new.collect()) == ["3000000", "3000001"]
    assert "SortMergeJoin" not in new._jdf.queryExecution().toString()


def test_gate_judges_keys_by_hash_first(spark):
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k string")
    assert quality.all_differ(rows("a", "b", None), F.col("k"))
    assert not quality.all_differ(rows("a", "b", "a"), F.col("k")) and not quality.all_differ(rows(None, None), F.col("k"))


def test_stored_facts_are_compared_once_with_a_batch(spark, tmp_path):
    line = "producto_id long, invoice_no string, stock_code string, cantidad int, precio_unitario decimal(18,4), fuente string"
    row = lambda invoice, source: (1, invoice, "A", 2, Decimal(3), source)
    facts = spark.createDataFrame([row("1", "transacciones_diarias"), row("2", "transacciones_diarias"), row("3", "historico")], line)
    spark.createDataFrame([row("1", "historico"), row("3", "historico")], line).drop("stock_code").write.parquet(str(tmp_path / "stored"))
    log = spark.createDataFrame([], "fuente string, invoice_no string, stock_code string, payload_original string")
    product = spark.createDataFrame([(1, "A")], "producto_id long, stock_code string")
    left, *_ = supersede.apply_priority(facts, log, spark.read.parquet(str(tmp_path / "stored")), log, product, str(tmp_path / "staging"))
    assert sorted(r.invoice_no for r in left.collect()) == ["2", "3"]
    assert left.inputFiles() and not any("/stored/" in f for f in left.inputFiles())
