"""Runnable jobs: each takes a session and the folder holding the raw tables
(``daily_lines``, ``history_lines_2009``, ``history_lines_2010``,
``category_map``, ``category_keywords`` as Parquet) and returns a DataFrame.

Reports over "the stored warehouse" load the tables into a warehouse under
the session's checkpoint folder once per session and tables folder, then
read the published snapshot, as a reporting user would after the daily
load.  Jobs that are themselves loads (the daily load, the rerun, the
restart) always start from a new, empty warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import session as sess
from tillroll.plans import (
    aliases, analytics, categories, clean, customer_scores, daily_batches, demand, erasure, price_corrections, profiling, quality,
    reconcile, sql_reports,
)
from tillroll.plans import customer_history as history
from tillroll.plans import find_keys as keys
from tillroll.plans.warehouse import (
    LoadInterrupted, LoadResult, Warehouse, lookup_surrogate_keys, run_load,
)
from tillroll.sources import raw
from tillroll.sources.staging import read_staged, stage

_LOADS: dict = {}


@dataclass
class LoadedWarehouse:
    warehouse: Warehouse
    results: list[LoadResult]

    def t(self, name: str) -> DataFrame:
        return self.warehouse.tables()[name]


def _new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, sess.scratch_path(spark, purpose))


def _memo(spark: SparkSession, key: tuple, build):
    full_key = (spark.sparkContext.applicationId,) + key
    if full_key not in _LOADS:
        _LOADS[full_key] = build()
    return _LOADS[full_key]


def _quiet(_msg):
    return None


def full_load(spark: SparkSession, tables_dir: str, categorized: bool = False) -> LoadedWarehouse:
    """A warehouse holding one full load of the three sources."""
    sess.prepare(spark)

    def build():
        wh = _new_warehouse(spark, "warehouse")
        cat = None
        if categorized:
            cat = categories.categorizer(raw.read_table(spark, tables_dir, raw.CATEGORY_MAP_TABLE),
                                         raw.read_table(spark, tables_dir, raw.CATEGORY_KEYWORDS_TABLE))
            categories.write_category_table(spark, wh.root)
        res = run_load(wh, raw.read_sources(spark, tables_dir), categorize=cat, logger=_quiet)
        return LoadedWarehouse(wh, [res])
    return _memo(spark, ("full", tables_dir, categorized), build)


def history_then_full(spark: SparkSession, tables_dir: str, insert_only: bool = False) -> LoadedWarehouse:
    """Run 1 loads the history files alone (no daily lines); run 2 loads all
    three sources on top, by upsert or insert-only."""
    sess.prepare(spark)

    def build():
        wh = _new_warehouse(spark, "warehouse-2runs")
        first = run_load(wh, raw.read_sources(spark, tables_dir, include_daily=False), logger=_quiet)
        second = run_load(wh, raw.read_sources(spark, tables_dir), insert_only=insert_only, logger=_quiet)
        return LoadedWarehouse(wh, [first, second])
    return _memo(spark, ("history_then_full", tables_dir, insert_only), build)


def _sources(spark, tables_dir):
    sess.prepare(spark)
    return raw.read_sources(spark, tables_dir)


def _conformed(spark, tables_dir) -> DataFrame:
    return raw.conformed_lines(_sources(spark, tables_dir))


def _prepared(spark, tables_dir) -> DataFrame:
    return clean.prepare_lines(_conformed(spark, tables_dir))


def _classified(spark, tables_dir, **kw) -> DataFrame:
    return clean.clean_lines(_sources(spark, tables_dir), **kw)


def _staged(spark, tables_dir) -> clean.StagedTables:
    return clean.transform(_sources(spark, tables_dir))


# ------------------------------------------------------------ cleaning steps

def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conformed(spark, tables_dir)


def normalize_stock_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.functions.parsing import normalize_code
    return (_conformed(spark, tables_dir).select(F.col("stock_code").alias("raw_code")).distinct()
            .select("raw_code", normalize_code(F.col("raw_code")).alias("stock_code")))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.functions.parsing import parse_timestamp
    return (_conformed(spark, tables_dir).select("invoice_date").distinct()
            .select("invoice_date", parse_timestamp(F.col("invoice_date")).alias("fecha_utc"))
            .withColumn("fecha_dia", F.to_date("fecha_utc")))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_conformed(spark, tables_dir).groupBy("fuente")
            .agg(F.count(F.lit(1)).alias("filas_leidas")))


def dedup_by_source_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedup_by_source_priority(_prepared(spark, tables_dir)).select(
        "invoice_no", "stock_code", "quantity", "unit_price", "description", "invoice_date",
        "customer_id", "country", "fuente", "fecha_utc", "fecha_dia")


def resolve_guest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.functions.parsing import is_guest, resolve_customer
    return (_conformed(spark, tables_dir).select(F.col("customer_id").alias("customer_raw")).distinct()
            .withColumn("customer_id", resolve_customer(F.col("customer_raw")))
            .withColumn("es_invitado", is_guest(F.col("customer_id"))))


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_classified(spark, tables_dir).groupBy("tipo_linea")
            .agg(F.count(F.lit(1)).alias("lineas")))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir).select(
        "invoice_no", "stock_code", "quantity", "unit_price", "fuente", "tipo_linea", "motivo")


def compute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.valid_lines(_classified(spark, tables_dir)).select(
        "invoice_no", "stock_code", "quantity", "unit_price", "tipo_linea",
        "revenue_bruto", "revenue_devolucion", "revenue_neto")


def build_natural_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.valid_lines(_classified(spark, tables_dir)).select(
        "invoice_no", "stock_code", "quantity", "unit_price", "natural_key")


def project_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).fact


def build_reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).rejects


def build_product_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).product


def build_customer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).customer


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.source_overlap(_prepared(spark, tables_dir))


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile_sources(_prepared(spark, tables_dir))


def extended_reject_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.plans.rules import extended_rejects
    return extended_rejects(_classified(spark, tables_dir))


def configurable_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir, min_price="0.01", default_country="Unknown").select(
        "invoice_no", "stock_code", "quantity", "unit_price", "fuente", "motivo",
        F.col("country").alias("pais"))


# ----------------------------------------------------------------- checks

def check_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_sale_prices(_staged(spark, tables_dir).fact)


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_key(_staged(spark, tables_dir).fact)


def check_null_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_null_dates(_staged(spark, tables_dir).fact)


def check_empty_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_empty_codes(_staged(spark, tables_dir).fact)


def reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_rate(clean.checked_lines(_classified(spark, tables_dir)))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.gate_report(clean.checked_lines(_classified(spark, tables_dir)))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraints over the staged tables of a full load."""
    st = clean.transform(_sources(spark, tables_dir), sess.scratch_path(spark, "constraints"))
    return quality.constraint_report(st.product, st.customer, st.fact, st.rejects)


# -------------------------------------------------------- warehouse loads

def warehouse_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job on a new, empty warehouse; returns each table's rows.
    Reports of this session then read this warehouse instead of loading
    the same tables again."""
    sess.prepare(spark)
    wh = _new_warehouse(spark, "daily-load")
    res = run_load(wh, raw.read_sources(spark, tables_dir), logger=_quiet)
    _LOADS.setdefault((spark.sparkContext.applicationId, "full", tables_dir, False), LoadedWarehouse(wh, [res]))
    return wh.row_counts()


def warehouse_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    wh = _new_warehouse(spark, "rerun")
    for _ in range(2):
        run_load(wh, raw.read_sources(spark, tables_dir), logger=_quiet)
    return wh.audit().select(
        F.col("auditoria_id").cast("int").alias("corrida"), "filas_leidas", "filas_validas",
        "filas_insertadas", "filas_actualizadas", "filas_rechazadas")


def restart_after_failed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    wh = _new_warehouse(spark, "restart")
    try:
        run_load(wh, raw.read_sources(spark, tables_dir), stop_after="dimensions", logger=_quiet)
    except LoadInterrupted:
        pass
    run_load(wh, raw.read_sources(spark, tables_dir), logger=_quiet)
    return wh.row_counts()


def supersede_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily file first, then the history that replaces its lines; returns the facts that are left."""
    sess.prepare(spark)
    wh = _new_warehouse(spark, "supersede")
    run_load(wh, raw.read_sources(spark, tables_dir, include_history=False), logger=_quiet)
    run_load(wh, raw.read_sources(spark, tables_dir, include_daily=False), logger=_quiet)
    t = wh.tables()
    return t["fact_transacciones"].join(t["dim_producto"], "producto_id").select(
        "invoice_no", "stock_code", "cantidad", "precio_unitario", "fuente", "revenue_neto")


def daily_batches_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load per delivery day of the daily file; returns how many facts each added."""
    sess.prepare(spark)
    days = daily_batches.load_daily_batches(_new_warehouse(spark, "daily-batches"), raw.read_sources(spark, tables_dir))
    return spark.createDataFrame(days, "dia date, filas_insertadas long")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of customers, begun on history and kept up by a load of all sources, with each version's sales."""
    sess.prepare(spark)
    wh = _new_warehouse(spark, "customer-history")
    run_load(wh, raw.read_sources(spark, tables_dir, include_daily=False), logger=_quiet)
    history.track_customers(wh)
    run_load(wh, raw.read_sources(spark, tables_dir), logger=_quiet)
    t = wh.tables()
    return history.sales_by_version(t[history.TABLE], t["fact_transacciones"], t["dim_cliente"])


def apply_price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full load, then the facts retired because the daily file has their lines at corrected prices."""
    sess.prepare(spark)
    wh = _new_warehouse(spark, "price-corrections")
    sources = raw.read_sources(spark, tables_dir)
    run_load(wh, sources, logger=_quiet)
    return price_corrections.apply_price_corrections(wh, sources.daily)


def forget_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full load, then the customers left once those without a fact for a year are erased."""
    sess.prepare(spark)
    wh = _new_warehouse(spark, "erasure")
    run_load(wh, raw.read_sources(spark, tables_dir), logger=_quiet)
    erasure.forget_inactive_customers(wh)
    t = wh.tables()
    return erasure.sales_by_customer(t["fact_transacciones"], t["dim_cliente"])


def find_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest sets of columns that identify a line of each raw source."""
    found = keys.find_keys(_sources(spark, tables_dir), sess.scratch_path(spark, "keys"))
    return spark.createDataFrame(found, "fuente string, columnas string")


def link_product_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored products whose names share at least 80% of their words."""
    return aliases.link_aliases(full_load(spark, tables_dir).t("dim_producto"))


def staged_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = clean.transform(_sources(spark, tables_dir), sess.scratch_path(spark, "staging"))
    c = st.counts
    return spark.createDataFrame(
        [(c["filas_leidas"], c["duplicados"], c["filas_validas"], c["filas_rechazadas"])],
        "filas_leidas long, duplicados long, filas_validas long, filas_rechazadas long")


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = full_load(spark, tables_dir).results[0].counts
    return spark.createDataFrame(
        [(c["filas_leidas"], c["duplicados"], c["filas_validas"], c["filas_rechazadas"], c["huerfanos"])],
        "filas_leidas long, duplicados long, filas_validas long, filas_rechazadas long, huerfanos long")


def audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_load(spark, tables_dir).t("etl_auditoria").select(
        "proceso", "fuente", "filas_leidas", "filas_validas", "filas_insertadas",
        "filas_actualizadas", "filas_rechazadas", "fecha_inicio", "fecha_fin", "estado")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    lw = history_then_full(spark, tables_dir)
    t = lw.warehouse.tables()
    return (
        t["dim_producto"].select(F.lit("dim_producto").alias("tabla"), F.col("stock_code").alias("business_key"),
                                 F.col("producto_id").alias("id"))
        .unionByName(t["dim_cliente"].select(F.lit("dim_cliente").alias("tabla"),
                                             F.col("customer_id").alias("business_key"),
                                             F.col("cliente_id").alias("id")))
        .unionByName(t["fact_transacciones"].select(F.lit("fact_transacciones").alias("tabla"),
                                                    F.col("natural_key").alias("business_key"),
                                                    F.col("transaccion_id").alias("id")))
    )


def lookup_surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lw = full_load(spark, tables_dir)
    t = lw.warehouse.tables()
    staged_fact = lw.warehouse.spark.read.parquet(
        f"{lw.warehouse.staging_dir(lw.results[0].run_id)}/fact_transacciones")
    return lookup_surrogate_keys(staged_fact, t["dim_producto"], t["dim_cliente"]).select(
        "natural_key", "stock_code", "customer_id", "producto_id", "cliente_id")


def drop_orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts staged from all sources against dimensions of the history-only load."""
    lw = history_then_full(spark, tables_dir)
    wh = lw.warehouse
    first = lw.results[0].run_id
    staged_fact = spark.read.parquet(f"{wh.staging_dir(lw.results[1].run_id)}/fact_transacciones")
    keyed = lookup_surrogate_keys(staged_fact, wh.table("dim_producto", first), wh.table("dim_cliente", first))
    has_both = F.col("producto_id").isNotNull() & F.col("cliente_id").isNotNull()
    return keyed.agg(F.count_if(has_both).alias("facts_kept"), F.count_if(~has_both).alias("huerfanos"))


def upsert_product_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_then_full(spark, tables_dir).t("dim_producto").select(
        "producto_id", "stock_code", "nombre", "categoria", "activo")


def upsert_customer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_then_full(spark, tables_dir).t("dim_cliente").select(
        "cliente_id", "customer_id", "pais", "es_invitado")


def upsert_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    lw = history_then_full(spark, tables_dir)
    fact, prod = lw.t("fact_transacciones"), lw.t("dim_producto")
    return fact.join(prod.select("producto_id", "stock_code"), "producto_id", "left").select(
        "natural_key", "invoice_no", "stock_code", "pais", "cantidad", "precio_unitario", "revenue_bruto",
        "revenue_devolucion", "revenue_neto", "tipo_linea", "fuente")


def upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = history_then_full(spark, tables_dir).results[1].counts
    return spark.createDataFrame([(c["filas_insertadas"], c["filas_actualizadas"])],
                                 "filas_insertadas long, filas_actualizadas long")


def insert_only_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_then_full(spark, tables_dir, insert_only=True).t("fact_transacciones").select(
        "natural_key", "cantidad", "precio_unitario", "revenue_bruto", "revenue_devolucion",
        "revenue_neto", "tipo_linea", "fuente")


def replace_rejects_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_then_full(spark, tables_dir).t("log_rechazos").select(
        "fuente", "invoice_no", "stock_code", "motivo")


def ingest_daily_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.schemas import DAILY
    staged = stage(raw.conform(raw.read_daily(spark, tables_dir), DAILY),
                   sess.scratch_path(spark, "ingest"), "ventas_diarias")
    return staged.agg(F.count(F.lit(1)).alias("filas"))


def ingest_history_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.schemas import HISTORY
    staged = stage(raw.conform(raw.read_history(spark, tables_dir), HISTORY),
                   sess.scratch_path(spark, "ingest"), "historico")
    return staged.agg(F.count(F.lit(1)).alias("filas"))


def stage_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(_conformed(spark, tables_dir), sess.scratch_path(spark, "stage"), "lineas_conformadas")


# --------------------------------------------------------------- reports

def _fact_dims(spark, tables_dir, categorized=False):
    t = full_load(spark, tables_dir, categorized).warehouse.tables()
    return t["fact_transacciones"], t["dim_producto"], t["dim_cliente"]


def sales_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_detail_view(*_fact_dims(spark, tables_dir))


def monthly_net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_net_sales(_fact_dims(spark, tables_dir)[0])


def category_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir)
    return analytics.category_returns(fact, prod)


def category_returns_categorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir, categorized=True)
    return analytics.category_returns(fact, prod)


def top_products_by_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir)
    return analytics.top_products_by_net_revenue(fact, prod)


def top_products_by_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir)
    return analytics.top_products_by_return_rate(fact, prod)


def products_to_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir)
    return analytics.products_to_review(fact, prod)


def country_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.country_ticket(_fact_dims(spark, tables_dir)[0])


def approx_country_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_country_ticket(_fact_dims(spark, tables_dir)[0])


def guest_vs_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, cli = _fact_dims(spark, tables_dir)
    return analytics.guest_vs_identified(fact, cli)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, cli = _fact_dims(spark, tables_dir)
    return analytics.cohort_retention(fact, cli)


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, cli = _fact_dims(spark, tables_dir)
    return customer_scores.score_customers(fact, cli)


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir)
    return demand.forecast_demand(fact, prod)


def match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.match_returns_to_sales(*_fact_dims(spark, tables_dir))


def sql_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports as SQL in a session of their own, which knows the stored warehouse by its folder alone."""
    stored = full_load(spark, tables_dir).warehouse
    reports_dir = sess.scratch_path(spark, "reports")
    sql_reports.answer_all(Warehouse(sess.prepare(spark.newSession()), stored.root), reports_dir)
    return read_staged(spark, reports_dir, "resumen")


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, prod, _ = _fact_dims(spark, tables_dir)
    return analytics.bought_together(fact, prod)


def products_without_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.products_without_description(_fact_dims(spark, tables_dir)[1])


def product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_count(_fact_dims(spark, tables_dir)[1])


def monthly_revenue_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_revenue_view(_fact_dims(spark, tables_dir)[0])


def approx_monthly_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_monthly_documents(_fact_dims(spark, tables_dir)[0])


def invoice_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.invoice_rollup(_fact_dims(spark, tables_dir)[0])


def reject_summary_by_source_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = full_load(spark, tables_dir).warehouse.tables()
    return analytics.reject_summary_by_source_reason(t["log_rechazos"], t["fact_transacciones"])


def categorize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorise the staged products; the category list is written beside them."""
    categories.write_category_table(spark, sess.scratch_path(spark, "categorias"))
    products = _staged(spark, tables_dir).product
    out = categories.categorize(
        products, raw.read_table(spark, tables_dir, raw.CATEGORY_MAP_TABLE),
        raw.read_table(spark, tables_dir, raw.CATEGORY_KEYWORDS_TABLE), name_col="nombre_canonico")
    return out.select("stock_code", "nombre_canonico", "categoria")


# -------------------------------------------------------------- profiling

def _profile(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_sources(spark, tables_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


profile_shape = _profile(profiling.profile_shape)
profile_nulls = _profile(profiling.profile_nulls)
profile_duplicates = _profile(profiling.profile_duplicates)
profile_source = _profile(profiling.profile_source)
profile_quantity = _profile(profiling.profile_quantity)
profile_price = _profile(profiling.profile_price)
profile_codes = _profile(profiling.profile_codes)
profile_description_variants = _profile(profiling.profile_description_variants)
profile_missing_customers = _profile(profiling.profile_missing_customers)
profile_dates = _profile(profiling.profile_dates)
profile_countries = _profile(profiling.profile_countries)
source_profile_report = _profile(profiling.source_profile_report)


# ------------------------------------------------------------------ JDBC

def jdbc_roundtrip(spark: SparkSession, tables_dir: str, url: str | None = None,
                   properties: dict | None = None) -> DataFrame:
    """Copy the loaded dimensions and fact to a SQL database and read their
    keys back.  Without a url, an embedded in-memory Derby database inside
    this process is used (no server, no port); on a cluster pass the url of
    a database every executor can reach."""
    import uuid

    from tillroll.sources import jdbc
    if url is None:
        url = f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    t = full_load(spark, tables_dir).warehouse.tables()
    return jdbc.roundtrip(t, url, properties or {})
