"""Business reports over the stored star schema.

Each report takes the warehouse tables as DataFrames.  Where a report needs
product attributes, the fact is aggregated per ``producto_id`` first (which
combines map-side) and only that small per-product result is joined to the
product dimension.  Ratios are rounded half away from zero from the exact
quotient, and every sort ends on the group key so ties are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio
from tillroll.schemas import GUEST_CUSTOMER, MONEY_SUM, NO_DESCRIPTION, RETURN, SALE


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def _month(c: str = "fecha_utc") -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def sales_detail_view(fact: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Every fact joined to its product and customer rows (inner joins on
    the surrogate ids), with the detail view's 17 columns.

    Guests, a large part of all lines, share one customer row, which is sent to them; only the others are joined by key."""
    lines = fact.join(product.select("producto_id", "stock_code", "nombre", "categoria"), "producto_id")
    who = customer.select("cliente_id", "customer_id", "es_invitado")
    guest = F.broadcast(who.where(F.col("customer_id") == GUEST_CUSTOMER))  # one row
    named = lines.join(guest.select("cliente_id"), "cliente_id", "left_anti").join(who, "cliente_id")
    return named.unionByName(lines.join(guest, "cliente_id")).select(
        "transaccion_id", "invoice_no", "customer_id", "es_invitado", "fecha_utc", "fecha_dia", "pais", "stock_code", "nombre",
        "categoria", "cantidad", "precio_unitario", "revenue_bruto", "revenue_devolucion", "revenue_neto", "tipo_linea", "fuente")


def monthly_net_sales(fact: DataFrame) -> DataFrame:
    """Gross, returned and net revenue per calendar month, in month order."""
    return (
        fact.groupBy(_month().alias("mes"))
        .agg(_money_sum("revenue_bruto").alias("revenue_bruto"),
             _money_sum("revenue_devolucion").alias("revenue_devolucion"),
             _money_sum("revenue_neto").alias("revenue_neto"))
        .orderBy("mes")
    )


def _per_product(fact: DataFrame) -> DataFrame:
    """Per-product sums of the measures every product report uses."""
    return fact.groupBy("producto_id").agg(
        _money_sum("revenue_bruto").alias("revenue_bruto"),
        _money_sum("revenue_devolucion").alias("revenue_devolucion"),
        _money_sum("revenue_neto").alias("revenue_neto"),
        F.sum(F.when(F.col("tipo_linea") == SALE, F.col("cantidad")).otherwise(0)).cast("long")
        .alias("unidades_vendidas"),
        F.sum(F.when(F.col("tipo_linea") == RETURN, F.abs(F.col("cantidad"))).otherwise(0)).cast("long")
        .alias("unidades_devueltas"),
    )


def _per_product_named(fact: DataFrame, product: DataFrame) -> DataFrame:
    return _per_product(fact).join(
        product.select("producto_id", "stock_code", "nombre", "categoria"), "producto_id")


def category_returns(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Gross and returned revenue per category and the returned share (%)."""
    per_cat = _per_product_named(fact, product).groupBy("categoria").agg(
        _money_sum("revenue_bruto").alias("revenue_bruto_total"),
        _money_sum("revenue_devolucion").alias("revenue_devolucion_total"),
    )
    return (
        per_cat.withColumn("proporcion_devolucion_pct", rounded_ratio(
            F.col("revenue_devolucion_total"), F.col("revenue_bruto_total"), factor=100))
        .orderBy(F.col("revenue_bruto_total").desc(), F.col("categoria").asc())
    )


def top_products_by_net_revenue(fact: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue."""
    return (
        _per_product_named(fact, product)
        .select("stock_code", "nombre", F.col("revenue_neto").alias("revenue_neto_total"))
        .orderBy(F.col("revenue_neto_total").desc(), F.col("stock_code").asc())
        .limit(k)
    )


def top_products_by_return_rate(fact: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    """The k highest unit return rates among products with units sold."""
    rate = rounded_ratio(F.col("unidades_devueltas"), F.col("unidades_vendidas"), factor=100)
    return (
        _per_product_named(fact, product)
        .filter(F.col("unidades_vendidas") > 0)
        .select("stock_code", "nombre", "unidades_vendidas", "unidades_devueltas",
                rate.alias("tasa_devolucion_pct"))
        .orderBy(F.col("tasa_devolucion_pct").desc(), F.col("stock_code").asc())
        .limit(k)
    )


def products_to_review(fact: DataFrame, product: DataFrame, k: int = 15) -> DataFrame:
    """The k products with the highest returned share of gross revenue."""
    rate = rounded_ratio(F.col("revenue_devolucion"), F.col("revenue_bruto"), factor=100)
    return (
        _per_product_named(fact, product)
        .filter(F.col("revenue_bruto") > 0)
        .select("stock_code", "nombre", "categoria", "revenue_bruto", "revenue_devolucion",
                "revenue_neto", rate.alias("tasa_devolucion_revenue_pct"))
        .orderBy(F.col("tasa_devolucion_revenue_pct").desc(), F.col("revenue_bruto").desc(),
                 F.col("stock_code").asc())
        .limit(k)
    )


def _ticket_aggs(invoice_count: F.Column):
    return [
        invoice_count,
        F.count(F.lit(1)).alias("cantidad_lineas"),
        _money_sum("revenue_bruto").alias("_bruto"),
        F.count("revenue_bruto").alias("_n_bruto"),
    ]


def country_ticket(fact: DataFrame) -> DataFrame:
    """Sales per country: distinct invoices, lines, mean gross per line and
    per invoice.  Invoices count by number alone, whatever their source."""
    agg = fact.filter(F.col("tipo_linea") == SALE).groupBy("pais").agg(
        *_ticket_aggs(F.count_distinct("invoice_no").alias("cantidad_facturas")))
    return (
        agg.select(
            "pais", "cantidad_facturas", "cantidad_lineas",
            rounded_ratio(F.col("_bruto"), F.col("_n_bruto")).alias("ticket_promedio_por_linea"),
            rounded_ratio(F.col("_bruto"), F.col("cantidad_facturas")).alias("ticket_promedio_por_factura"),
        )
        .orderBy(F.col("cantidad_facturas").desc(), F.col("pais").asc())
    )


def approx_country_ticket(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """country_ticket with a HyperLogLog++ estimate of distinct invoices
    (relative standard deviation ``rsd``), for fact tables where an exact
    distinct count per country is too costly."""
    agg = fact.filter(F.col("tipo_linea") == SALE).groupBy("pais").agg(
        *_ticket_aggs(F.approx_count_distinct("invoice_no", rsd).cast("double").alias("cantidad_facturas_aprox")))
    return agg.select(
        "pais", "cantidad_facturas_aprox", "cantidad_lineas",
        rounded_ratio(F.col("_bruto"), F.col("_n_bruto")).alias("ticket_promedio_por_linea"),
        (F.col("_bruto").cast("double") / F.col("cantidad_facturas_aprox")).alias("ticket_promedio_por_factura_aprox"),
    ).orderBy(F.col("cantidad_facturas_aprox").desc(), F.col("pais").asc())


def guest_vs_identified(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales of guest against identified customers."""
    # customer_id is unique, so the guest is one row
    guest = customer.where(F.col("customer_id") == GUEST_CUSTOMER).select("cliente_id", "es_invitado")
    sales = (fact.filter(F.col("tipo_linea") == SALE).join(F.broadcast(guest), "cliente_id", "left")
             .withColumn("es_invitado", F.coalesce("es_invitado", F.lit(False))))
    agg = sales.groupBy("es_invitado").agg(
        *_ticket_aggs(F.count_distinct("invoice_no").alias("cantidad_facturas")),
        _money_sum("revenue_neto").alias("revenue_neto_total"))
    return agg.select(
        "es_invitado", "cantidad_facturas", "cantidad_lineas",
        rounded_ratio(F.col("_bruto"), F.col("_n_bruto")).alias("ticket_promedio_por_linea"),
        "revenue_neto_total",
    )


def _identified(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """The lines of customers who can be told apart."""
    guest = customer.where(F.col("customer_id") == GUEST_CUSTOMER).select("cliente_id")  # one row
    return fact.join(F.broadcast(guest), "cliente_id", "left_anti")


def cohort_retention(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month (cohorte) bought again each number of months later."""
    months = (_identified(fact, customer).where(F.col("tipo_linea") == SALE)
              .select("cliente_id", _month().alias("mes")).distinct()
              .withColumn("cohorte", F.min("mes").over(Window.partitionBy("cliente_id"))))
    apart = (F.year("mes") - F.year("cohorte")) * 12 + F.month("mes") - F.month("cohorte")
    counted = months.groupBy("cohorte", apart.alias("meses")).agg(F.count("*").alias("clientes"))
    # every customer of a cohort bought in its first month; one row per pair of months is left here
    size = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("cohorte"))
    return counted.withColumn("_size", size).select(
        "cohorte", "meses", "clientes", rounded_ratio(F.col("clientes"), F.col("_size"), factor=100).alias("retencion_pct"))


def match_returns_to_sales(fact: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier sale of that product.

    Guests can't be told apart, so their returns have no sale.  Sales and returns of a customer and product
    are read once in order of time; nothing is paired."""
    lines = ["cliente_id", "producto_id", "invoice_no", "cantidad", "precio_unitario", "fecha_utc", "fecha_dia"]
    known = _identified(fact, customer)
    returned = known.where(F.col("tipo_linea") == RETURN).select(*lines)
    sale = F.struct(F.col("invoice_no").alias("factura_venta"), F.col("fecha_utc").alias("fecha_venta"), "fecha_dia")
    sold = (known.where((F.col("tipo_linea") == SALE) & F.col("fecha_utc").isNotNull())
            .groupBy("cliente_id", "producto_id", "fecha_utc", "fecha_dia").agg(F.min("invoice_no").alias("invoice_no"))
            .select("cliente_id", "producto_id", "fecha_utc", sale.alias("venta")))
    in_time = (Window.partitionBy("cliente_id", "producto_id").orderBy("fecha_utc", F.col("venta").isNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (returned.withColumn("devuelta", F.lit(True)).unionByName(sold, allowMissingColumns=True)
               .withColumn("venta", F.last("venta", ignorenulls=True).over(in_time)).where("devuelta").drop("devuelta"))
    guests = (fact.where(F.col("tipo_linea") == RETURN).select(*lines)
              .join(F.broadcast(customer.where(F.col("customer_id") == GUEST_CUSTOMER).select("cliente_id", "customer_id")), "cliente_id"))
    return (matched.join(customer.select("cliente_id", "customer_id"), "cliente_id")
            .unionByName(guests, allowMissingColumns=True)
            .join(product.select("producto_id", "stock_code"), "producto_id")
            .select("invoice_no", "stock_code", "cantidad", "precio_unitario", "customer_id", "venta.factura_venta",
                    "venta.fecha_venta", F.datediff("fecha_dia", "venta.fecha_dia").alias("dias")))


def bought_together(fact: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """For each product the k others that share most sales invoices with it.

    An invoice is reduced to its set of products, which the catalogue bounds.  Each pair is made once and
    counted before the shuffle, so what is shuffled grows with the pairs of products, not with invoices.  Of the
    counted pairs only the first k of a product in each task move on."""
    baskets = (fact.where(F.col("tipo_linea") == SALE).groupBy("invoice_no")
               .agg(F.array_sort(F.collect_set("producto_id")).alias("products")))
    invoices = baskets.select(F.explode("products").alias("a")).groupBy("a").agg(F.count("*").alias("own"))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "a"))
             .select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n")))
    both = pairs.select("n", F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*", "n")
    code = lambda name, as_: product.select(F.col("producto_id").alias(name), F.col("stock_code").alias(as_))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.col("n").desc(), "otro_codigo"))
    best = both.join(code("b", "otro_codigo"), "b").withColumn("puesto", rank).where(F.col("puesto") <= k)
    return (best.join(invoices, "a").join(code("a", "stock_code"), "a")
            .select("stock_code", "puesto", "otro_codigo", F.col("n").alias("facturas_comunes"),
                    rounded_ratio(F.col("n"), F.col("own"), factor=100).alias("confianza_pct")))


def products_without_description(product: DataFrame) -> DataFrame:
    return (product.filter(F.col("nombre") == NO_DESCRIPTION)
            .select("stock_code", "nombre", "categoria").orderBy("stock_code"))


def product_count(product: DataFrame) -> DataFrame:
    return product.agg(F.count(F.lit(1)).alias("total_codigos_unicos"))


def _monthly_view(fact: DataFrame, documents: F.Column) -> DataFrame:
    return fact.groupBy(_month().alias("mes")).agg(
        _money_sum("revenue_bruto").alias("revenue_bruto"),
        _money_sum("revenue_devolucion").alias("revenue_devolucion"),
        _money_sum("revenue_neto").alias("revenue_neto"),
        documents,
        F.count(F.lit(1)).alias("cantidad_lineas"),
    )


def monthly_revenue_view(fact: DataFrame) -> DataFrame:
    """Monthly sums over all lines with distinct documents and lines.  Every
    stored fact has its product and customer, so the fact alone will do."""
    return _monthly_view(fact, F.count_distinct("invoice_no").alias("cantidad_documentos")).orderBy("mes")


def approx_monthly_documents(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    view = _monthly_view(fact, F.approx_count_distinct("invoice_no", rsd).cast("double")
                         .alias("cantidad_documentos_aprox"))
    return view.select("mes", "revenue_bruto", "revenue_devolucion", "revenue_neto",
                       "cantidad_documentos_aprox", "cantidad_lineas").orderBy("mes")


def invoice_rollup(fact: DataFrame) -> DataFrame:
    """Invoice-level metrics per (fuente, invoice_no)."""
    return fact.groupBy("fuente", "invoice_no").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("cantidad").cast("long").alias("unidades"),
        _money_sum("revenue_bruto").alias("revenue_bruto"),
        _money_sum("revenue_devolucion").alias("revenue_devolucion"),
        _money_sum("revenue_neto").alias("revenue_neto"),
        F.min("fecha_utc").alias("fecha_utc"),
    )


def reject_summary_by_source_reason(rejects: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored rejects per (fuente, motivo) and their share (%) of that
    source's deduplicated lines (its stored facts plus its rejects)."""
    per_source = (
        fact.select("fuente").unionByName(rejects.select("fuente"))
        .groupBy("fuente").agg(F.count(F.lit(1)).alias("_lines"))
    )
    per_reason = rejects.groupBy("fuente", "motivo").agg(F.count(F.lit(1)).alias("rechazos"))
    return per_reason.join(per_source, "fuente").select(
        "fuente", "motivo", "rechazos",
        rounded_ratio(F.col("rechazos"), F.col("_lines"), factor=100, out_type="decimal(10,2)")
        .alias("pct_de_fuente"),
    )


# ---------------------------------------------------------- reference SQL
# Each report stated in DuckDB SQL over the raw tables; after a full load the
# stored facts are the valid lines and the dimensions the built ones.

def _report_sql(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


def _ratio(num: str, den: str, **kw) -> str:
    from tillroll.functions.sqltext import ratio
    return ratio(num, den, **kw)


_PER_PRODUCT = """
per_product AS (
  SELECT f.stock_code, p.nombre_canonico AS nombre, p.categoria,
         CAST(sum(revenue_bruto) AS DECIMAL(28,2)) AS revenue_bruto,
         CAST(sum(revenue_devolucion) AS DECIMAL(28,2)) AS revenue_devolucion,
         CAST(sum(revenue_neto) AS DECIMAL(28,2)) AS revenue_neto,
         CAST(sum(CASE WHEN tipo_linea = 'VENTA' THEN cantidad ELSE 0 END) AS BIGINT) AS unidades_vendidas,
         CAST(sum(CASE WHEN tipo_linea = 'DEVOLUCION' THEN abs(cantidad) ELSE 0 END) AS BIGINT) AS unidades_devueltas
  FROM fact f JOIN product p USING (stock_code)
  GROUP BY 1, 2, 3)
"""

MONTHLY_NET_SALES_SQL = _report_sql("""
SELECT CAST(date_trunc('month', fecha_utc) AS DATE) AS mes,
       CAST(sum(revenue_bruto) AS DECIMAL(28,2)) AS revenue_bruto,
       CAST(sum(revenue_devolucion) AS DECIMAL(28,2)) AS revenue_devolucion,
       CAST(sum(revenue_neto) AS DECIMAL(28,2)) AS revenue_neto
FROM fact GROUP BY 1 ORDER BY 1
""")

CATEGORY_RETURNS_SQL = _report_sql(f""", {_PER_PRODUCT.strip()}
SELECT categoria, CAST(sum(revenue_bruto) AS DECIMAL(28,2)) AS revenue_bruto_total,
       CAST(sum(revenue_devolucion) AS DECIMAL(28,2)) AS revenue_devolucion_total,
       {_ratio('sum(revenue_devolucion)', 'sum(revenue_bruto)')} AS proporcion_devolucion_pct
FROM per_product GROUP BY categoria ORDER BY revenue_bruto_total DESC, categoria
""")

TOP_PRODUCTS_BY_NET_REVENUE_SQL = _report_sql(f""", {_PER_PRODUCT.strip()}
SELECT stock_code, nombre, revenue_neto AS revenue_neto_total FROM per_product
ORDER BY revenue_neto_total DESC, stock_code LIMIT 10
""")

TOP_PRODUCTS_BY_RETURN_RATE_SQL = _report_sql(f""", {_PER_PRODUCT.strip()}
SELECT stock_code, nombre, unidades_vendidas, unidades_devueltas,
       {_ratio('unidades_devueltas', 'unidades_vendidas')} AS tasa_devolucion_pct
FROM per_product WHERE unidades_vendidas > 0
ORDER BY tasa_devolucion_pct DESC, stock_code LIMIT 10
""")

PRODUCTS_TO_REVIEW_SQL = _report_sql(f""", {_PER_PRODUCT.strip()}
SELECT stock_code, nombre, categoria, revenue_bruto, revenue_devolucion, revenue_neto,
       {_ratio('revenue_devolucion', 'revenue_bruto')} AS tasa_devolucion_revenue_pct
FROM per_product WHERE revenue_bruto > 0
ORDER BY tasa_devolucion_revenue_pct DESC, revenue_bruto DESC, stock_code LIMIT 15
""")

COUNTRY_TICKET_SQL = _report_sql(f"""
SELECT pais, count(DISTINCT invoice_no) AS cantidad_facturas, count(*) AS cantidad_lineas,
       {_ratio('sum(revenue_bruto)', 'count(revenue_bruto)', factor=1)} AS ticket_promedio_por_linea,
       {_ratio('sum(revenue_bruto)', 'count(DISTINCT invoice_no)', factor=1)} AS ticket_promedio_por_factura
FROM fact WHERE tipo_linea = 'VENTA' GROUP BY pais ORDER BY cantidad_facturas DESC, pais
""")

GUEST_VS_IDENTIFIED_SQL = _report_sql(f"""
SELECT c.es_invitado, count(DISTINCT invoice_no) AS cantidad_facturas, count(*) AS cantidad_lineas,
       {_ratio('sum(revenue_bruto)', 'count(revenue_bruto)', factor=1)} AS ticket_promedio_por_linea,
       CAST(sum(revenue_neto) AS DECIMAL(28,2)) AS revenue_neto_total
FROM fact f JOIN customer c USING (customer_id) WHERE tipo_linea = 'VENTA' GROUP BY c.es_invitado
""")

COHORT_RETENTION_SQL = _report_sql(f""", bought AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', fecha_utc) AS DATE) AS mes
  FROM fact WHERE tipo_linea = 'VENTA' AND customer_id <> 'UNKNOWN'),
firsts AS (SELECT customer_id, min(mes) AS cohorte FROM bought GROUP BY 1),
sizes AS (SELECT cohorte, count(*) AS n FROM firsts GROUP BY 1)
SELECT cohorte, CAST(date_diff('month', cohorte, mes) AS INTEGER) AS meses, count(*) AS clientes,
       {_ratio('count(*)', 'any_value(n)')} AS retencion_pct
FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (cohorte) GROUP BY 1, 2
""")

MATCH_RETURNS_TO_SALES_SQL = _report_sql("""
SELECT r.invoice_no, r.stock_code, r.cantidad, r.precio_unitario, r.customer_id, s.invoice_no AS factura_venta,
       s.fecha_utc AS fecha_venta, CAST(date_diff('day', s.fecha_dia, r.fecha_dia) AS INTEGER) AS dias
FROM fact r LEFT JOIN fact s ON r.customer_id <> 'UNKNOWN' AND s.tipo_linea = 'VENTA' AND s.customer_id = r.customer_id
     AND s.stock_code = r.stock_code AND s.fecha_utc <= r.fecha_utc
WHERE r.tipo_linea = 'DEVOLUCION'
QUALIFY row_number() OVER (PARTITION BY r.natural_key ORDER BY s.fecha_utc DESC NULLS LAST, s.invoice_no) = 1
""")

BOUGHT_TOGETHER_SQL = _report_sql(f""", held AS (
  SELECT DISTINCT invoice_no, stock_code FROM fact WHERE tipo_linea = 'VENTA'),
sizes AS (SELECT stock_code, count(*) AS own FROM held GROUP BY 1),
pairs AS (
  SELECT a.stock_code, b.stock_code AS otro_codigo, count(*) AS n
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2)
SELECT stock_code, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, otro_codigo) AS INTEGER) AS puesto,
       otro_codigo, n AS facturas_comunes, {_ratio('n', 'own')} AS confianza_pct
FROM pairs JOIN sizes USING (stock_code) QUALIFY puesto <= 5
""")

PRODUCTS_WITHOUT_DESCRIPTION_SQL = _report_sql("""
SELECT stock_code, nombre_canonico AS nombre, categoria FROM product
WHERE nombre_canonico = 'SIN_DESCRIPCION' ORDER BY stock_code
""")

PRODUCT_COUNT_SQL = _report_sql("SELECT count(*) AS total_codigos_unicos FROM product")

MONTHLY_REVENUE_VIEW_SQL = _report_sql("""
SELECT CAST(date_trunc('month', fecha_utc) AS DATE) AS mes,
       CAST(sum(revenue_bruto) AS DECIMAL(28,2)) AS revenue_bruto,
       CAST(sum(revenue_devolucion) AS DECIMAL(28,2)) AS revenue_devolucion,
       CAST(sum(revenue_neto) AS DECIMAL(28,2)) AS revenue_neto,
       count(DISTINCT invoice_no) AS cantidad_documentos, count(*) AS cantidad_lineas
FROM fact GROUP BY 1 ORDER BY 1
""")

INVOICE_ROLLUP_SQL = _report_sql("""
SELECT fuente, invoice_no, count(*) AS lineas, CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(revenue_bruto) AS DECIMAL(28,2)) AS revenue_bruto,
       CAST(sum(revenue_devolucion) AS DECIMAL(28,2)) AS revenue_devolucion,
       CAST(sum(revenue_neto) AS DECIMAL(28,2)) AS revenue_neto, min(fecha_utc) AS fecha_utc
FROM fact GROUP BY fuente, invoice_no
""")

REJECT_SUMMARY_BY_SOURCE_REASON_SQL = _report_sql(f"""
SELECT r.fuente, r.motivo, count(*) AS rechazos,
       {_ratio('count(*)', 'any_value(d.n)', out='DECIMAL(10,2)')} AS pct_de_fuente
FROM rejected r JOIN (SELECT fuente, count(*) AS n FROM classified GROUP BY fuente) d USING (fuente)
GROUP BY r.fuente, r.motivo
""")
