"""The cleaning plan: raw sources to staged fact, rejects and dimensions.

Steps, in order:

1. conform both dialects and union them (history, then daily);
2. normalise product codes and parse invoice dates;
3. keep one line per (invoice_no, stock_code, quantity, unit_price),
   preferring history over daily -- repeats within a source collapse too;
4. resolve customers (guests become 'UNKNOWN') and classify each line as
   sale, return or adjustment by the sign of its quantity;
5. reject sales whose unit price is not positive (the only default rule);
6. compute exact per-line revenue and the idempotence key of valid lines;
7. derive the staged fact, the reject log and both dimensions.

The deduplicated, classified frame is the single fork point of the plan; a
run stores it once and derives all four staged tables from the stored lines,
which take far less room than cached rows would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import natural_key
from tillroll.functions.money import line_revenue
from tillroll.functions.parsing import (
    EDGE_WHITE_SPACE, is_guest, normalize_code, parse_timestamp, resolve_customer, strip_edges,
)
from tillroll.operators.dedup import keep_first_per_key, keep_first_per_key_together, nulls_last, rank_of
from tillroll.schemas import (
    ADJUSTMENT, GUEST_CUSTOMER, NO_CATEGORY, NO_DESCRIPTION, REJECT_NON_POSITIVE_SALE_PRICE,
    RETURN, SALE, SOURCE_DAILY, SOURCE_HISTORY, SOURCE_PRIORITY,
)
from tillroll.sources.raw import RawSources, conformed_lines
from tillroll.sources.staging import stage

LINES = "lineas"  # the staging table of cleaned lines
DEDUP_KEY = ("invoice_no", "stock_code", "quantity", "unit_price")

#: What follows from the other columns of a staged fact; the key alone is longer than most lines.
DERIVED = ("natural_key", "revenue_bruto", "revenue_devolucion", "revenue_neto")

PAYLOAD_KEYS = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
    "customer_id", "country", "fuente", "fecha_utc", "fecha_dia", "es_invitado", "tipo_linea",
)


def prepare_lines(conformed: DataFrame) -> DataFrame:
    """Normalise codes and parse dates of conformed lines."""
    fecha = parse_timestamp(F.col("invoice_date"))
    return (
        conformed
        .withColumn("stock_code", normalize_code(F.col("stock_code")))
        .withColumn("fecha_utc", fecha)
        .withColumn("fecha_dia", F.to_date(F.col("fecha_utc")))
    )


def source_rank(fuente: Column) -> Column:
    return rank_of(fuente, SOURCE_PRIORITY)


def dedup_order() -> list[Column]:
    """Which line of a dedup key survives: history first; ties go to the
    earliest date, then customer, country, description and raw date text,
    each with nulls last, so the choice never depends on input order."""
    parts = [source_rank(F.col("fuente"))]
    for c in ("fecha_utc", "customer_id", "country", "description", "invoice_date"):
        parts += nulls_last(F.col(c))
    return parts


def dedup_by_source_priority(prepared: DataFrame) -> DataFrame:
    """One line per dedup key; price compares by value, null equals null."""
    return keep_first_per_key(prepared, DEDUP_KEY, dedup_order())


def classify(c_quantity: Column) -> Column:
    return (F.when(c_quantity > 0, F.lit(SALE))
            .when(c_quantity < 0, F.lit(RETURN))
            .otherwise(F.lit(ADJUSTMENT)))


def reject_reason(tipo_linea: Column, unit_price: Column, min_price=None) -> Column:
    """Reason a line is quarantined, or null when it is valid.

    By default a sale is rejected when its price is not positive; with
    ``min_price`` a sale is rejected when its price is below it.  A null
    price is never rejected by this rule."""
    bad_price = unit_price <= 0 if min_price is None else unit_price < F.lit(min_price).cast("decimal(18,4)")
    return F.when((tipo_linea == SALE) & bad_price, F.lit(REJECT_NON_POSITIVE_SALE_PRICE))


def classified_lines(deduped: DataFrame, min_price=None, default_country: str | None = None,
                     rules=None) -> DataFrame:
    """Resolve customers, classify lines and mark rejects (``motivo``).

    ``rules`` enables the stricter quarantine rules of ``plans.rules`` (by
    number); by default only the sale-price rule applies."""
    out = (
        deduped
        .withColumn("customer_id", resolve_customer(F.col("customer_id")))
        .withColumn("es_invitado", is_guest(F.col("customer_id")))
        .withColumn("tipo_linea", classify(F.col("quantity")))
        .withColumn("motivo", reject_reason(F.col("tipo_linea"), F.col("unit_price"), min_price))
    )
    if rules:
        from tillroll.plans.rules import rule_reason
        out = out.withColumn("motivo", F.coalesce(rule_reason(rules), F.col("motivo")))
    if default_country is not None:
        out = out.withColumn("country", F.coalesce(F.col("country"), F.lit(default_country)))
    return out


def clean_lines(sources: RawSources, min_price=None, default_country: str | None = None,
                rules=None, dedup=keep_first_per_key) -> DataFrame:
    """Raw sources to deduplicated, classified lines with ``motivo``."""
    prepared = prepare_lines(conformed_lines(sources))
    deduped = dedup(prepared, DEDUP_KEY, dedup_order())
    return classified_lines(deduped, min_price, default_country, rules)


def valid_lines(classified: DataFrame) -> DataFrame:
    """Valid lines with revenue and natural key.  ``motivo`` being null is
    the test, so a line whose predicate is null is never lost."""
    gross, returned, net = line_revenue(F.col("quantity"), F.col("unit_price"), F.col("tipo_linea"))
    return (
        classified.filter(F.col("motivo").isNull())
        .withColumn("revenue_bruto", gross)
        .withColumn("revenue_devolucion", returned)
        .withColumn("revenue_neto", net)
        .withColumn("natural_key", natural_key(
            F.col("fuente"), F.col("invoice_no"), F.col("stock_code"), F.col("customer_id"),
            F.col("fecha_utc"), F.col("quantity"), F.col("unit_price")))
    )


def checked_lines(classified: DataFrame) -> DataFrame:
    """What the quality gate looks at, for facts and rejects alike, in one pass over the lines."""
    return classified.select(
        "tipo_linea", F.col("unit_price").alias("precio_unitario"), natural_key(
            F.col("fuente"), F.col("invoice_no"), F.col("stock_code"), F.col("customer_id"),
            F.col("fecha_utc"), F.col("quantity"), F.col("unit_price")).alias("natural_key"),
        "fecha_utc", "stock_code", F.col("motivo").isNotNull().alias("rechazada"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("motivo").isNotNull())


def project_fact(valid: DataFrame) -> DataFrame:
    """The staged fact: valid lines under the warehouse's column names."""
    return valid.select(
        "natural_key", "invoice_no", "stock_code", "customer_id", "fecha_utc", "fecha_dia",
        F.col("country").alias("pais"), F.col("quantity").alias("cantidad"),
        F.col("unit_price").alias("precio_unitario"),
        "revenue_bruto", "revenue_devolucion", "revenue_neto", "tipo_linea", "fuente",
    )


def with_derived(fact: DataFrame) -> DataFrame:
    """Facts with the columns of ``DERIVED``, worked out anew from the others."""
    gross, returned, net = line_revenue(F.col("cantidad"), F.col("precio_unitario"), F.col("tipo_linea"))
    key = natural_key(F.col("fuente"), F.col("invoice_no"), F.col("stock_code"), F.col("customer_id"),
                      F.col("fecha_utc"), F.col("cantidad"), F.col("precio_unitario"))
    return fact.withColumns(dict(zip(DERIVED, (key, gross, returned, net))))


def build_reject_log(rejected: DataFrame) -> DataFrame:
    """Rejected lines with their reason and the cleaned row as a JSON object
    of 13 string fields (JSON null where a value is missing)."""
    payload = F.to_json(
        F.struct(*[F.col(k).cast("string").alias(k) for k in PAYLOAD_KEYS]),
        {"ignoreNullFields": "false"},
    )
    return rejected.select("fuente", "invoice_no", "stock_code", "motivo",
                           payload.alias("payload_original"))


def build_product_dim(valid: DataFrame) -> DataFrame:
    """One row per code among valid lines.  The canonical name is the most
    frequent edge-stripped, non-empty description (case-sensitive; a tie goes
    to the smallest text), else 'SIN_DESCRIPCION'."""
    text = strip_edges(F.col("description"))
    text = F.when(text != "", text)
    counted = valid.groupBy("stock_code", text.alias("text")).agg(F.count("*").alias("n"))
    best = F.min(F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("rank"), "text")))
    return (
        counted.groupBy("stock_code").agg(best["text"].alias("nombre_canonico"))
        .select(
            "stock_code",
            F.coalesce(F.col("nombre_canonico"), F.lit(NO_DESCRIPTION)).alias("nombre_canonico"),
            F.lit(NO_CATEGORY).alias("categoria"),
            F.lit(True).alias("activo"),
        )
    )


def build_customer_dim(valid: DataFrame) -> DataFrame:
    """One row per resolved customer among valid lines.  The country is a
    non-null one, from history lines when there are any (then the smallest
    text), so a customer with one distinct country always gets it."""
    choice = F.min(F.struct(
        F.col("country").isNull().alias("missing"),
        source_rank(F.col("fuente")).alias("rank"),
        F.col("country").alias("country"),
    ))
    return (
        valid.select("customer_id", "fuente", "country").distinct().groupBy("customer_id")
        .agg(choice.alias("_c"))
        .select("customer_id", F.col("_c.country").alias("pais"),
                (F.col("customer_id") == GUEST_CUSTOMER).alias("es_invitado"))
    )


@dataclass
class StagedTables:
    """Outputs of the transform step, and its row counts."""

    product: DataFrame
    customer: DataFrame
    fact: DataFrame
    rejects: DataFrame
    counts: dict = field(default_factory=dict)


def transform(sources: RawSources, staging_dir: str | None = None, min_price=None,
              default_country: str | None = None, rules=None, amend=None) -> StagedTables:
    """Run the cleaning plan.  With ``staging_dir``, the four staged tables
    are written there (overwriting) and returned read back, with counts;
    without it they are returned as lazy frames and no counts.  ``amend``
    (lines -> lines) may change cleaned lines before anything is written."""
    # lines that are stored pack best with those of an invoice side by side
    classified = clean_lines(sources, min_price, default_country, rules,
                             keep_first_per_key if staging_dir is None else keep_first_per_key_together)
    if amend is not None:
        classified = amend(classified)
    if staging_dir is None:
        valid = valid_lines(classified)
        return StagedTables(
            product=build_product_dim(valid), customer=build_customer_dim(valid),
            fact=project_fact(valid), rejects=build_reject_log(rejected_lines(classified)),
        )
    classified = stage(classified, staging_dir, LINES)
    valid = valid_lines(classified)
    fact = stage(project_fact(valid), staging_dir, "fact_transacciones")
    rejects = stage(build_reject_log(rejected_lines(classified)), staging_dir, "log_rechazos")
    product = stage(build_product_dim(valid), staging_dir, "dim_producto")
    customer = stage(build_customer_dim(valid), staging_dir, "dim_cliente")
    read = sources.history.count() + sources.daily.count()
    valid_n, rejected_n = fact.count(), rejects.count()
    counts = {
        "filas_leidas": read,
        "duplicados": read - valid_n - rejected_n,
        "filas_validas": valid_n,
        "filas_rechazadas": rejected_n,
    }
    return StagedTables(product=product, customer=customer, fact=fact, rejects=rejects, counts=counts)


def source_overlap(prepared: DataFrame) -> DataFrame:
    """Rows dropped by deduplication per (own source, survivor's source).

    Per key, the survivor comes from the best-ranked source present; every
    other row of the key is dropped (a repeat within one source counts with
    that source on both sides)."""
    per_key = prepared.groupBy(*DEDUP_KEY).agg(
        F.count_if(F.col("fuente") == SOURCE_HISTORY).alias("n_hist"),
        F.count_if(F.col("fuente") != SOURCE_HISTORY).alias("n_other"),
    )
    surv = F.when(F.col("n_hist") > 0, F.lit(SOURCE_HISTORY)).otherwise(F.lit(SOURCE_DAILY))
    hist_dropped = F.when(surv == SOURCE_HISTORY, F.col("n_hist") - 1).otherwise(F.col("n_hist"))
    other_dropped = F.when(surv == SOURCE_HISTORY, F.col("n_other")).otherwise(F.col("n_other") - 1)
    exploded = per_key.select(
        surv.alias("fuente_superviviente"),
        F.explode(F.array(
            F.struct(F.lit(SOURCE_HISTORY).alias("f"), hist_dropped.alias("n")),
            F.struct(F.lit(SOURCE_PRIORITY[1]).alias("f"), other_dropped.alias("n")),
        )).alias("d"),
    )
    return (
        exploded.filter(F.col("d.n") > 0)
        .groupBy(F.col("d.f").alias("fuente_descartada"), "fuente_superviviente")
        .agg(F.sum("d.n").cast("long").alias("filas"))
    )


# ---------------------------------------------------------- reference SQL
# The cleaning rules as DuckDB SQL over the raw tables, used by tests to
# check the jobs.  ``CLEAN_LINES_SQL`` is a chain of common table
# expressions ending in ``classified``, ``valid`` and ``rejected``.

def _conform_sql(table: str, inv: str, price: str, cust: str, fuente: str) -> str:
    from tillroll.functions.sqltext import parsed_int, parsed_price
    return (f"SELECT {inv} AS invoice_no, stockcode AS stock_code, description, {parsed_int('quantity')} AS quantity, "
            f"invoicedate AS invoice_date, {parsed_price(price)} AS unit_price, {cust} AS customer_id, country, "
            f"'{fuente}' AS fuente FROM {table}")


def _clean_lines_sql() -> str:
    from tillroll.functions.sqltext import normalized_code, parsed_timestamp
    conformed = " UNION ALL ".join([
        _conform_sql("history_lines_2009", "invoice", "price", "customer_id", "historico"),
        _conform_sql("history_lines_2010", "invoice", "price", "customer_id", "historico"),
        _conform_sql("daily_lines", "invoiceno", "unitprice", "customerid", "transacciones_diarias"),
    ])
    return f"""
conformed AS ({conformed}),
prepared AS (
  SELECT invoice_no, {normalized_code('stock_code')} AS stock_code, description, quantity, invoice_date,
         unit_price, customer_id, country, fuente, {parsed_timestamp('invoice_date')} AS fecha_utc
  FROM conformed),
ranked AS (
  SELECT *, CAST(fecha_utc AS DATE) AS fecha_dia,
         row_number() OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price
                            ORDER BY CASE WHEN fuente = 'historico' THEN 0 ELSE 1 END,
                                     fecha_utc NULLS LAST, customer_id NULLS LAST, country NULLS LAST,
                                     description NULLS LAST, invoice_date NULLS LAST) AS rn,
         count(*) FILTER (WHERE fuente = 'historico') OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price) AS n_hist
  FROM prepared),
deduped AS (SELECT * EXCLUDE (rn, n_hist) FROM ranked WHERE rn = 1),
classified AS (
  SELECT invoice_no, stock_code, quantity, unit_price, description, invoice_date, country, fuente,
         fecha_utc, fecha_dia, customer_raw,
         CASE WHEN customer_raw IS NULL THEN 'UNKNOWN'
              ELSE CAST(trunc(CAST(trim(customer_raw) AS DECIMAL(38,6))) AS HUGEINT)::VARCHAR END AS customer_id,
         customer_raw IS NULL AS es_invitado,
         CASE WHEN quantity > 0 THEN 'VENTA' WHEN quantity < 0 THEN 'DEVOLUCION' ELSE 'AJUSTE' END AS tipo_linea,
         CASE WHEN quantity > 0 AND unit_price <= 0 THEN 'precio_unitario_no_positivo_en_venta' END AS motivo
  FROM (SELECT * EXCLUDE (customer_id), customer_id AS customer_raw FROM deduped)),
valid AS (
  SELECT *,
    CAST(CASE WHEN tipo_linea = 'VENTA' THEN round(quantity * unit_price, 2) ELSE 0 END AS DECIMAL(18,2)) AS revenue_bruto,
    CAST(CASE WHEN tipo_linea = 'DEVOLUCION' THEN round(abs(quantity) * unit_price, 2) ELSE 0 END AS DECIMAL(18,2)) AS revenue_devolucion,
    concat_ws('|', fuente, coalesce(invoice_no, 'NULL'), coalesce(stock_code, 'NULL'), customer_id,
      coalesce(strftime(fecha_utc, '%Y-%m-%d %H:%M:%S') || '+00:00', 'NULL'), coalesce(quantity::VARCHAR, 'NULL'),
      coalesce(CASE WHEN right(regexp_replace(unit_price::VARCHAR, '0+$', ''), 1) = '.'
                    THEN regexp_replace(unit_price::VARCHAR, '0+$', '') || '0'
                    ELSE regexp_replace(unit_price::VARCHAR, '0+$', '') END, 'NULL')) AS natural_key
  FROM classified WHERE motivo IS NULL),
rejected AS (SELECT * FROM classified WHERE motivo IS NOT NULL),
fact AS (
  SELECT natural_key, invoice_no, stock_code, customer_id, fecha_utc, fecha_dia, country AS pais,
         quantity AS cantidad, unit_price AS precio_unitario, revenue_bruto, revenue_devolucion,
         CAST(revenue_bruto - revenue_devolucion AS DECIMAL(18,2)) AS revenue_neto, tipo_linea, fuente
  FROM valid),
product AS (
  SELECT stock_code, coalesce(max(d) FILTER (WHERE r = 1), 'SIN_DESCRIPCION') AS nombre_canonico,
         'SIN_CATEGORIA' AS categoria, true AS activo
  FROM (SELECT stock_code, d, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC NULLS LAST, d) AS r
        FROM (SELECT stock_code, d, count(d) AS n
              FROM (SELECT stock_code, nullif(regexp_replace(description, '{EDGE_WHITE_SPACE}', '', 'g'), '') AS d FROM valid)
              GROUP BY stock_code, d))
  GROUP BY stock_code),
customer AS (
  SELECT customer_id, arg_min(country, (country IS NULL, CASE WHEN fuente = 'historico' THEN 0 ELSE 1 END, country)) AS pais,
         customer_id = 'UNKNOWN' AS es_invitado
  FROM valid GROUP BY customer_id)
"""


CLEAN_LINES_SQL = _clean_lines_sql()


def with_clean(select: str) -> str:
    """A query over the cleaning chain's tables."""
    return f"WITH {CLEAN_LINES_SQL} {select}"


CONFORM_SCHEMA_SQL = with_clean("SELECT * FROM conformed")
NORMALIZE_STOCK_CODE_SQL = with_clean(
    "SELECT DISTINCT stock_code AS raw_code, upper(regexp_replace(stock_code, "
    f"'{EDGE_WHITE_SPACE}', '', 'g')) AS stock_code FROM conformed")
UNION_SOURCES_SQL = with_clean("SELECT fuente, count(*) AS filas_leidas FROM conformed GROUP BY fuente")
DEDUP_BY_SOURCE_PRIORITY_SQL = with_clean(
    "SELECT invoice_no, stock_code, quantity, unit_price, description, invoice_date, customer_id, country, "
    "fuente, fecha_utc, fecha_dia FROM deduped")
CLASSIFY_LINES_SQL = with_clean("SELECT tipo_linea, count(*) AS lineas FROM classified GROUP BY tipo_linea")
SPLIT_REJECTS_SQL = with_clean(
    "SELECT invoice_no, stock_code, quantity, unit_price, fuente, tipo_linea, motivo FROM classified")
COMPUTE_REVENUE_SQL = with_clean(
    "SELECT invoice_no, stock_code, quantity, unit_price, tipo_linea, revenue_bruto, revenue_devolucion, "
    "CAST(revenue_bruto - revenue_devolucion AS DECIMAL(18,2)) AS revenue_neto FROM valid")
BUILD_NATURAL_KEY_SQL = with_clean("SELECT invoice_no, stock_code, quantity, unit_price, natural_key FROM valid")
PROJECT_FACT_SQL = with_clean("SELECT * FROM fact")
BUILD_PRODUCT_DIM_SQL = with_clean("SELECT * FROM product")
BUILD_CUSTOMER_DIM_SQL = with_clean("SELECT * FROM customer")
SOURCE_OVERLAP_SQL = with_clean("""
SELECT fuente_descartada, fuente_superviviente,
       sum(n - CASE WHEN fuente_descartada = fuente_superviviente THEN 1 ELSE 0 END) AS filas
FROM (SELECT p.fuente AS fuente_descartada, d.fuente AS fuente_superviviente, count(*) AS n
      FROM prepared p
      JOIN deduped d ON p.invoice_no IS NOT DISTINCT FROM d.invoice_no
        AND p.stock_code IS NOT DISTINCT FROM d.stock_code
        AND p.quantity IS NOT DISTINCT FROM d.quantity AND p.unit_price IS NOT DISTINCT FROM d.unit_price
      GROUP BY p.invoice_no, p.stock_code, p.quantity, p.unit_price, p.fuente, d.fuente)
GROUP BY 1, 2
HAVING sum(n - CASE WHEN fuente_descartada = fuente_superviviente THEN 1 ELSE 0 END) > 0
""")
