"""Data-quality checks on the staged tables and the warehouse constraints.

The gate's checks are aggregate expressions evaluated together in one pass
over the staged fact (plus a count of the rejects); only the resulting
handful of numbers reaches the driver, which raises once, naming every
failed check, before anything is loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio
from tillroll.schemas import AUDIT_ERROR, AUDIT_OK, LENGTH_LIMITS, LINE_TYPES, SALE

REJECT_RATE_WARNING = 0.10


class QualityGateError(RuntimeError):
    """One or more blocking checks failed; the load must not start."""


def surplus_keys(key: Column) -> Column:
    """Rows minus distinct key values, where a null key counts as a value."""
    distinct = F.count_distinct(key) + F.max(F.when(key.isNull(), 1).otherwise(0))
    return F.count(F.lit(1)) - F.coalesce(distinct, F.lit(0))


def sale_price_violations(fact: DataFrame) -> Column:
    return F.count_if((F.col("tipo_linea") == SALE) & (F.col("precio_unitario") <= 0))


def null_date_violations() -> Column:
    return F.count_if(F.col("fecha_utc").isNull())


def empty_code_violations() -> Column:
    return F.count_if(F.col("stock_code").isNull() | (F.col("stock_code") == ""))


def check_sale_prices(fact: DataFrame) -> DataFrame:
    return _one_check(fact, sale_price_violations(fact), "ventas_precio_no_positivo")


def check_unique_key(fact: DataFrame) -> DataFrame:
    return _one_check(fact, surplus_keys(F.col("natural_key")), "claves_repetidas")


def check_null_dates(fact: DataFrame) -> DataFrame:
    return _one_check(fact, null_date_violations(), "fechas_nulas")


def check_empty_codes(fact: DataFrame) -> DataFrame:
    return _one_check(fact, empty_code_violations(), "codigos_vacios")


def _one_check(fact: DataFrame, measure: Column, name: str) -> DataFrame:
    return fact.agg(measure.cast("long").alias(name)).select(
        name, (F.col(name) > 0).alias("bloquea"))


def reject_rate_expr(facts: Column, rejects: Column) -> Column:
    """rejects / (facts + rejects) rounded half up to 4 places; 0 when empty."""
    return F.coalesce(
        rounded_ratio(rejects, facts + rejects, places=4, out_type="decimal(10,4)"),
        F.lit(0).cast("decimal(10,4)"))


def staged_lines(fact: DataFrame, rejects: DataFrame) -> DataFrame:
    """Staged facts and rejects in one frame, told apart by ``rechazada``."""
    f = fact.select("tipo_linea", "precio_unitario", "natural_key", "fecha_utc", "stock_code", F.lit(False).alias("rechazada"))
    return f.unionByName(rejects.select(F.lit(True).alias("rechazada")), allowMissingColumns=True)


def reject_rate(lines: DataFrame) -> DataFrame:
    """Warning metric: share of rejected lines; warns strictly above 10%."""
    counts = lines.agg(
        F.count_if(~F.col("rechazada")).alias("filas_validadas"),
        F.count_if("rechazada").alias("filas_rechazadas"),
    )
    total = F.col("filas_validadas") + F.col("filas_rechazadas")
    return counts.select(
        "filas_validadas", "filas_rechazadas",
        reject_rate_expr(F.col("filas_validadas"), F.col("filas_rechazadas")).alias("tasa_rechazo"),
        # strictly above 10%, compared exactly: 10 x rejects > total
        (F.col("filas_rechazadas") * 10 > total).alias("advertencia"),
    )


GATE_CHECKS = ("precio_venta", "clave_unica", "fecha_nula", "codigo_vacio", "tasa_rechazo")


def all_differ(rows: DataFrame, key: Column) -> bool:
    """Whether no two rows can share a key, judged by 64-bit hashes, which are a small part of a long key.

    False may also mean that different keys share a hash, or that keys are missing."""
    return rows.groupBy(F.xxhash64(key)).count().where("count > 1").isEmpty()


def gate_report(lines: DataFrame, keys_differ: bool = False) -> DataFrame:
    """One row per check: chequeo, valor, falla, estado (OK on every row if
    nothing blocks, else ERROR).  The reject rate never fails.  All checks
    come from one aggregate over facts and rejects.  With ``keys_differ``,
    keys are known to be unique and aren't counted."""
    is_fact, key = ~F.col("rechazada"), F.col("natural_key")
    measures = lines.agg(
        F.count_if(is_fact & (F.col("tipo_linea") == SALE) & (F.col("precio_unitario") <= 0)).alias("precio_venta"),
        F.count_if(is_fact & F.col("fecha_utc").isNull()).alias("fecha_nula"),
        F.count_if(is_fact & (F.col("stock_code").isNull() | (F.col("stock_code") == ""))).alias("codigo_vacio"),
        F.count_if(is_fact).alias("_facts"),
        F.count_if(~is_fact).alias("_rejects"),
        (F.lit(0) if keys_differ else F.count_if(is_fact) - F.count_distinct(F.when(is_fact, key))
         - F.coalesce(F.max((is_fact & key.isNull()).cast("int")), F.lit(0))).alias("clave_unica"),
    )
    rate = reject_rate_expr(F.col("_facts"), F.col("_rejects"))
    rows = F.array(
        *[F.struct(F.lit(n).alias("chequeo"), F.col(n).cast("decimal(20,4)").alias("valor"),
                   (F.col(n) > 0).alias("falla")) for n in GATE_CHECKS[:-1]],
        F.struct(F.lit("tasa_rechazo").alias("chequeo"), rate.cast("decimal(20,4)").alias("valor"),
                 F.lit(False).alias("falla")),
    )
    any_fail = F.greatest(*GATE_CHECKS[:-1]) > 0
    state = F.when(any_fail, F.lit(AUDIT_ERROR)).otherwise(F.lit(AUDIT_OK))
    return measures.select(F.explode(rows).alias("c"), state.alias("estado")).select("c.*", "estado")


@dataclass
class GateResult:
    report: list
    filas_validadas: int
    filas_rechazadas: int
    tasa_rechazo: float
    advertencia: bool

    @property
    def failures(self) -> list[str]:
        return [r["chequeo"] for r in self.report if r["falla"]]


def run_gate(fact: DataFrame, rejects: DataFrame, logger=None) -> GateResult:
    """Evaluate every check, warn on a high reject rate and raise one
    QualityGateError naming all failed checks."""
    keys_differ = all_differ(fact, F.col("natural_key"))
    report = gate_report(staged_lines(fact, rejects), keys_differ).collect()  # five rows
    facts = fact.count()
    rej = rejects.count()
    rate = next(float(r["valor"]) for r in report if r["chequeo"] == "tasa_rechazo")
    result = GateResult(report=[r.asDict() for r in report], filas_validadas=facts,
                        filas_rechazadas=rej, tasa_rechazo=rate,
                        advertencia=rej * 10 > facts + rej)
    if result.advertencia and logger is not None:
        logger(f"reject rate {rate:.4f} is above {REJECT_RATE_WARNING:.2f}")
    if result.failures:
        detail = ", ".join(f"{r['chequeo']}={r['valor']}" for r in result.report if r["falla"])
        raise QualityGateError(f"quality gate failed: {detail}")
    return result


# ---------------------------------------------------------------- constraints

FACT_NOT_NULL = ("natural_key", "invoice_no", "fecha_utc", "fecha_dia", "pais", "cantidad",
                 "precio_unitario", "revenue_bruto", "revenue_devolucion", "revenue_neto",
                 "tipo_linea", "fuente")


class ConstraintViolation(RuntimeError):
    """A warehouse table breaks a constraint; the run must not publish."""


def missing_value() -> Column:
    """Whether a fact lacks a value that it must have."""
    out = F.lit(False)
    for c in FACT_NOT_NULL:
        out = out | F.col(c).isNull()
    return out


def faulty_line() -> Column:
    """Whether a staged fact breaks a gate check or a constraint by itself."""
    return (missing_value() | F.col("stock_code").isNull() | (F.col("stock_code") == "") | F.col("customer_id").isNull()
            | (F.col("precio_unitario") < 0) | ((F.col("tipo_linea") == SALE) & (F.col("precio_unitario") <= 0))
            | ~F.col("tipo_linea").isin(*LINE_TYPES) | _too_long("fact_transacciones")
            | _too_long("dim_producto", ("stock_code",)) | _too_long("dim_cliente", ("customer_id",)))


def _too_long(table: str, columns=None) -> Column:
    limits = LENGTH_LIMITS[table]
    names = columns or limits.keys()
    cond = F.lit(False)
    for c in names:
        cond = cond | F.coalesce(F.length(F.col(c)) > limits[c], F.lit(False))
    return cond


def constraint_report(product: DataFrame, customer: DataFrame, fact: DataFrame,
                      rejects: DataFrame, keys_checked: bool = False) -> DataFrame:
    """One row per rule over the staged tables: regla, violaciones, bloquea.

    With ``keys_checked`` natural keys aren't counted again, as when the gate has just found them all different.

    Facts without a code or customer are never loaded, so they break no rule."""
    fact = fact.where(F.col("stock_code").isNotNull() & F.col("customer_id").isNotNull())

    def rule(df: DataFrame, name: str, measure: Column) -> DataFrame:
        return df.agg(F.lit(name).alias("regla"), measure.cast("long").alias("violaciones"))

    def without(name: str, dimension: DataFrame, key: str) -> DataFrame:
        lines = fact.groupBy(key).agg(F.count("*").alias("n"))  # a frequent key is one row from here on
        return rule(lines.join(dimension.select(key), key, "left_anti"), name, F.coalesce(F.sum("n"), F.lit(0)))

    fact_rules = fact.agg(
        F.count_if(missing_value()).alias("fact_no_nulos"),
        F.count_if(F.col("precio_unitario") < 0).alias("fact_precio_no_negativo"),
        F.count_if(~F.col("tipo_linea").isin(*LINE_TYPES)).alias("fact_tipo_linea"),
        F.count_if(_too_long("fact_transacciones", ("invoice_no", "pais", "tipo_linea"))).alias("fact_longitudes"),
        (F.lit(0) if keys_checked else surplus_keys(F.col("natural_key"))).alias("fact_clave_unica"),
    )
    parts = [
        fact_rules.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("regla"), F.col(r).cast("long").alias("violaciones"))
            for r in ("fact_no_nulos", "fact_precio_no_negativo", "fact_tipo_linea", "fact_longitudes", "fact_clave_unica")
        ])).alias("r")).select("r.*"),
        without("fact_fk_producto", product, "stock_code"),
        without("fact_fk_cliente", customer, "customer_id"),
        rule(product, "producto_codigo",
             F.count_if(_too_long("dim_producto", ("stock_code",))) + surplus_keys(F.col("stock_code"))),
        rule(customer, "cliente_codigo",
             F.count_if(_too_long("dim_cliente", ("customer_id",))) + surplus_keys(F.col("customer_id"))),
        rule(rejects, "rechazo_longitudes", F.count_if(_too_long("log_rechazos"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("bloquea", F.col("violaciones") > 0)


def enforce_constraints(product, customer, fact, rejects, keys_checked: bool = False) -> list:
    report = [r.asDict() for r in constraint_report(product, customer, fact, rejects, keys_checked).collect()]
    failed = [r for r in report if r["bloquea"]]
    if failed:
        detail = ", ".join(f"{r['regla']}={r['violaciones']}" for r in failed)
        raise ConstraintViolation(f"warehouse constraints violated: {detail}")
    return report


# ---------------------------------------------------------- reference SQL
# The checks over the staged tables of the raw sources, in DuckDB SQL.

def _check_sql(select: str) -> str:
    from tillroll.plans.clean import with_clean
    return with_clean(select)


def _rate_sql() -> str:
    from tillroll.functions.sqltext import ratio
    return ratio("r", "f + r", places=4, factor=1, out="DECIMAL(10,4)")


CHECK_SALE_PRICES_SQL = _check_sql("""
SELECT count(*) FILTER (WHERE tipo_linea = 'VENTA' AND precio_unitario <= 0) AS ventas_precio_no_positivo,
       count(*) FILTER (WHERE tipo_linea = 'VENTA' AND precio_unitario <= 0) > 0 AS bloquea FROM fact""")
CHECK_UNIQUE_KEY_SQL = _check_sql("""
SELECT count(*) - count(DISTINCT natural_key) - (CASE WHEN count(*) FILTER (WHERE natural_key IS NULL) > 0 THEN 1 ELSE 0 END) AS claves_repetidas,
       count(*) - count(DISTINCT natural_key) - (CASE WHEN count(*) FILTER (WHERE natural_key IS NULL) > 0 THEN 1 ELSE 0 END) > 0 AS bloquea
FROM fact""")
CHECK_NULL_DATES_SQL = _check_sql("""
SELECT count(*) FILTER (WHERE fecha_utc IS NULL) AS fechas_nulas,
       count(*) FILTER (WHERE fecha_utc IS NULL) > 0 AS bloquea FROM fact""")
CHECK_EMPTY_CODES_SQL = _check_sql("""
SELECT count(*) FILTER (WHERE stock_code IS NULL OR stock_code = '') AS codigos_vacios,
       count(*) FILTER (WHERE stock_code IS NULL OR stock_code = '') > 0 AS bloquea FROM fact""")
REJECT_RATE_SQL = _check_sql(f"""
SELECT f AS filas_validadas, r AS filas_rechazadas, coalesce({_rate_sql()}, 0) AS tasa_rechazo,
       r * 10 > f + r AS advertencia
FROM (SELECT (SELECT count(*) FROM fact) AS f, (SELECT count(*) FROM rejected) AS r)""")
