"""Profiling of raw sources before they are loaded.

Sources are profiled in their raw dialect: ``transacciones_diarias`` is the
daily export and ``historico`` both history files together, repeats kept.
Each profile is a distributed aggregate returning a DataFrame with one row
per source (or per source and column); the metrics that share a scan are
fused into one aggregate, and example values are the smallest distinct
values, taken with a bounded top-k rather than by collecting a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio
from tillroll.functions.parsing import parse_int, parse_price, parse_timestamp
from tillroll.sources.raw import RawSources

# Role of a column and the word its lower-cased name must contain.
ROLE_WORDS = (
    ("cantidad", "quantity"), ("precio", "price"), ("codigo", "code"),
    ("descripcion", "description"), ("cliente", "customer"), ("fecha", "date"),
    ("pais", "country"),
)


def _sources(sources: RawSources) -> list[tuple[str, DataFrame]]:
    return [(fuente, df) for fuente, (_, df) in sources.by_fuente().items()]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def find_roles(columns: list[str]) -> dict[str, str | None]:
    """Each role's column: the first, in column order, whose lower-cased
    name contains the role's word; None when no column does."""
    return {role: next((c for c in columns if word in c.lower()), None) for role, word in ROLE_WORDS}


def _pct(n: Column, rows: Column) -> Column:
    return rounded_ratio(n, rows, places=2, factor=100, out_type="decimal(10,2)")


def profile_shape(sources: RawSources) -> DataFrame:
    frames = []
    for fuente, df in _sources(sources):
        rows = df.agg(F.count(F.lit(1)).alias("filas"))
        cols = F.array(*[F.struct(F.lit(f.name).alias("columna"), F.lit(f.dataType.simpleString()).alias("tipo"))
                         for f in df.schema.fields])
        frames.append(rows.select(F.lit(fuente).alias("fuente"), F.explode(cols).alias("c"), "filas",
                                  F.lit(len(df.columns)).alias("columnas"))
                      .select("fuente", "c.columna", "c.tipo", "filas", "columnas"))
    return _union(frames)


def profile_nulls(sources: RawSources) -> DataFrame:
    frames = []
    for fuente, df in _sources(sources):
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        cols = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast("long").alias("nulos"))
                         for c in df.columns])
        frames.append(agg.select(F.lit(fuente).alias("fuente"), F.explode(cols).alias("c"))
                      .select("fuente", "c.columna", "c.nulos"))
    return _union(frames)


def profile_duplicates(sources: RawSources) -> DataFrame:
    """Rows that exactly repeat an earlier row (null equals null).  Grouping
    combines map-side, so a heavily repeated row never piles up in one task."""
    frames = []
    for fuente, df in _sources(sources):
        frames.append(df.groupBy(*df.columns).count()
                      .agg(F.sum(F.col("count") - 1).cast("long").alias("duplicados"))
                      .select(F.lit(fuente).alias("fuente"),
                              F.coalesce("duplicados", F.lit(0)).alias("duplicados")))
    return _union(frames)


def profile_source(sources: RawSources) -> DataFrame:
    spark = sources.daily.sparkSession
    rows = []
    for fuente, df in _sources(sources):
        for role, col in find_roles(df.columns).items():
            rows.append((fuente, role, col))
    return spark.createDataFrame(rows, "fuente string, rol string, columna string")


def _role_frame(sources: RawSources, role: str, build) -> DataFrame:
    frames = []
    for fuente, df in _sources(sources):
        col = find_roles(df.columns)[role]
        frames.append(build(fuente, df, F.col(col) if col else None))
    return _union(frames)


def _numeric_profile(sources: RawSources, role: str, parse, value_type: str) -> DataFrame:
    def build(fuente, df, c):
        v = parse(c) if c is not None else F.lit(None).cast(value_type)
        agg = df.agg(F.count_if(v <= 0).alias("no_positivos"), F.count(F.lit(1)).alias("_rows"),
                     F.min(v).alias("minimo"), F.max(v).alias("maximo"))
        nulls = c is None
        return agg.select(
            F.lit(fuente).alias("fuente"),
            (F.lit(None).cast("long") if nulls else F.col("no_positivos").cast("long")).alias("no_positivos"),
            (F.lit(None).cast("decimal(10,2)") if nulls else _pct(F.col("no_positivos"), F.col("_rows")))
            .alias("pct_no_positivos"),
            F.col("minimo").cast(value_type).alias("minimo"), F.col("maximo").cast(value_type).alias("maximo"))
    return _role_frame(sources, role, build)


def profile_quantity(sources: RawSources) -> DataFrame:
    return _numeric_profile(sources, "cantidad", parse_int, "int")


def profile_price(sources: RawSources) -> DataFrame:
    return _numeric_profile(sources, "precio", parse_price, "decimal(18,4)")


def _examples(df: DataFrame, c: Column, n: int) -> DataFrame:
    """The n smallest distinct non-null values as one array (a bounded
    top-k: each partition keeps at most n candidates)."""
    top = df.select(c.alias("v")).filter(F.col("v").isNotNull()).distinct().orderBy("v").limit(n)
    return top.agg(F.sort_array(F.collect_list("v")).alias("ejemplos"))


def profile_codes(sources: RawSources) -> DataFrame:
    def build(fuente, df, c):
        metrics = df.agg(
            F.count_distinct(c).alias("codigos_distintos"),
            F.count_if(c.rlike("^[A-Za-z]")).alias("filas_con_letra"),
            F.count(F.lit(1)).alias("_rows"),
        )
        return (metrics.withColumn("_k", F.lit(1))
                .join(_examples(df, c, 10).withColumn("_k", F.lit(1)), "_k")  # one row each
                .select(F.lit(fuente).alias("fuente"), F.col("codigos_distintos").cast("long"),
                        F.col("filas_con_letra").cast("long"),
                        _pct(F.col("filas_con_letra"), F.col("_rows")).alias("pct_con_letra"), "ejemplos"))
    return _role_frame(sources, "codigo", build)


def profile_description_variants(sources: RawSources) -> DataFrame:
    frames = []
    for fuente, df in _sources(sources):
        roles = find_roles(df.columns)
        code, desc = F.col(roles["codigo"]), F.col(roles["descripcion"])
        pairs = df.select(code.alias("stockcode"), desc.alias("d")).filter(F.col("d").isNotNull()).distinct()
        frames.append(
            pairs.groupBy("stockcode")
            .agg(F.count(F.lit(1)).alias("variantes"), F.sort_array(F.collect_list("d")).alias("descripciones"))
            .filter(F.col("variantes") > 1)
            .select(F.lit(fuente).alias("fuente"), "stockcode", "variantes", "descripciones"))
    return _union(frames)


def profile_missing_customers(sources: RawSources) -> DataFrame:
    def build(fuente, df, c):
        agg = df.agg(F.count_if(c.isNull()).alias("sin_cliente"), F.count(F.lit(1)).alias("_rows"))
        return agg.select(F.lit(fuente).alias("fuente"), F.col("sin_cliente").cast("long"),
                          _pct(F.col("sin_cliente"), F.col("_rows")).alias("pct_sin_cliente"))
    return _role_frame(sources, "cliente", build)


def profile_dates(sources: RawSources) -> DataFrame:
    def build(fuente, df, c):
        ts = parse_timestamp(c)
        raw_type = df.schema[find_roles(df.columns)["fecha"]].dataType.simpleString()
        agg = df.agg(F.min(ts).alias("minimo"), F.max(ts).alias("maximo"),
                     F.count_if(ts.isNull()).alias("no_parseadas"))
        return (agg.withColumn("_k", F.lit(1))
                .join(_examples(df, c, 5).withColumn("_k", F.lit(1)), "_k")  # one row each
                .select(F.lit(fuente).alias("fuente"), F.lit(raw_type).alias("tipo_crudo"), "minimo", "maximo",
                        F.col("no_parseadas").cast("long"), "ejemplos"))
    return _role_frame(sources, "fecha", build)


def profile_countries(sources: RawSources, k: int = 5) -> DataFrame:
    frames = []
    for fuente, df in _sources(sources):
        c = F.col(find_roles(df.columns)["pais"])
        per_country = df.filter(c.isNotNull()).groupBy(c.alias("country")).agg(F.count(F.lit(1)).alias("filas"))
        top = per_country.orderBy(F.col("filas").desc(), "country").limit(k).agg(
            F.sort_array(F.collect_list(F.struct((-F.col("filas")).alias("n"), "country"))).alias("top"))
        distinct = per_country.agg(F.count("*").alias("paises_distintos"))
        frames.append(top.withColumn("_k", F.lit(1)).join(distinct.withColumn("_k", F.lit(1)), "_k")  # one row each
                      .select(F.posexplode("top").alias("at", "c"), "paises_distintos")
                      .select(F.lit(fuente).alias("fuente"), (F.col("at") + 1).alias("rango"), "c.country",
                              (-F.col("c.n")).alias("filas"), "paises_distintos"))
    return _union(frames)


def source_profile_report(sources: RawSources) -> DataFrame:
    """One row per source combining the main profiles."""
    def build(fuente, df, _):
        roles = find_roles(df.columns)
        col = lambda r: F.col(roles[r]) if roles[r] else None
        q, p, code, cust, date = (col(r) for r in ("cantidad", "precio", "codigo", "cliente", "fecha"))
        none_long = F.lit(None).cast("long")
        qv = parse_int(q) if q is not None else None
        pv = parse_price(p) if p is not None else None
        ts = parse_timestamp(date) if date is not None else None
        agg = df.agg(
            F.count(F.lit(1)).alias("filas"),
            (F.count_if(qv <= 0) if qv is not None else none_long).alias("cantidad_no_positiva"),
            (F.count_if(pv <= 0) if pv is not None else none_long).alias("precio_no_positivo"),
            (F.count_distinct(code) if code is not None else none_long).alias("codigos_distintos"),
            (F.count_if(cust.isNull()) if cust is not None else none_long).alias("sin_cliente"),
            (F.count_if(ts.isNull()) if ts is not None else none_long).alias("fechas_no_parseadas"),
            (F.min(ts) if ts is not None else F.lit(None).cast("timestamp")).alias("fecha_min"),
            (F.max(ts) if ts is not None else F.lit(None).cast("timestamp")).alias("fecha_max"),
        )
        return agg.select(F.lit(fuente).alias("fuente"), *[F.col(n) for n in agg.columns])
    report = _role_frame(sources, "fecha", build)
    dups = profile_duplicates(sources)
    cols = ["fuente", "filas", "duplicados", "cantidad_no_positiva", "precio_no_positivo",
            "codigos_distintos", "sin_cliente", "fechas_no_parseadas", "fecha_min", "fecha_max"]
    return report.join(dups, "fuente").select(
        *[F.col(c).cast("long") if c not in ("fuente", "fecha_min", "fecha_max") else F.col(c) for c in cols])


# ---------------------------------------------------------- reference SQL
# Profiles of the raw sources in DuckDB SQL; ``raw_sources`` tags each raw
# row with its source in the daily dialect's column order.

def _raw_sources_sql() -> str:
    cols = "{inv} AS c1, stockcode AS c2, description AS c3, quantity AS c4, invoicedate AS c5, {price} AS c6, {cust} AS c7, country AS c8"
    h = cols.format(inv="invoice", price="price", cust="customer_id")
    d = cols.format(inv="invoiceno", price="unitprice", cust="customerid")
    return (f"raw_sources AS (SELECT 'transacciones_diarias' AS fuente, {d} FROM daily_lines "
            f"UNION ALL SELECT 'historico', {h} FROM history_lines_2009 "
            f"UNION ALL SELECT 'historico', {h} FROM history_lines_2010)")


def _profile_sql(select: str) -> str:
    return f"WITH {_raw_sources_sql()} {select}"


def _pct_sql(n: str, rows: str) -> str:
    from tillroll.functions.sqltext import ratio
    return ratio(n, rows, places=2, factor=100, out="DECIMAL(10,2)")


def _parsed(kind: str, c: str) -> str:
    from tillroll.functions import sqltext
    return {"int": sqltext.parsed_int, "price": sqltext.parsed_price, "ts": sqltext.parsed_timestamp}[kind](c)


PROFILE_DUPLICATES_SQL = _profile_sql("""
SELECT fuente, CAST(sum(n - 1) AS BIGINT) AS duplicados
FROM (SELECT fuente, count(*) AS n FROM raw_sources GROUP BY fuente, c1, c2, c3, c4, c5, c6, c7, c8) GROUP BY fuente""")

PROFILE_QUANTITY_SQL = _profile_sql(f"""
SELECT fuente, count(*) FILTER (WHERE q <= 0) AS no_positivos,
       {_pct_sql("count(*) FILTER (WHERE q <= 0)", "count(*)")} AS pct_no_positivos,
       min(q) AS minimo, max(q) AS maximo
FROM (SELECT fuente, {_parsed("int", "c4")} AS q FROM raw_sources) GROUP BY fuente""")

PROFILE_PRICE_SQL = _profile_sql(f"""
SELECT fuente, count(*) FILTER (WHERE p <= 0) AS no_positivos,
       {_pct_sql("count(*) FILTER (WHERE p <= 0)", "count(*)")} AS pct_no_positivos,
       min(p) AS minimo, max(p) AS maximo
FROM (SELECT fuente, {_parsed("price", "c6")} AS p FROM raw_sources) GROUP BY fuente""")

PROFILE_MISSING_CUSTOMERS_SQL = _profile_sql(f"""
SELECT fuente, count(*) FILTER (WHERE c7 IS NULL) AS sin_cliente,
       {_pct_sql("count(*) FILTER (WHERE c7 IS NULL)", "count(*)")} AS pct_sin_cliente
FROM raw_sources GROUP BY fuente""")

PROFILE_DESCRIPTION_VARIANTS_SQL = _profile_sql("""
SELECT fuente, c2 AS stockcode, count(*) AS variantes, list_sort(list(c3)) AS descripciones
FROM (SELECT DISTINCT fuente, c2, c3 FROM raw_sources WHERE c3 IS NOT NULL)
GROUP BY fuente, c2 HAVING count(*) > 1""")

PROFILE_COUNTRIES_SQL = _profile_sql("""
SELECT fuente, CAST(rango AS INTEGER) AS rango, country, filas, paises_distintos FROM (
  SELECT fuente, c8 AS country, count(*) AS filas,
         row_number() OVER (PARTITION BY fuente ORDER BY count(*) DESC, c8) AS rango,
         count(*) OVER (PARTITION BY fuente) AS paises_distintos
  FROM raw_sources WHERE c8 IS NOT NULL GROUP BY fuente, c8) WHERE rango <= 5""")

SOURCE_PROFILE_REPORT_SQL = _profile_sql(f"""
SELECT s.fuente, filas, duplicados, cantidad_no_positiva, precio_no_positivo, codigos_distintos, sin_cliente,
       fechas_no_parseadas, fecha_min, fecha_max
FROM (SELECT fuente, count(*) AS filas,
             count(*) FILTER (WHERE {_parsed("int", "c4")} <= 0) AS cantidad_no_positiva,
             count(*) FILTER (WHERE {_parsed("price", "c6")} <= 0) AS precio_no_positivo,
             count(DISTINCT c2) AS codigos_distintos, count(*) FILTER (WHERE c7 IS NULL) AS sin_cliente,
             count(*) FILTER (WHERE {_parsed("ts", "c5")} IS NULL) AS fechas_no_parseadas,
             min({_parsed("ts", "c5")}) AS fecha_min, max({_parsed("ts", "c5")}) AS fecha_max
      FROM raw_sources GROUP BY fuente) s
JOIN (SELECT fuente, CAST(sum(n - 1) AS BIGINT) AS duplicados
      FROM (SELECT fuente, count(*) AS n FROM raw_sources GROUP BY fuente, c1, c2, c3, c4, c5, c6, c7, c8) GROUP BY fuente) d USING (fuente)""")
