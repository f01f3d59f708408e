"""Fixed schemas: raw source dialects, conformed lines and warehouse tables.

Column names and literal values (``fuente``, ``tipo_linea``, ``motivo`` ...)
are the warehouse's public interface and stay in the business language of the
shop; code around them uses English names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Source tags written into ``fuente``.
SOURCE_DAILY = "transacciones_diarias"
SOURCE_HISTORY = "historico"
# Deduplication prefers history lines over daily lines.
SOURCE_PRIORITY = (SOURCE_HISTORY, SOURCE_DAILY)

# Line types.
SALE = "VENTA"
RETURN = "DEVOLUCION"
ADJUSTMENT = "AJUSTE"
LINE_TYPES = (SALE, RETURN, ADJUSTMENT)

# Reject reason of the default rule and defaults of the dimensions.
REJECT_NON_POSITIVE_SALE_PRICE = "precio_unitario_no_positivo_en_venta"
GUEST_CUSTOMER = "UNKNOWN"
NO_DESCRIPTION = "SIN_DESCRIPCION"
NO_CATEGORY = "SIN_CATEGORIA"
# Business categories a product can be assigned to, plus the fallback.
CATEGORIES = ("Electronica", "Hogar", "Ropa", "Deportes", "Papeleria", NO_CATEGORY)

AUDIT_OK = "OK"
AUDIT_ERROR = "ERROR"
AUDIT_STARTED = "INICIADO"


@dataclass(frozen=True)
class Dialect:
    """A raw header dialect: its raw column names in file order, mapped to
    the conformed names, and the ``fuente`` tag of its lines."""

    name: str
    fuente: str
    columns: tuple[tuple[str, str], ...]  # (raw name, conformed name)

    @property
    def raw_names(self) -> list[str]:
        return [raw for raw, _ in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(raw, T.StringType(), True) for raw, _ in self.columns])


# Raw header of the daily export and of the history files, as stored tables
# name them (lower-case).  CSV files carry the same names in their own case.
DAILY = Dialect(
    "daily", SOURCE_DAILY,
    (("invoiceno", "invoice_no"), ("stockcode", "stock_code"), ("description", "description"),
     ("quantity", "quantity"), ("invoicedate", "invoice_date"), ("unitprice", "unit_price"),
     ("customerid", "customer_id"), ("country", "country")),
)
HISTORY = Dialect(
    "history", SOURCE_HISTORY,
    (("invoice", "invoice_no"), ("stockcode", "stock_code"), ("description", "description"),
     ("quantity", "quantity"), ("invoicedate", "invoice_date"), ("price", "unit_price"),
     ("customer_id", "customer_id"), ("country", "country")),
)
# CSV headers of the same dialects.
DAILY_CSV_HEADER = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                    "UnitPrice", "CustomerID", "Country")
HISTORY_CSV_HEADER = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate",
                      "Price", "Customer ID", "Country")

PRICE = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATIO = T.DecimalType(20, 2)

CONFORMED = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", PRICE),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("fuente", T.StringType()),
])

DIM_PRODUCTO = T.StructType([
    T.StructField("producto_id", T.LongType(), False),
    T.StructField("stock_code", T.StringType(), False),
    T.StructField("nombre", T.StringType()),
    T.StructField("categoria", T.StringType(), False),
    T.StructField("activo", T.BooleanType(), False),
    T.StructField("fecha_creacion", T.TimestampType(), False),
    T.StructField("fecha_actualizacion", T.TimestampType(), False),
])

DIM_CLIENTE = T.StructType([
    T.StructField("cliente_id", T.LongType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("pais", T.StringType()),
    T.StructField("es_invitado", T.BooleanType(), False),
    T.StructField("fecha_creacion", T.TimestampType(), False),
    T.StructField("fecha_actualizacion", T.TimestampType(), False),
])

FACT_TRANSACCIONES = T.StructType([
    T.StructField("transaccion_id", T.LongType(), False),
    T.StructField("natural_key", T.StringType(), False),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("producto_id", T.LongType()),
    T.StructField("cliente_id", T.LongType()),
    T.StructField("fecha_utc", T.TimestampType()),
    T.StructField("fecha_dia", T.DateType()),
    T.StructField("pais", T.StringType()),
    T.StructField("cantidad", T.IntegerType()),
    T.StructField("precio_unitario", PRICE),
    T.StructField("revenue_bruto", MONEY),
    T.StructField("revenue_devolucion", MONEY),
    T.StructField("revenue_neto", MONEY),
    T.StructField("tipo_linea", T.StringType()),
    T.StructField("fuente", T.StringType()),
    T.StructField("fecha_carga", T.TimestampType()),
])

LOG_RECHAZOS = T.StructType([
    T.StructField("rechazo_id", T.LongType(), False),
    T.StructField("fuente", T.StringType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("motivo", T.StringType()),
    T.StructField("payload_original", T.StringType()),
    T.StructField("fecha_carga", T.TimestampType()),
])

ETL_AUDITORIA = T.StructType([
    T.StructField("auditoria_id", T.LongType(), False),
    T.StructField("proceso", T.StringType(), False),
    T.StructField("fuente", T.StringType()),
    T.StructField("filas_leidas", T.LongType(), False),
    T.StructField("filas_validas", T.LongType(), False),
    T.StructField("filas_insertadas", T.LongType(), False),
    T.StructField("filas_actualizadas", T.LongType(), False),
    T.StructField("filas_rechazadas", T.LongType(), False),
    T.StructField("fecha_inicio", T.TimestampType(), False),
    T.StructField("fecha_fin", T.TimestampType()),
    T.StructField("estado", T.StringType(), False),
    T.StructField("mensaje", T.StringType()),
])

# Dated versions of customers, kept once a warehouse tracks them.
HIST_CLIENTE = T.StructType([
    T.StructField("cliente_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("pais", T.StringType()),
    T.StructField("desde", T.TimestampType()),
    T.StructField("hasta", T.TimestampType()),
    T.StructField("ultimo", T.TimestampType()),  # the customer's latest fact so far
])

# History lines at prices that the daily file corrected.
PRECIOS_CORREGIDOS = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("cantidad", T.IntegerType()),
    T.StructField("precio_anterior", PRICE),
    T.StructField("precio_corregido", PRICE),
])

# Salted hashes of the customers that were erased.
CLIENTES_OLVIDADOS = T.StructType([
    T.StructField("sal", T.StringType()),
    T.StructField("huella", T.StringType()),
])

WAREHOUSE_TABLES = {
    "dim_producto": DIM_PRODUCTO,
    "dim_cliente": DIM_CLIENTE,
    "fact_transacciones": FACT_TRANSACCIONES,
    "log_rechazos": LOG_RECHAZOS,
}

# Column width limits the warehouse enforces (table, column, max characters).
LENGTH_LIMITS = {
    "dim_producto": {"stock_code": 20, "categoria": 50},
    "dim_cliente": {"customer_id": 50, "pais": 100},
    "fact_transacciones": {"invoice_no": 50, "pais": 100, "tipo_linea": 20, "fuente": 50},
    "log_rechazos": {"fuente": 50, "invoice_no": 50, "stock_code": 50},
}
