"""Second chance for quarantined lines: correct their prices and load those that now pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.merge import merge
from tillroll.plans.clean import PAYLOAD_KEYS, build_customer_dim, build_product_dim, project_fact, valid_lines
from tillroll.plans.quality import faulty_line
from tillroll.plans.warehouse import (
    FACT, Warehouse, lookup_surrogate_keys, new_facts, released,
)
from tillroll.sources.staging import stage

PROCESS_NAME = "reproceso_rechazos"
PENDING, DUPLICATE, RECOVERED = "PENDIENTE", "DUPLICADA", "RECUPERADA"
TYPES = {"quantity": "int", "unit_price": "decimal(18,4)", "fecha_utc": "timestamp", "fecha_dia": "date", "es_invitado": "boolean"}


def restore(rejects: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored rejects as cleaned lines with their code's listed price; the rejected one is kept as ``precio_original``."""
    payload = F.from_json("payload_original", ", ".join(f"{k} string" for k in PAYLOAD_KEYS))
    lines = rejects.select("rechazo_id", payload.alias("p")).select(
        "rechazo_id", *[F.col(f"p.{k}").cast(TYPES.get(k, "string")).alias(k) for k in PAYLOAD_KEYS])
    listed = prices.select("stock_code", F.col("precio").cast("decimal(18,4)").alias("listed"))
    return (lines.join(listed, "stock_code", "left").withColumnRenamed("unit_price", "precio_original")
            .withColumnRenamed("listed", "unit_price"))


def decide(lines: DataFrame, fact: DataFrame, product: DataFrame) -> DataFrame:
    """Add ``estado``: pending, duplicate or recovered.

    Of lines that the new price makes equal, the one with the highest original price is loaded."""
    lines = valid_lines(lines.withColumn("motivo", F.lit(None).cast("string"))).withColumns(
        {"pais": F.col("country"), "cantidad": F.col("quantity"), "precio_unitario": F.col("unit_price")})
    lines = lines.withColumn("pending", faulty_line())
    # rejects are few beside facts, so Spark can send them to the facts
    known = (lines.where("NOT pending").select("rechazo_id", "invoice_no", "stock_code", "cantidad", "precio_unitario")
             .join(product.select("stock_code", "producto_id"), "stock_code")
             .join(fact.select("invoice_no", "producto_id", "cantidad", "precio_unitario"),
                   ["invoice_no", "producto_id", "cantidad", "precio_unitario"])
             .select("rechazo_id", F.lit(True).alias("known")).distinct())
    alike = (Window.partitionBy("pending", "invoice_no", "stock_code", "quantity", "unit_price")
             .orderBy(F.col("precio_original").desc_nulls_last(), "rechazo_id"))
    return (lines.withColumn("place", F.row_number().over(alike)).join(known, "rechazo_id", "left")
            .withColumn("estado", F.when(F.col("pending"), F.lit(PENDING))
                        .when(F.col("known") | (F.col("place") > 1), F.lit(DUPLICATE)).otherwise(F.lit(RECOVERED)))
            .drop("pending", "known", "place", "pais", "cantidad", "precio_unitario"))


def reprocess_rejects(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    """Load quarantined lines at the prices of a list (``stock_code``, ``precio``; one row per code).

    Returns one row per reject with its fate.  Recovered and duplicate lines leave the log, and recovered ones
    become facts; products and customers that are missing are added, others stay as they are.  Like a load,
    the run is published by its audit row, with all its changes or none."""
    with warehouse.audited_run(PROCESS_NAME) as run:
        base, now = run.base, F.lit(run.started).cast("timestamp")
        fact, log = warehouse.table(FACT, base), warehouse.table("log_rechazos", base)
        product, customer = warehouse.table("dim_producto", base), warehouse.table("dim_cliente", base)
        lines = stage(decide(restore(log, prices), fact, product), warehouse.staging_dir(run.run_id), "rechazos_corregidos")

        recovered = lines.where(F.col("estado") == RECOVERED)
        stamps = {"fecha_creacion": now, "fecha_actualizacion": now}
        products = build_product_dim(recovered).withColumnRenamed("nombre_canonico", "nombre")
        merged = merge(product, products, "stock_code", "producto_id", (), stamps, check_batch_unique=False)
        product = released(merged, warehouse.replace(run, "dim_producto", merged.table))
        merged = merge(customer, build_customer_dim(recovered), "customer_id", "cliente_id", (), stamps, check_batch_unique=False)
        customer = released(merged, warehouse.replace(run, "dim_cliente", merged.table))
        keyed = lookup_surrogate_keys(project_fact(recovered), product, customer)
        inserted = warehouse.append_facts(run, new_facts(fact, keyed, run.started, warehouse.staging_dir(run.run_id)))
        settled = lines.where(F.col("estado") != PENDING).select("rechazo_id")
        left = warehouse.replace(run, "log_rechazos", log.join(settled, "rechazo_id", "left_anti").select(*log.columns))
        run.counts.update(filas_leidas=lines.count(), filas_validas=inserted, filas_insertadas=inserted, filas_rechazadas=left.count())
    return lines.select("invoice_no", "stock_code", "quantity", F.col("precio_original").alias("unit_price"), "fuente",
                        F.col("unit_price").alias("precio_corregido"), "estado")
