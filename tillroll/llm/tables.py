"""Small helpers that the jobs on documents share."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and the work before is done once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_texts(df: DataFrame, column: str, n: int) -> DataFrame:
    """The n different texts with the least hashes, as a column `text`.

    Only hashes are sorted; then the chosen texts are read where they lie."""
    coded = df.select(F.col(column).alias("text"), F.xxhash64(column).alias("code")).where("text IS NOT NULL")
    last = coded.select("code").distinct().orderBy("code").limit(n).agg(F.max("code")).first()[0]
    return coded.where(F.col("code") <= F.lit(last).cast("long")).dropDuplicates(["code"]).select("text")


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows that the driver holds, as a literal in the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
