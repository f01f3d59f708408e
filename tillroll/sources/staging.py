"""Staging tables: named Parquet tables that one step writes and the next reads.

Writing always overwrites, so rerunning a step leaves one copy; the next step
reads the written files, which also cuts the lineage of the plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Stored lines repeat long texts, which this codec packs into about half of what Spark's default needs.
COMPRESSION = "zstd"


def stage(df: DataFrame, staging_dir: str, name: str) -> DataFrame:
    """Overwrite the staging table ``name`` with ``df`` and return it read back."""
    path = os.path.join(staging_dir, name)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def read_staged(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(staging_dir, name))
