"""Staging of the shop's CSV exports in the common line schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import DAILY, HISTORY
from tillroll.sources.raw import conform, read_csv_source
from tillroll.sources.staging import stage


def stage_csv_exports(spark: SparkSession, daily_paths, history_paths, staging_dir: str) -> DataFrame:
    """Read the exports of both dialects, overwrite their staging tables, and return all staged lines.

    Line breaks inside quotes are part of the text.  A file without its dialect's header, or with a record
    that has more fields than it, stops the job."""
    staged = [stage(conform(read_csv_source(spark, paths, dialect, multi_line=True), dialect), staging_dir, dialect.fuente)
              for dialect, paths in ((HISTORY, history_paths), (DAILY, daily_paths))]
    return staged[0].unionByName(staged[1])
