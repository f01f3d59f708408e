"""Readers for the raw invoice-line sources.

Raw lines are text exactly as the shop's systems export them.  They are read
with fixed all-text schemas (no inference), so codes and invoice numbers keep
leading zeros and nothing is trimmed or cast before ``conform``.

Two storage forms are supported:

* stored tables (Parquet), one per export, with lower-case column names:
  ``daily_lines``, ``history_lines_2009``, ``history_lines_2010``;
* the original Latin-1 CSV exports with their own headers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_int, parse_price
from tillroll.schemas import (
    CONFORMED, DAILY, DAILY_CSV_HEADER, HISTORY, HISTORY_CSV_HEADER, Dialect,
)

DAILY_TABLE = "daily_lines"
HISTORY_TABLES = ("history_lines_2009", "history_lines_2010")
# Texts that stand for a missing value in the shop's exports.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None", "NaN", "nan",
                 "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
CATEGORY_MAP_TABLE = "category_map"
CATEGORY_KEYWORDS_TABLE = "category_keywords"


@dataclass
class RawSources:
    """Raw lines of one run: the daily export and the history files, each
    still in its own dialect."""

    daily: DataFrame
    history: DataFrame

    def by_fuente(self) -> dict[str, tuple[Dialect, DataFrame]]:
        return {DAILY.fuente: (DAILY, self.daily), HISTORY.fuente: (HISTORY, self.history)}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, dialect: Dialect | None = None) -> DataFrame:
    """Read one stored table; a raw line table is checked against its
    dialect's header and read with the dialect's all-text schema."""
    path = table_path(tables_dir, name)
    if dialect is None:
        return spark.read.parquet(path)
    found = spark.read.parquet(path).columns
    if [c.lower() for c in found] != dialect.raw_names:
        raise ValueError(f"{name} does not carry the {dialect.name} header: {found}")
    return spark.read.schema(dialect.raw_schema).parquet(path)


def read_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DAILY_TABLE, DAILY)


def read_history(spark: SparkSession, tables_dir: str, tables=HISTORY_TABLES) -> DataFrame:
    """All history files as one source; repeated rows are kept."""
    frames = [read_table(spark, tables_dir, t, HISTORY) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_sources(spark: SparkSession, tables_dir: str, include_daily: bool = True, include_history: bool = True) -> RawSources:
    """The raw sources of one run; one that is left out is an empty table of its dialect."""
    return RawSources(daily=read_daily(spark, tables_dir) if include_daily else spark.createDataFrame([], DAILY.raw_schema),
                      history=read_history(spark, tables_dir) if include_history else spark.createDataFrame([], HISTORY.raw_schema))


def read_csv_source(spark: SparkSession, paths, dialect: Dialect, encoding: str = "ISO-8859-1",
                    null_tokens=MISSING_TEXTS, multi_line: bool = False) -> DataFrame:
    """Read CSV exports of one dialect with an explicit all-text schema.

    Every file must start with the dialect's header (checked by Spark with
    ``enforceSchema=False``).  A doubled quote inside a quoted field is an
    escaped quote.  Fields equal to one of ``null_tokens`` become null.

    ``multi_line`` accepts line breaks inside quotes.  Spark can't split such
    files, so each is read by one task: export large tables as many files."""
    header = DAILY_CSV_HEADER if dialect is DAILY else HISTORY_CSV_HEADER
    paths = [paths] if isinstance(paths, str) else list(paths)
    from pyspark.sql import types as T
    csv_schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    df = (
        spark.read.schema(csv_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .csv(paths)
    )
    cols = []
    for (raw, _), h in zip(dialect.columns, header):
        c = F.col(f"`{h}`")
        if null_tokens:
            c = F.when(~c.isin(list(null_tokens)), c)
        cols.append(c.alias(raw))
    return df.select(*cols)


def rename(raw: DataFrame, dialect: Dialect) -> DataFrame:
    """The raw text under the conformed names, tagged with ``fuente``."""
    return raw.select(*[F.col(r).alias(c) for r, c in dialect.columns],
                      F.lit(dialect.fuente).alias("fuente"))


def parse_values(renamed: DataFrame) -> DataFrame:
    """Parse quantity and price text; unparseable text gives null."""
    return renamed.select(*[
        parse_int(F.col(f.name)).alias(f.name) if f.name == "quantity"
        else parse_price(F.col(f.name)).alias(f.name) if f.name == "unit_price"
        else F.col(f.name)
        for f in CONFORMED.fields
    ])


def conform(raw: DataFrame, dialect: Dialect) -> DataFrame:
    """Map a raw dialect to the nine conformed columns tagged with the
    dialect's ``fuente``.  Text columns keep their exact text; quantity and
    price are parsed (unparseable text gives null)."""
    return parse_values(rename(raw, dialect))


def conformed_lines(sources: RawSources) -> DataFrame:
    """All conformed lines of a run: history first, then daily, by name."""
    text = rename(sources.history, HISTORY).unionByName(rename(sources.daily, DAILY))
    return parse_values(text)
