"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns documents with the same columns; the last returns
sequences.  Stages are written as Parquet and read again, so each starts from files and can be run anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import one_per_class
from tillroll.llm.packing import default_ranks_file, pack
from tillroll.llm.substring_dedup import without_repeated_passages
from tillroll.llm.tables import read_table, stored
from tillroll.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier chain fitted on the labels finds toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    return one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand earlier in the corpus."""
    return without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or reordered."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and cut it into sequences of power-of-two lengths."""
    return pack(docs, default_ranks_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
