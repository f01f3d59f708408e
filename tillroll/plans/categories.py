"""Product categorisation: a hand-kept code map first, then name keywords.

A keyword matches when it occurs in the product name as whole words: it
starts and ends at the text's ends or next to a character that is neither a
letter nor a digit, compared without case.  A keyword may itself begin or end
with such a character, as ``50%`` does.  Rather than testing every
(product, keyword) pair, each name is cut into words and single signs, and
its spans of up to as many pieces as the longest keyword has are equi-joined
with the keyword list.  The work grows with the names' lengths, not with
names x keywords.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import CATEGORIES, NO_CATEGORY

# Words are runs of letters and digits; any other character is a piece by itself.
_CUTS = r"(?<=[^\p{L}\p{N}])|(?=[^\p{L}\p{N}])"
_WORD = r"^[\p{L}\p{N}]"


def keyword_width(keywords: DataFrame) -> int:
    """Most pieces in one keyword, cut as names are (one small scalar)."""
    return int(keywords.agg(F.max(F.size(F.split(F.trim("keyword"), _CUTS)))).first()[0] or 1)


def name_phrases(products: DataFrame, name_col: str, width: int) -> DataFrame:
    """(stock_code, phrase): every span of 1..width pieces of the name that no word touches from outside, upper-cased."""
    pieces = products.select("stock_code", F.split(F.col(name_col), _CUTS).alias("pieces"))
    starts = pieces.select("stock_code", "pieces", F.posexplode("pieces").alias("i", "piece"))
    is_word = lambda at: F.coalesce(F.get("pieces", at).rlike(_WORD), F.lit(False))
    whole = lambda n: (F.col("i") + n <= F.size("pieces")) & ~is_word(F.col("i") - 1) & ~is_word(F.col("i") + n)
    spans = starts.select("stock_code", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda n: F.when(whole(n), F.array_join(F.slice("pieces", F.col("i") + 1, n), "")))).alias("phrase"))
    return spans.filter(F.col("phrase").isNotNull()).select("stock_code", F.upper("phrase").alias("phrase"))


def categorize(products: DataFrame, category_map: DataFrame, keywords: DataFrame,
               name_col: str = "nombre") -> DataFrame:
    """Set ``categoria``: the map's category for an exactly equal code, else
    the matching keyword with the smallest priority (ties: smallest
    keyword), else SIN_CATEGORIA."""
    width = keyword_width(keywords)
    kw = keywords.select(F.upper(F.trim("keyword")).alias("phrase"), "keyword", "categoria", "prioridad")
    by_keyword = (
        name_phrases(products, name_col, width).join(kw, "phrase")
        .groupBy("stock_code")
        .agg(F.min(F.struct("prioridad", "keyword", "categoria")).alias("_best"))
        .select("stock_code", F.col("_best.categoria").alias("_kw_categoria"))
    )
    mapped = category_map.select("stock_code", F.col("categoria").alias("_map_categoria"))
    return (
        products.drop("categoria")
        .join(mapped, "stock_code", "left")
        .join(by_keyword, "stock_code", "left")
        .withColumn("categoria", F.coalesce("_map_categoria", "_kw_categoria", F.lit(NO_CATEGORY)))
        .drop("_map_categoria", "_kw_categoria")
    )


def category_table(spark: SparkSession) -> DataFrame:
    """The category list: five business categories and the fallback."""
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(CATEGORIES)],
                                 "categoria_id long, categoria string")


def write_category_table(spark: SparkSession, warehouse_root: str) -> DataFrame:
    path = os.path.join(warehouse_root, "dim_categoria")
    category_table(spark).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def categorizer(category_map: DataFrame, keywords: DataFrame):
    """A products -> products step for the load, applied before the upsert."""
    def step(products: DataFrame) -> DataFrame:
        cols = products.columns
        return categorize(products, category_map, keywords).select(*cols)
    return step
