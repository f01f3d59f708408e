"""Products listed under several codes, found by nearly equal names.

Names are sets of words.  Two sets whose shared part is at least a given share of their union must share one of
their rarest words: a set of n words can lack at most n - ceil(share * n) of the other's, so one of its first
n - ceil(share * n) + 1 words, rarest first, is shared.  Only products that meet on such a word are compared.
Products with the same words are one group, represented by its least code until the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import NO_DESCRIPTION

WORD = r"([\p{L}\p{Nd}]+)"


def words_of(name: Column) -> Column:
    """The different words of a name in capitals."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.upper(name), F.lit(WORD), F.lit(1))))


def link_aliases(product: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of products whose names share at least ``percent`` of their words: codigo_a, codigo_b, nombre_a, nombre_b, similitud."""
    named = (product.where(F.col("nombre") != NO_DESCRIPTION).select("stock_code", "nombre", words_of(F.col("nombre")).alias("words"))
             .where(F.size("words") > 0))
    groups = named.groupBy("words").agg(F.min("stock_code").alias("id"))
    spelt = groups.select("id", F.size("words").alias("n"), F.explode("words").alias("word"))
    frequency = spelt.groupBy("word").agg(F.count("*").alias("times"))
    ranked = (spelt.join(frequency, "word").groupBy("id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("times", "word"))).alias("by_rarity")))
    needed = F.ceil(F.col("n") * percent / 100)
    prefix = ranked.select("id", "n", F.col("by_rarity.word").alias("all_words"),
                           F.explode(F.slice("by_rarity.word", F.lit(1), (F.col("n") - needed + 1).cast("int"))).alias("word"))
    a, b = (prefix.select("word", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "all_words")]) for side in "ab")
    fits = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    shared = F.size(F.array_intersect("all_words_a", "all_words_b"))
    alike = (a.join(b, "word").where((F.col("id_a") < F.col("id_b")) & fits)
             .withColumn("shared", shared).withColumn("total", F.col("n_a") + F.col("n_b") - F.col("shared"))
             .where(F.col("shared") * 100 >= F.col("total") * percent)
             .select("id_a", "id_b", "shared", "total").distinct())
    same = groups.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1).alias("shared"), F.lit(1).alias("total"))
    members = named.join(groups, "words").select("id", "stock_code", "nombre")
    first, second = (members.select(F.col("id").alias(f"id_{side}"), F.col("stock_code").alias(f"code_{side}"), F.col("nombre").alias(f"name_{side}"))
                     for side in "ab")
    pairs = alike.union(same).join(first, "id_a").join(second, "id_b").where((F.col("id_a") != F.col("id_b")) | (F.col("code_a") < F.col("code_b")))
    in_order = F.col("code_a") < F.col("code_b")
    pick = lambda x, y: F.when(in_order, F.col(x)).otherwise(F.col(y))
    ratio = F.col("shared").cast("decimal(10,0)") / F.col("total").cast("decimal(10,0)")
    return pairs.select(pick("code_a", "code_b").alias("codigo_a"), pick("code_b", "code_a").alias("codigo_b"),
                        pick("name_a", "name_b").alias("nombre_a"), pick("name_b", "name_a").alias("nombre_b"),
                        F.round(ratio, 4).cast("decimal(5,4)").alias("similitud"))
