"""Allows or blocks web addresses by curated rules and, where none fits, by gradient-boosted trees.

The trees see only how an address is built: length, depth, digits, entropy, parameters, hyphens and how
addresses with its suffix fare.  They are trained on labelled addresses, at most max_labelled of them.
Everything runs as DataFrame expressions and Spark's own tree learner.

Nulls: a null address, or one without ://, has an empty host and path, fits no rule and is judged by the
trees like others.  Repeated rows each get a row.  An empty table gives an empty result.  If labels of one
kind are missing, addresses that no rule fits are allowed.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored

#: A rule is a host and the start of a path; it also holds for the host's subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Parts of host names that mark an address as unwanted when no labelled addresses are given.
UNWANTED = ("casino", "pills", "bets", "ads-track", "poker", "viagra", "porn")

FEATURES = ("length", "host_length", "host_parts", "longest_part", "depth", "digits", "hyphens", "parameters", "entropy",
            "suffix_count", "suffix_blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first :// up to /, ? or #, with ASCII letters in lower case; and on up to ? or #."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        found.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def lexical(urls: DataFrame) -> DataFrame:
    """Add the features that an address (url, host, path) has by itself, and its suffix."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    parts, size = F.split(host, r"\."), F.greatest(F.char_length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda x: x != "")
    shares = F.transform(F.array_distinct(letters), lambda x: F.size(F.filter(letters, lambda y: y == x)) / size)
    return urls.select(
        "*", F.char_length(url).cast("double").alias("length"), F.char_length(host).cast("double").alias("host_length"),
        F.size(parts).cast("double").alias("host_parts"),
        F.array_max(F.transform(parts, F.char_length)).cast("double").alias("longest_part"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digits"), F.regexp_count(host, F.lit("-")).cast("double").alias("hyphens"),
        F.regexp_count(url, F.lit("[?&][^=&]*=")).cast("double").alias("parameters"),
        F.aggregate(shares, F.lit(0.0), lambda a, p: a - p * F.log2(p)).alias("entropy"),
        F.element_at(parts, -1).alias("suffix"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], max_labelled: int = 20_000, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per address: id, url, host, path, the rule that fits, and the verdict, allow or block.

    labelled holds addresses (url) and whether they are to be blocked (blocked, 0 or 1)."""
    def parsed(df: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.withColumn("host", host).withColumn("path", path)

    urls = parsed(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    sample = stored(lexical(parsed(labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna()
                                   .orderBy(F.xxhash64("url"), "url").limit(max_labelled))), "labelled_urls")
    if sample.select("blocked").distinct().count() < 2:
        return urls.withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))

    share = sample.agg(F.avg("blocked")).first()[0]
    blocked = sample.groupBy("suffix").agg(((F.sum("blocked") + 10 * share) / (F.count("*") + 10)).alias("suffix_blocked"))
    counted = urls.groupBy(F.element_at(F.split("host", r"\."), -1).alias("suffix")).agg(F.log1p(F.count("*")).alias("suffix_count"))
    suffixes = counted.join(blocked, "suffix", "full")

    def with_features(df: DataFrame) -> DataFrame:
        joined = df.join(suffixes, "suffix", "left").fillna({"suffix_count": 0.0, "suffix_blocked": share})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)

    learner = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=1)
    model = learner.fit(stored(with_features(sample).select("features", "blocked"), "url_features"))
    judged = model.transform(with_features(lexical(urls)))
    return judged.select("id", "url", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("prediction") > 0.5, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))


def labelled_by_name(pages: DataFrame, unwanted: tuple[str, ...] = UNWANTED, url_col: str = "url") -> DataFrame:
    """Label addresses by whole words in their host's name."""
    host, _ = host_and_path(F.col(url_col))
    return pages.where(host != "").select(F.col(url_col).alias("url"), host.rlike(rf"(^|[.-])({'|'.join(unwanted)})([.-]|$)").cast("int").alias("blocked"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, labelled_by_name(pages), RULES).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict")
