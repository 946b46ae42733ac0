"""Allow and block rules for web pages, looked up by hashed host-and-path expressions.

A rule names a host and the beginning of a path, e.g. ``example.org/es/``.  A URL is
expanded into every expression that a fitting rule could have: each suffix of its host with
each prefix of its path, at the lengths that the rules have.  Expressions meet the rules in
an equi-join on a short hash prefix, the full digests confirm, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .common import ascii_lower, read_table

HASH_DIGITS = 8      # hex digits of the short hash: 4 bytes
DEFAULT_VERDICT = "allow"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _hashed(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, HASH_DIGITS).alias("short_hash"), digest.alias("digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """Each row's key, host, path, the winning rule and its verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where the
    path starts with the rule's.  The longest fitting rule wins; of equally long ones that
    with the longer host; a block beats an allow of the same expression.  Without a fitting
    rule the rule is null and the verdict ``default``.  Null urls and urls without ``://``
    have an empty host and path.  Every row gives one row; other columns are not read.
    """
    listed = materialize(rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        *_hashed(F.concat("host", "path")), F.length("path").alias("path_length"), "verdict").distinct())
    lengths = F.array(*[F.lit(r[0]) for r in listed.select("path_length").distinct().collect()]).cast("array<int>")
    split = pages.select(F.col(key).alias("key"), ascii_lower(_part(url, 1)).alias("host"), _part(url, 2).alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (split.where("host != ''").select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
                   .withColumn("rule", F.concat("suffix", "prefix")).select("host", "path", "suffix", "rule", *_hashed(F.col("rule"))))
    confirmed = (expressions.join(listed.withColumnRenamed("digest", "rule_digest"), "short_hash")
                 .where((F.col("digest") == F.col("rule_digest"))))
    order = F.struct(F.length("rule"), F.length("suffix"), F.col("verdict") == "block", "rule", "verdict")
    winners = materialize(confirmed.groupBy("host", "path").agg(F.max(order).alias("best"))
                          .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    return split.join(winners, ["host", "path"], "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
