"""Document rates that give a corpus its target mixture of domains.

A classifier learned from labelled documents gives every document its probabilities of
belonging to each domain.  A document then counts towards all domains by these shares.
Projected gradient steps find how often each document should appear, never less than zero
times, so that the domains' expected tokens match their targets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .common import read_table

SAMPLE_DOCUMENTS = 6_000   # labelled documents that the classifier learns from, at most
TELLING_WORDS = 800        # words whose presence is looked at
MIN_DOCUMENTS = 8          # of the sample must have such a word
STEPS = 25                 # gradient steps at most
TOLERANCE = 0.002          # of all tokens: the largest miss of a target that ends the steps
TARGETS = {"good": 0.92, "poor": 0.08, "toxic": 0.0}


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")


def telling_words(documents: DataFrame, labelled: DataFrame, domains: list[str], key: str, text: str) -> tuple[list[tuple], list[float]]:
    """The words that tell domains apart, with the log-odds of each in each domain, and the
    log-probability of each domain for a text without any of them.  ``labelled`` has the key
    and ``domain``."""
    sample = materialize(labelled.where(F.col("domain").isin(*domains) & F.col(key).isNotNull())
                         .orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS).select(F.col(key).alias("key"), "domain"))
    sizes = dict(sample.groupBy("domain").count().collect())
    total = sum(sizes.values())
    present = documents.select(F.col(key).alias("key"), _words(text).alias("words")).join(sample, "key").select(
        "domain", F.explode(F.array_distinct("words")).alias("word")).where("word != ''")
    counts = present.groupBy("word").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)])
    seen = reduce(Column.__add__, [F.col(f"n{i}") for i in range(len(domains))])
    overall = (seen + 1) / (total + 2)
    given = [(F.col(f"n{i}") + overall) / (sizes.get(d, 0) + 1) for i, d in enumerate(domains)]
    odds = [F.log(g / overall) for g in given]
    # worth: how much the word's presence says about the domain, summed over the sample
    worth = reduce(Column.__add__, [F.col(f"n{i}") * o for i, o in enumerate(odds)])
    chosen = counts.where(seen >= MIN_DOCUMENTS).orderBy(F.desc(worth), "word").limit(TELLING_WORDS).select(
        "word", *[F.log(g / (1 - g)) for g in given], *[F.log(1 - g) for g in given]).collect()
    count = len(domains)
    without = [sum(r[1 + count + i] for r in chosen) for i in range(count)]
    return ([tuple(r[:1 + count]) for r in chosen],
            [math.log(max(sizes.get(d, 0) / max(1, total), 1e-9)) + w for d, w in zip(domains, without)])


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's number ``row``, ``key``, ``tokens`` (words) and probabilities ``p0``, ``p1``, ... of ``domains``."""
    spark = documents.sparkSession
    words, shares = telling_words(documents, labelled, domains, key, text)
    sought = F.array(*[F.lit(w[0]) for w in words]).cast("array<string>")
    # the written table fixes the row numbers, which keep apart rows that share a key
    rows = materialize(documents.select(F.col(key).alias("key"), _words(text).alias("words"), F.length(F.trim(F.coalesce(text, F.lit("")))).alias("n"))
                       .select("key", F.when(F.col("n") > 0, F.size("words")).otherwise(0).cast("long").alias("tokens"),
                               F.array_intersect("words", sought).alias("telling"), F.monotonically_increasing_id().alias("row")))
    odds = [f"o{i}" for i in range(len(domains))]
    table = F.broadcast(spark.createDataFrame(words, "word string, " + ", ".join(f"{o} double" for o in odds)))  # TELLING_WORDS rows
    sums = (rows.select("row", F.explode("telling").alias("word")).join(table, "word")
            .groupBy("row").agg(*[F.sum(o).alias(o) for o in odds]))
    joined = rows.drop("telling").join(sums, "row", "left")
    logs = [F.coalesce(F.col(o), F.lit(0.0)) + F.lit(share) for o, share in zip(odds, shares)]
    scores = joined.select("row", "key", "tokens", *[x.alias(f"l{i}") for i, x in enumerate(logs)])
    top = F.greatest(*[F.col(f"l{i}") for i in range(len(domains))]) if len(domains) > 1 else F.col("l0")
    raised = [F.exp(F.col(f"l{i}") - top) for i in range(len(domains))]
    return scores.select("row", "key", "tokens", *[(x / reduce(Column.__add__, raised)).alias(f"p{i}") for i, x in enumerate(raised)])


def fit_rates(posteriors: DataFrame, targets: list[float]) -> DataFrame:
    """``posteriors`` with the ``rate`` of each row.

    ``targets`` are the domains' shares of all tokens.  The total is the smallest at which
    no domain with a target needs fewer tokens than it has, so what is wanted is repeated
    rather than dropped.  A step lowers each rate by its domains' relative excess: the
    gradient of the squared misses, each divided by the domain's size, per token.  Only
    the domains' totals leave the tasks.
    """
    shares = [F.col(f"p{i}") for i in range(len(targets))]

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in posteriors.agg(*[F.sum(rate * F.col("tokens") * p) for p in shares]).first()]

    rate = F.lit(1.0)
    sizes = held = totals(rate)
    whole = max([s / t for s, t in zip(sizes, targets) if t > 0], default=0.0)
    for _ in range(STEPS):
        excess = [(h - t * whole) / s if s else 0.0 for h, t, s in zip(held, targets, sizes)]
        if max(abs(h - t * whole) for h, t in zip(held, targets)) <= TOLERANCE * whole:
            break
        rate = F.greatest(F.lit(0.0), rate - reduce(Column.__add__, [p * e for p, e in zip(shares, excess)]))
        held = totals(rate)
    return posteriors.withColumn("rate", rate)


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``tokens``, probability of each domain, ``rate`` and ``copies``.

    ``copies`` is how often the row appears in the mixture: its rate, rounded up or down at
    random by the hash of its key, but at least once from a rate of a half on.  Texts that
    are null or blank have no tokens and the probabilities of a text without telling words.  Labels outside ``targets`` and of unknown documents are not used.
    """
    domains = list(targets)
    rated = fit_rates(materialize(domain_posteriors(documents, labelled, domains, key, text)), list(targets.values()))
    chance = F.pmod(F.xxhash64("key", F.lit("mixture")), F.lit(1_000_003)) / 1_000_003
    copies = F.greatest(F.floor(F.col("rate") + chance) * (F.col("rate") >= 1).cast("long"), (F.col("rate") >= 0.5).cast("long"))
    return rated.select(F.col("key").alias(key), "tokens", *[F.col(f"p{i}").alias(f"p_{d}") for i, d in enumerate(domains)],
                        "rate", copies.alias("copies"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain: toxic, good or poor; rows without either label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should appear for good and poor text to have their target shares."""
    return mixing_rates(read_table(spark, tables_dir, "documents"), quality_domains(read_table(spark, tables_dir, "labels")), TARGETS)
