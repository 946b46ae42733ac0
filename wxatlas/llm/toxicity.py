"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the text's words and the
probabilities of the categories before it.  While training, those probabilities come from
models that have not seen the document (out-of-fold), as they will when the chain is used.

Spark picks the sample, counts its words and turns it into numbers.  Only these, bounded by
SAMPLE_DOCUMENTS and FEATURES, are fitted in one place; all texts are then judged in tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .common import read_table, text_slices

SAMPLE_DOCUMENTS = 5_000    # labelled documents that the models learn from, at most
FOLDS = 3
FEATURES = 1_000            # words and word beginnings, those that tell most about the categories
MIN_DOCUMENTS = 5           # of the sample must have a feature
STEM = 5                    # letters of a word's beginning, which inflected forms share
STEPS = 150                 # gradient steps for each model
STEP_SIZE = 0.05
PENALTY = 0.0005            # on the features' absolute weights
THRESHOLD = 0.5


@dataclass
class Chain:
    """The features by place, and for each category its weights: features, earlier categories, constant."""

    features: list[str]
    categories: list[str]
    weights: list[np.ndarray]


def _terms(text: str) -> Column:
    """The distinct words of a text and their beginnings, without regard to case and signs."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"))
    starts = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return F.concat(words, F.array_distinct(starts))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _margin(weights: np.ndarray, owner: np.ndarray, found: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each document's score: the weights of its features, plus those of the earlier probabilities."""
    words = len(weights) - before.shape[1] - 1
    return np.bincount(owner, weights[found], len(before)) + before @ weights[words:-1] + weights[-1]


def fit_linear(owner: np.ndarray, found: np.ndarray, before: np.ndarray, truth: np.ndarray, features: int) -> np.ndarray:
    """Logistic regression by gradient steps whose size adapts to each weight (Adam).

    Document ``owner[i]`` has feature ``found[i]``; ``before`` has a column of
    probabilities for each earlier category.  After each step the features' weights shrink
    towards zero, where those of words that tell nothing stay.
    """
    weights = np.zeros(features + before.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        miss = (_sigmoid(_margin(weights, owner, found, before)) - truth) / max(1, len(truth))
        slope = np.concatenate([np.bincount(found, miss[owner], features), miss @ before, [miss.sum()]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        rate = STEP_SIZE / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
        weights -= rate * mean / (1 - 0.9 ** step)
        weights[:features] = np.sign(weights[:features]) * np.maximum(np.abs(weights[:features]) - PENALTY * rate[:features], 0)
    return weights


def _fit_some(chosen: np.ndarray, owner: np.ndarray, found: np.ndarray, before: np.ndarray, truth: np.ndarray, features: int) -> np.ndarray:
    """``fit_linear`` on the documents where ``chosen`` is true."""
    number = np.cumsum(chosen) - 1
    keep = chosen[owner]
    return fit_linear(number[owner[keep]], found[keep], before[chosen], truth[chosen], features)


def learn_chain(documents: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text") -> Chain:
    """Learn the chain from a sample of ``labels`` (key and a 0/1 column for each category).

    Labels that are null or of unknown documents are not used; without any, every
    probability is one half.
    """
    known = reduce(Column.__and__, [F.col(c).isin(0, 1) for c in categories])
    sample = materialize(labels.where(known & F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS)
                         .select(F.col(key).alias("key"), *[F.col(c).alias(f"is_{i}") for i, c in enumerate(categories)]))
    rows = materialize(documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key")
                       .select(*[f"is_{i}" for i in range(len(categories))], F.pmod(F.xxhash64("key", F.lit("fold")), F.lit(FOLDS)).alias("fold"),
                               _terms("text").alias("terms")).withColumn("row", F.monotonically_increasing_id()))
    places = range(len(categories))
    size = rows.agg(F.count("*").alias("n"), *[F.coalesce(F.avg(f"is_{i}"), F.lit(0.0)) for i in places]).first()
    # how far a term's documents in a category depart from that category's share of the sample
    telling = F.greatest(F.lit(0.0), F.lit(0.0), *[F.pow(F.col(f"n{i}") - F.col("n") * size[1 + i], 2) / (F.col("n") * (size[1 + i] * (1 - size[1 + i]) + 1e-9)) for i in places])
    common = (rows.select(*[f"is_{i}" for i in places], F.explode("terms").alias("term")).where("term != ''")
              .groupBy("term").agg(F.count("*").alias("n"), *[F.sum(f"is_{i}").alias(f"n{i}") for i in places])
              .where(F.col("n") >= MIN_DOCUMENTS).orderBy(F.desc(telling), "term").limit(FEATURES))
    features = [r["term"] for r in common.collect()]
    sought = documents.sparkSession.createDataFrame(list(enumerate(features)), "place int, term string")
    pairs = rows.select("row", F.explode("terms").alias("term")).join(F.broadcast(sought), "term").select("row", "place").toPandas()  # FEATURES rows
    facts = rows.drop("terms").orderBy("row").toPandas()

    owner = np.searchsorted(facts["row"].to_numpy(np.int64), pairs["row"].to_numpy(np.int64))
    found, fold = pairs["place"].to_numpy(np.int64), facts["fold"].to_numpy(np.int64)
    before, weights = np.zeros((len(facts), 0)), []
    for i in range(len(categories)):
        truth = facts[f"is_{i}"].to_numpy(float)
        weights.append(fit_linear(owner, found, before, truth, len(features)))
        if i + 1 < len(categories):
            unseen = np.zeros(len(facts))
            for k in range(FOLDS):
                part = _fit_some(fold != k, owner, found, before, truth, len(features))
                unseen[fold == k] = _sigmoid(_margin(part, owner, found, before))[fold == k]
            before = np.column_stack([before, unseen])
    return Chain(features, categories, weights)


def classify(documents: DataFrame, model: Chain, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Each row's key, the probability ``p_`` of every category and a column ``is_`` for each.

    Null and empty texts are judged like texts without any known word.  Every row gives
    one row; other columns are not read.
    """
    names = [f"p_{c}" for c in model.categories]

    def judge(batches):
        features = pa.array(model.features, pa.string())
        for rows in text_slices(batches, "terms"):
            terms = pc.split_pattern(rows["terms"], " ")
            place = pc.fill_null(pc.index_in(terms.flatten(), value_set=features), -1).to_numpy(zero_copy_only=False)
            owner = pc.list_parent_indices(terms).to_numpy(zero_copy_only=False)[place >= 0]
            before = np.zeros((rows.num_rows, 0))
            for weights in model.weights:
                before = np.column_stack([before, _sigmoid(_margin(weights, owner, place[place >= 0], before))])
            yield pa.RecordBatch.from_arrays([rows["key"], *[pa.array(p) for p in before.T]], names=["key", *names])

    kind = documents.schema[key].dataType.simpleString()
    # terms hold letters and "*" only, so they travel as one string
    judged = documents.select(F.col(key).alias("key"), F.array_join(_terms(text), " ").alias("terms")).mapInArrow(
        judge, f"key {kind}, " + ", ".join(f"`{n}` double" for n in names))
    return judged.select(F.col("key").alias(key), *names, *[(F.col(f"p_{c}") >= threshold).alias(f"is_{c}") for c in model.categories])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, whether it is poor text and whether it is toxic."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return classify(documents, learn_chain(documents, labels, ["poor", "toxic"]))
