"""Prepare a training corpus: the documents in a known language, once each, free of benchmark
passages, repeated to the target mixture and placed on shards.

Each stage takes (spark, documents, tables folder) and returns documents.  ``run`` writes a
stage's result as Parquet in the session's shared checkpoint folder before the next one
reads it, so no stage repeats another's work and a lost executor costs a few tasks.
Rows that share a doc_id are copies of one document; rows without one only leave a stage
when their text alone decides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxatlas.llm import decontaminate, languages, mixing, shards, simhash
from wxatlas.llm.common import read_table
from wxatlas.operators.joins import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that no learned language fits better than chance."""
    model = languages.learn_languages(languages.labelled_sample(docs))
    foreign = materialize(languages.identify_languages(docs, model).where("foreign").select("doc_id").distinct())
    return docs.where(F.col("text").rlike(r"\p{L}")).join(foreign, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    groups = materialize(simhash.simhash_groups(docs).select("doc_id", "component_id"))
    copies = materialize(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # rows that repeat a doc_id are rare: only they are shuffled to be told apart
    repeated = materialize(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents, or leave toxic ones out, as the target mixture asks."""
    rates = mixing.mixing_rates(docs, mixing.quality_domains(read_table(spark, tables_dir, "labels")), mixing.TARGETS)
    changed = materialize(rates.where("copies != 1 AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("copies").cast("int").alias("_copies")))
    copies = F.coalesce("_copies", F.lit(1))
    # the changed documents grow with the corpus, so both sides are sorted by doc_id at every size
    return (docs.join(changed.hint("merge"), "doc_id", "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(docs.columns))


def place_on_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return shards.assign_shards(docs, shards.shard_names())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing to target weights", mix_to_targets),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
