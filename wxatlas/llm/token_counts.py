"""Token counts of whole texts under a byte-level BPE tokenizer, by finite-state transducers."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table, text_slices
from .tokenizer_automata import TokenCounter, load_tokenizer

CONTEXT_LENGTH = 512
MAX_TRANSITIONS = 1_500_000  # compiled transitions that a worker keeps from one slice to the next

_compiled: dict[str, TokenCounter] = {}


def count_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 context_length: int = CONTEXT_LENGTH) -> DataFrame:
    """Each row's key, size in bytes, number of tokens, and whether it exceeds a context.

    ``tokenizer`` is the path of a ``tokenizer.json`` on the submitting machine; its tables
    travel with the job.  Every row gives one row, repeated and null keys included.  Null
    and empty texts have no tokens.  Other columns are not read.
    """
    tables, name = load_tokenizer(tokenizer), os.path.abspath(tokenizer)

    def count(batches):
        if name not in _compiled:  # transitions compiled for one task serve the worker's next ones
            _compiled.clear()
            _compiled[name] = TokenCounter(*tables, MAX_TRANSITIONS)
        for rows in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows["key"], rows["n_bytes"], pa.array(_compiled[name].count(rows["text"].to_pylist()))],
                names=[key, "n_bytes", "n_tokens"])

    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                             F.col(text).alias("text"))
    schema = T.StructType([T.StructField(key, documents.schema[key].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > context_length)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
