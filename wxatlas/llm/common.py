"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` (a file or a folder of part files) under ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to fold ``fold`` of ``folds``, by the CRC-32 of its key as text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % folds == fold


def join_same(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, where null equals null; the key appears once."""
    right = right.withColumnRenamed(key, "_same")
    return left.join(right, F.col(key).eqNullSafe(F.col("_same")), how).drop("_same")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_slices(batches, column: str = "text", most: int = 4_000_000):
    """Cut Arrow batches into runs of rows with at most ``most`` bytes of text each.

    A longer text makes a run of its own, so memory is bounded by the longest text.  A
    ``column`` of numbers gives the rows' sizes itself.
    """
    for batch in batches:
        sizes = batch[column] if pa.types.is_integer(batch[column].type) else pc.binary_length(batch[column])
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def lanes(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut consecutive sequences of ``lengths`` into lanes of at most ``size``.

    Returns each lane's start, its length and its sequence, longest lanes first: step k
    of an automaton then advances the first so many lanes at once.
    """
    count = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(size, lengths[owner] - within * size)
    start = (np.cumsum(lengths) - lengths)[owner] + within * size
    order = np.argsort(-length, kind="stable")
    return start[order], length[order], owner[order]
