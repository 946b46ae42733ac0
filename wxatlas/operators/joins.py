"""Joins of a large fact table to a small dimension, broadcast only when proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

# A dimension of at most this many rows is shipped to every task instead of shuffled.
# Dimension rows here are a handful of short columns, so this bounds the broadcast at a
# few tens of megabytes whatever the input size.
BROADCAST_MAX_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    The rows are written as a parquet table under the session's checkpoint folder (a
    shared folder on a cluster) and read back: one job computes them, a lost executor
    does not force the upstream plan to run again, and the row count of the result is
    answered from the file footers.
    """
    path = work_dir(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(dimension: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dimension`` for broadcast when its counted rows are at most ``max_rows``.

    Meant for a stored table or a materialized result, whose count is cheap (parquet
    answers it from the file footers); otherwise the join is left to the planner.
    """
    return F.broadcast(dimension) if dimension.count() <= max_rows else dimension


def join_dimension(facts: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str | None = None,
                   how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS, materialized: bool = False) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``facts[fact_key] == dimension[dimension_key]``,
    broadcasting the dimension only when its row count, measured here, is at most
    ``max_rows``.  With one key name the key appears once in the result.

    Beyond that bound the planner's shuffle join is used; with adaptive execution on,
    a fact-side partition swollen by a hot key is split across tasks (skew join), so a
    station holding a large share of the rows does not land in one task.
    """
    if not materialized:
        dimension = materialize(dimension)
    dimension = broadcast_if_small(dimension, max_rows)
    if dimension_key is None or dimension_key == fact_key:
        return facts.join(dimension, fact_key, how)
    return facts.join(dimension, facts[fact_key] == dimension[dimension_key], how)
