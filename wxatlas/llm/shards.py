"""Placement of documents on shards by a permutation-filled lookup table.

Each shard has its own preference order over the table's slots.  The shards take turns,
each claiming the first free slot of its order, until the table is full.  All shards get
almost equally many slots, and adding or removing one moves few of the others' slots.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

SHARDS = 64
SLOTS = 65_537   # a prime, so that every step length visits all slots


def fill_table(names: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.  ``slots`` must be a prime above the number of shards."""
    if not 0 < len(set(names)) == len(names) < slots or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the table needs distinct shard names and a prime number of slots above their count")
    table: list[str | None] = [None] * slots
    # two independent hashes of a name give where its order begins and how far it steps
    at = [zlib.crc32(f"begin {n}".encode()) % slots for n in names]
    step = [zlib.crc32(f"step {n}".encode()) % (slots - 1) + 1 for n in names]
    for turn in range(slots):
        shard = turn % len(names)
        while table[at[shard]] is not None:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = names[shard]
    return table


def assign_shards(documents: DataFrame, names: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``documents`` with the column ``shard``, which replaces one of that name.

    Rows with the same key go to the same shard.  A null key names no document, so such
    rows are spread by their other columns instead.  The table has ``slots`` short rows
    whatever the input, so it is sent to every task and each row costs one lookup.
    """
    spark = documents.sparkSession
    table = F.broadcast(spark.createDataFrame(list(enumerate(fill_table(names, slots))), "_slot long, _shard string"))
    kept = [c for c in documents.columns if c != "shard"]
    hashable = [F.col(f"`{c}`").cast("string") for c in kept]
    place = F.when(F.col(key).isNotNull(), F.xxhash64(F.lit("key"), key)).otherwise(F.xxhash64(*hashable))
    placed = documents.withColumn("_slot", F.pmod(place, F.lit(slots))).join(table, "_slot")
    return placed.select(*[F.col(f"`{c}`") for c in kept], F.col("_shard").alias("shard"))


def shard_names(count: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, whole, with the shard that each belongs to."""
    return assign_shards(read_table(spark, tables_dir, "documents"), shard_names())
