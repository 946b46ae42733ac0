"""Near-duplicate groups by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clusters import connected_components
from ..operators.joins import materialize
from .common import read_table, text_slices

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def _fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text`` as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    many = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:many].tolist(), last.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, many, 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > many).view(">i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's key and 64-bit ``fingerprint`` over its shingles of ``shingle`` words.

    A bit is set if more than half of the shingles' hashes set it.  A text of fewer words
    is one shingle; null, empty and blank texts get fingerprint zero.
    """
    def hashed(batches):
        for rows in text_slices(batches):
            found = [_fingerprint(t, shingle) for t in rows["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([rows["key"], pa.array(found, pa.int64())], names=["key", "fingerprint"])

    schema = T.StructType([T.StructField("key", documents.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(hashed, schema)


def _segments(distance: int) -> list[tuple[int, bool]]:
    """Bit masks that cut a fingerprint into segments, and whether a segment may differ in one bit.

    With m segments of which d - m + 1 may differ in one bit, two fingerprints that exceed
    this everywhere differ in more than d bits; so a pair within d agrees in some segment.
    """
    count = distance // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [(mask, i < distance - count + 1) for i, mask in enumerate(masks)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _table_keys(distance: int) -> Column:
    """(segment, value) of every segment of the fingerprint."""
    return F.array(*[F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("value"))
                     for i, (mask, _) in enumerate(_segments(distance))])


def _ball_keys(distance: int) -> Column:
    """(segment, value) of the ball around every segment that may differ in one bit.

    Of two values that differ in one bit, one has that bit set and gives the other when the
    bit is cleared.  Clearing set bits alone therefore finds each such pair, once.
    """
    balls = []
    for i, (mask, near) in enumerate(_segments(distance)):
        if near:
            segment = F.col("fingerprint").bitwiseAND(_signed(mask))
            bits = F.array(*[F.lit(_signed(1 << b)) for b in range(64) if mask >> b & 1])
            balls.append(_cleared(i, segment, bits))
    return F.concat(*balls) if balls else F.array().cast("array<struct<segment:int,value:bigint>>")


def _cleared(number: int, segment: Column, bits: Column) -> Column:
    """The segment's value with each of its set bits cleared in turn."""
    set_bits = F.filter(bits, lambda bit: segment.bitwiseAND(bit) != 0)
    return F.transform(set_bits, lambda bit: F.struct(F.lit(number).alias("segment"), segment.bitwiseXOR(bit).alias("value")))


def _within(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def near_duplicate_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Label each row of ``prints`` (key, fingerprint) with the smallest key it is linked to.

    Rows link if their fingerprints differ in at most ``distance`` bits, directly or through
    others.  Equal fingerprints count as one from the start.  A family of near copies shares
    segment values, so each value's smallest fingerprint is linked to the others first; the
    full search then only returns pairs that those links have not joined already, which
    keeps the pairs of a large family from growing with its square.  Keys must be unique to
    name a group; rows with a null key are labelled like any other but never name one, so
    a group of nothing else has a null label.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("id")).where("id IS NOT NULL"))
    table = materialize(distinct.select("id", "fingerprint", F.inline(_table_keys(distance))))
    hubs = (table.groupBy("segment", "value").agg(F.min(F.struct("id", "fingerprint")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("segment", "value", F.col("hub.id").alias("hub"), F.col("hub.fingerprint").alias("hub_print")))
    spokes = (table.join(hubs, ["segment", "value"]).where((F.col("id") != F.col("hub")) & _within("fingerprint", "hub_print", distance))
              .select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct())
    first = _label(distinct, spokes)

    balls = first.select("label", "fingerprint", F.explode(F.concat(_table_keys(distance), _ball_keys(distance))).alias("at"))
    probes = balls.select(F.col("at.segment").alias("segment"), F.col("at.value").alias("value"),
                          F.col("label").alias("src"), F.col("fingerprint").alias("probe"))
    targets = first.select(F.col("label").alias("dst"), "fingerprint", F.inline(_table_keys(distance)))
    links = (probes.join(targets, ["segment", "value"]).where((F.col("src") != F.col("dst")) & _within("probe", "fingerprint", distance))
             .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    groups = _label(first.select(F.col("label").alias("id")).distinct(), links).select(F.col("id").alias("label"), F.col("label").alias("component_id"))
    named = materialize(first.join(groups, "label").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint", "left").select("key", "fingerprint", "component_id")


def _label(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` with the smallest id of each one's component as ``label``; most have no edge."""
    edges = materialize(edges)
    if edges.isEmpty():
        return nodes.withColumn("label", F.col("id"))
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    labels = connected_components(ends, edges).select("id", "label")
    return materialize(nodes.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")))


def simhash_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                   distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's key, fingerprint as 16 hex digits and group: the smallest key linked to it.

    Texts without words form one group.  Every row gives one row; other columns are not read.
    """
    prints = materialize(fingerprints(documents, key, text, shingle))
    return near_duplicate_groups(prints, distance).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
