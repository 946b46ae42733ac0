"""Token ids of whole documents in compressed binary blocks, and their way back.

Documents are laid end to end in the order of their keys and cut into blocks of equally many
ids.  A block is turned into planes: all lowest bytes (or bits) of its ids, then all second
ones, and so on.  Each plane is compressed on its own with zstandard; high planes hold almost
nothing.  The blocks are a Parquet table, which any store of Spark's takes and any Parquet
reader opens, beside an index of the position at which each block begins.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from ..session import work_dir
from .common import read_table, text_slices

BLOCK_IDS = 65_536
END_ID = 1
MARK, WORDS_A_TEXT = "0", 10_000
REMEMBERED_WORDS = 600_000  # a worker keeps the ids of at most so many distinct words

_encoders: dict[str, WordEncoder] = {}


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of 32-bit ids, lowest first, up to the last that isn't all zero."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        planes = np.unpackbits(planes, axis=1, bitorder="little")
    planes = planes.T
    used = np.flatnonzero(planes.any(axis=1))
    pack = zstandard.ZstdCompressor().compress
    return [pack((np.packbits(p) if plane_bits == 1 else p).tobytes()) for p in planes[:used[-1] + 1 if len(used) else 0]]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids that ``to_planes`` took apart."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.zeros((32 // plane_bits, n_ids), np.uint8)
    for row, plane in zip(rows, planes):
        values = np.frombuffer(unpack(plane), np.uint8)
        row[:] = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
    rows = np.ascontiguousarray(rows.T)
    return (np.packbits(rows, axis=1, bitorder="little") if plane_bits == 1 else rows).view("<u4").ravel()


class WordEncoder:
    """Encodes texts word by word for a tokenizer that drops white space, where equal words have equal ids.

    Distinct words are encoded once and remembered, up to ``most`` of them.
    """

    def __init__(self, tokenizer, most: int = REMEMBERED_WORDS):
        self.tokenizer, self.most, self.known = tokenizer, most, {}
        self.ids, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)  # of the known words, in the order in which they came

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of each word's.

        Thousands of words go through the tokenizer as one text, which costs half of one call
        for each.  A zero marks where each ends, so words with a zero in them go one by one.
        """
        encode = lambda texts: [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        mark = encode([MARK])[0][0]
        texts, together = [], [w for w in words if MARK not in w]
        for i in range(0, len(together), WORDS_A_TEXT):
            texts.append(f" {MARK} ".join([*together[i:i + WORDS_A_TEXT], ""]))
        marked = np.concatenate([np.empty(0, np.uint32), *encode(texts)])
        pieces = iter(np.diff(np.flatnonzero(marked == mark), prepend=-1) - 1)
        if len(together) == len(words):
            return marked[marked != mark], np.fromiter(pieces, np.int64, len(words))
        alone = iter(encode([w for w in words if MARK in w]))
        marked, at, found = marked[marked != mark], 0, []
        for word in words:
            if MARK in word:
                found.append(next(alone))
            else:
                size = next(pieces)
                found.append(marked[at:at + size])
                at += size
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and how many each has."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = words.flatten().dictionary_encode()
        named = distinct.dictionary.to_pylist()
        new = [w for w in named if w not in self.known]
        new_ids, new_sizes = self._encode_words(new)
        ids, sizes = np.concatenate([self.ids, new_ids]), np.concatenate([self.sizes, new_sizes])
        place = dict(zip(new, range(len(self.known), len(sizes))))
        number = np.fromiter((self.known[w] if w in self.known else place[w] for w in named), np.int64, len(named))
        if len(sizes) <= self.most:
            self.known |= place
            self.ids, self.sizes = ids, sizes
        used = number[distinct.indices.to_numpy()]
        lengths = sizes[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[used] - ends[:-1], lengths)]
        text_ends = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return np.insert(ids, text_ends[1:], end_id), np.diff(text_ends) + 1


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, which serves one task after another.

    A function of the module, as what a task's own function refers to is copied for each task.
    """
    from tokenizers import Tokenizer

    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _encoders.clear()
        _encoders[definition] = WordEncoder(Tokenizer.from_str(definition))
    return _encoders[definition]


def _definition(tokenizer: str) -> str:
    """The text of a tokenizer's file, if it drops white space and a number's digits stand alone."""
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    encode = lambda text: Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    if encode(f"a {MARK} b") != encode("a") + encode(MARK) + encode("b") or encode(f"{MARK}{MARK}") != 2 * encode(MARK):
        raise ValueError(f"{tokenizer} gives words other ids beside white space or other digits")
    return definition


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS, plane_bits: int = 8) -> None:
    """Write the ids of all documents to a new ``folder``, in ascending order of ``key``.

    ``tokenizer`` is the path of a ``tokenizer.json`` on the submitting machine that drops
    white space.  ``plane_bits`` is 8 for byte planes, 1 for bit planes.  Null and empty texts
    have the end id only; null keys come first; documents with the same key are laid in the
    order of their texts.  Other columns are not read; an empty table gives empty files.
    """
    definition = _definition(tokenizer)

    def pack(batches):
        encoder = _encoder(definition)
        part, start, ids, owners = TaskContext.get().partitionId(), 0, np.empty(0, np.uint32), []

        def blocks(stop):
            nonlocal start, ids, owners
            found = []
            for first in range(0, stop, block_ids):
                own = ids[first:min(stop, first + block_ids)]
                end = start + len(own)
                touching = next((i for i, o in enumerate(owners) if o["start"] >= end), len(owners))
                found.append({"part": part, "start": start, "n_ids": len(own), "planes": to_planes(own, plane_bits), "documents": owners[:touching]})
                left = touching and owners[touching - 1]["start"] + owners[touching - 1]["n_tokens"] > end
                start, owners = end, owners[touching - left:]
            ids = ids[stop:]
            return pa.RecordBatch.from_pylist(found, schema)

        for rows in text_slices(batches):
            new, counts = encoder.encode(rows["text"], end_id)
            starts = start + len(ids) + np.cumsum(counts) - counts
            owners += [dict(zip(("key", "start", "n_tokens"), d)) for d in zip(rows["key"].to_pylist(), starts.tolist(), counts.tolist())]
            ids = np.concatenate([ids, new])
            yield blocks(len(ids) // block_ids * block_ids)
        yield blocks(len(ids))

    spark, key_type = documents.sparkSession, documents.schema[key].dataType
    owner = T.StructType([T.StructField("key", key_type), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType())])
    table = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("n_ids", T.IntegerType()),
                          T.StructField("planes", T.ArrayType(T.BinaryType())), T.StructField("documents", T.ArrayType(owner))])
    schema = to_arrow_schema(table)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = texts.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(pack, table).write.parquet(f"{folder}/blocks")
    index = spark.read.parquet(f"{folder}/blocks").select("part", "start", "n_ids")
    # one row for each writing task: few enough for one window and a broadcast
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    (index.join(F.broadcast(before), "part").select("part", "start", "n_ids", (F.col("before") + F.col("start")).alias("position"),
                                                    F.lit(plane_bits).alias("plane_bits")).write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """key, start, n_tokens and ids of the documents in a folder that ``write_token_files`` wrote.

    ``start`` is the number of ids before the document in the whole folder; ``ids`` holds
    little-endian 32-bit integers.  With ``first`` and ``last`` only the blocks that hold these
    positions are read, and of documents that reach beyond these blocks only the part within.
    """
    index = spark.read.parquet(f"{folder}/index")
    if first is not None:
        index = index.where(F.col("position") + F.col("n_ids") > first)
    if last is not None:
        index = index.where(F.col("position") <= last)
    blocks = spark.read.parquet(f"{folder}/blocks").join(index.drop("n_ids"), ["part", "start"])
    key_type = blocks.schema["documents"].dataType.elementType["key"].dataType
    piece = T.StructType([T.StructField("key", key_type), *[T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "offset")],
                          T.StructField("ids", T.BinaryType())])
    schema = to_arrow_schema(piece)

    def pieces(whole: bool):
        """Documents within one block, or the pieces of those that cross its edges."""
        def take(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    ids, start, end = None, row["start"], row["start"] + row["n_ids"]
                    found = []
                    for d in row["documents"]:
                        a, b = d["start"], d["start"] + d["n_tokens"]
                        if whole == (a >= start and b <= end):
                            if ids is None:
                                ids = from_planes(row["planes"], row["n_ids"], row["plane_bits"])
                            own = ids[max(a, start) - start:min(b, end) - start]
                            found.append({"key": d["key"], "start": a - start + row["position"], "n_tokens": d["n_tokens"],
                                          "offset": max(a, start) - a, "ids": own.tobytes()})
                    yield pa.RecordBatch.from_pylist(found, schema)

        return blocks.mapInArrow(take, piece)

    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda p: p["ids"]), "")
    crossing = pieces(False).groupBy("key", "start", "n_tokens").agg(F.unhex(joined).alias("ids"))
    return pieces(True).select("key", "start", "n_tokens", "ids").unionByName(crossing)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and CRC-32 of every document's ids, read back from the files written for them."""
    folder = work_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
