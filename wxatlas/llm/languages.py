"""Language identification by cross-parsing: how few phrases of a language make up a text.

Labelled text of each language is compiled into a suffix automaton, which accepts exactly
the substrings of that text.  A document is cut greedily into the longest phrases that the
language's text contains; the language that needs the fewest bits to point at them wins.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import in_fold, lanes, read_table, text_slices

SAMPLE_DOCUMENTS = 60         # labelled documents taken for each language
SAMPLE_CHARACTERS = 24_000    # characters kept of them, shared evenly by those there are; all languages together: TOTAL_CHARACTERS
TOTAL_CHARACTERS = 1_000_000
LETTERS = 62                  # letters told apart; rarer ones count as one
CLASSES = LETTERS + 2
BLOCK = 2_048                 # a new phrase begins after so many characters
UNDETERMINED = "und"


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``symbols``."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if length[target] > length[at] + 1:  # the shorter substrings that end here get a state of their own
            split = len(moves)
            moves.append(dict(moves[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            link[target] = split
            while at >= 0 and moves[at].get(symbol) == target:
                moves[at][symbol] = split
                at = link[at]
            target = split
        link[new] = target
    return moves


def phrase_table(symbols: np.ndarray) -> np.ndarray:
    """The parse as one table: ``table[state + symbol]`` is twice the next state, plus one
    where the longest match ends and the symbol begins a new phrase."""
    moves = suffix_automaton(symbols)
    table = np.zeros((len(moves), CLASSES), np.int32)
    for symbol in range(CLASSES):
        table[:, symbol] = 2 * CLASSES * moves[0].get(symbol, 0) + 1
    for state, to in enumerate(moves):
        for symbol, target in to.items():
            table[state, symbol] = 2 * CLASSES * target
    return table.ravel()


class Alphabet:
    """Maps text to small numbers: 0 for a run of anything but letters, then the commonest letters."""

    def __init__(self, sample: str):
        points, counts = np.unique(self._points(sample), return_counts=True)
        letters = np.array([p for p in points[np.argsort(-counts, kind="stable")] if chr(p).isalpha()][:LETTERS], np.int64)
        self.classes = np.zeros(0x110000, np.uint8)
        self.classes[[c for c in range(0x110000) if chr(c).isalpha()]] = CLASSES - 1
        self.classes[letters] = np.arange(1, len(letters) + 1)
        self.size = len(letters) + 1

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of ``texts`` one after the other, and how many each has."""
        ends = [self._points(t) for t in texts]
        lengths = np.array([len(p) for p in ends])
        symbols = self.classes.take(np.concatenate(ends)) if ends else np.zeros(0, np.uint8)
        owner = np.repeat(np.arange(len(texts)), lengths)
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (owner[1:] != owner[:-1])
        return symbols[keep], np.bincount(owner[keep], minlength=len(texts))


def count_phrases(table: np.ndarray, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often a longest match ends inside each text."""
    start, length, owner = lanes(lengths, BLOCK)
    state, ended = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    ends = length[::-1]
    for step in range(int(length[0]) if len(length) else 0):
        live = len(ends) - int(np.searchsorted(ends, step, side="right"))
        moved = table.take(state[:live] + symbols.take(start[:live] + step))
        ended[:live] += moved & 1
        state[:live] = moved >> 1
    return np.bincount(owner, weights=ended, minlength=len(lengths))


def labelled_sample(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Up to SAMPLE_DOCUMENTS documents of each language, chosen by the hash of their key."""
    known = documents.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = (known.select(F.col(language).alias("lang"), F.col(key).alias("key"), F.col(text).alias("text"))
              .withColumn("place", F.row_number().over(order)))
    return chosen.where(F.col("place") <= SAMPLE_DOCUMENTS).select("lang", "key", "text")


def learn_languages(sample: DataFrame) -> tuple[Alphabet, dict[str, tuple[np.ndarray, float]]]:
    """Alphabet, and each language's phrase table with the bits that point at one phrase.

    An empty sample teaches no language, and every text is then undetermined.
    """
    pieces: dict[str, list[str]] = {}
    count = max(1, sample.select("lang").distinct().count())
    room = min(SAMPLE_CHARACTERS, TOTAL_CHARACTERS // count)
    each = F.greatest(F.lit(1), F.floor(room / F.count("*").over(Window.partitionBy("lang"))).cast("int"))
    # a span from the middle of each sampled document, so that headers don't stand for the language
    begin = F.greatest(F.lit(1), ((F.length("text") - each) / 2).cast("int"))
    for row in sample.select("lang", "key", F.substring("text", begin, each).alias("text")).orderBy("lang", "key").collect():
        pieces.setdefault(row["lang"], []).append(row["text"])
    texts = {lang: " ".join(parts) for lang, parts in pieces.items()}
    alphabet = Alphabet(" ".join(texts.values()))
    tables = {}
    for lang, text in texts.items():
        symbols, _ = alphabet.symbols([text])
        tables[lang] = phrase_table(symbols), math.log2(max(2, len(symbols)))
    return alphabet, tables


def identify_languages(documents: DataFrame, model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, predicted language, score and bits per character.

    ``score`` is 0 when two languages fit equally well and nears 1 as the second needs many
    times the bits of the first.  ``bits`` is the text's cross-parsing entropy under the
    predicted language; ``foreign`` says that this is no better than spelling letters at
    random, so that no learned language fits.  Texts that are null or hold no letter get
    ``und``, score 0 and null bits.  Of languages that fit equally, the first by name wins.
    Every row gives one row; other columns are not read.
    """
    alphabet, tables = model
    names = sorted(tables)

    def identify(batches):
        for rows in text_slices(batches):
            symbols, lengths = alphabet.symbols([t or "" for t in rows["text"].to_pylist()])
            cost = np.array([count_phrases(tables[n][0], symbols, lengths) * tables[n][1] for n in names]).reshape(len(names), rows.num_rows)
            # the phrase that a text ends in counts too: it decides between languages for short texts
            whole = cost + np.array([tables[n][1] for n in names])[:, None]
            best = whole.argmin(axis=0) if names else np.zeros(rows.num_rows, int)
            ranked = np.sort(whole, axis=0)
            score = 1 - ranked[0] / ranked[1] if len(names) > 1 else np.ones(rows.num_rows) * len(names)
            bits = cost[best, np.arange(rows.num_rows)] / np.maximum(1, lengths) if names else np.zeros(rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows["key"], rows["spelled"], pa.array([names[b] if names else UNDETERMINED for b in best], pa.string()),
                 pa.array(score, pa.float64()), pa.array(bits, pa.float64())],
                names=["key", "spelled", "lang", "score", "bits"])

    spelled = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    schema = T.StructType([T.StructField("key", documents.schema[key].dataType), T.StructField("spelled", T.BooleanType()),
                           T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("bits", T.DoubleType())])
    found = documents.select(F.col(key).alias("key"), spelled.alias("spelled"), F.col(text).alias("text")).mapInArrow(identify, schema)
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("spelled"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("spelled"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("spelled"), F.col("bits")).alias("bits"),
        (F.col("spelled") & (F.col("bits") > math.log2(alphabet.size + 1))).alias("foreign"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_languages(labelled_sample(documents.where(~in_fold("doc_id", 4, 2))))
    return (identify_languages(documents, model)
            .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "bits", "foreign"))
