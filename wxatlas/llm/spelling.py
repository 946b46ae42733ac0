"""Spelling variants: rare words that lie one edit away from a much commoner one.

Letters are mapped to a few symbols.  Every string within one edit of a word's reduced form is
generated, which is far less than with the whole alphabet, and looked up among the reduced
vocabulary.  What is found is then checked on the original words.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
SYMBOLS = "abcde"
LONG = 50  # a longer word's neighbourhood would take much memory; two unchanged halves tell its pairs as well
MIN_LENGTH, MIN_COUNT, COMMONER = 5, 3, 2


def reduced(word: Column, symbols: str = SYMBOLS) -> Column:
    """``word`` with every letter replaced by one of ``symbols``, dealt in turn; others stay."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    return F.translate(word, "".join(letters), "".join(symbols[i % len(symbols)] for i in range(len(letters))))


def one_edit_neighbourhood(word: str, symbols: str = SYMBOLS) -> set[str]:
    """All strings that one inserted, deleted or replaced symbol makes of ``word``, and itself."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + s + b for a, b in cuts for s in symbols} | {a + s + b[1:] for a, b in cuts[:-1] for s in symbols}
            | {a + b[1:] for a, b in cuts})


def near_words(vocabulary: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """(word, near, near_n): every pair of words that differ by exactly one edit, in both directions."""
    found = _near_short(vocabulary.where(F.length("word") <= LONG), symbols).unionByName(_near_long(vocabulary.where(F.length("word") >= LONG)))
    return found.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))


def _near_short(vocabulary: DataFrame, symbols: str) -> DataFrame:
    def surround(batches):
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                keys = [list(one_edit_neighbourhood(r, symbols)) for r in rows["reduced"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["word"], pa.array(keys, pa.list_(pa.string()))], names=["word", "keys"])

    spread = vocabulary.repartition(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    around = spread.select("word", reduced(F.col("word"), symbols).alias("reduced")).mapInArrow(surround, "word string, keys array<string>")
    own = around.select("word", F.explode("keys").alias("key")).select("word", F.xxhash64("key").alias("key"))
    others = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64(reduced(F.col("word"), symbols)).alias("key"))
    # the neighbourhoods are many times the vocabulary, so only the latter is held, a part in each task
    return own.join(others.hint("shuffle_hash"), "key").drop("key")


def _near_long(vocabulary: DataFrame) -> DataFrame:
    """Pairs with a word of more than ``LONG`` letters: the edit leaves their beginnings or their ends alike."""
    ends = F.explode(F.array(F.concat(F.lit("<"), F.left("word", F.lit(LONG // 2))), F.concat(F.lit(">"), F.right("word", F.lit(LONG // 2)))))
    own = vocabulary.select("word", "n", ends.alias("end"))
    others = own.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "end")
    return own.join(others, "end").where(F.greatest(F.length("word"), F.length("near")) > LONG).select("word", "near", "near_n").distinct()


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      commoner: float = COMMONER) -> DataFrame:
    """Groups of spellings among ``words``, one row per occurrence of a word.

    Words of at least ``min_length`` characters and ``min_count`` occurrences (``n``) are
    returned once each.  ``n_near`` of them are one edit away; ``form`` is the commonest of these
    (the first in the alphabet on a tie) if it is at least ``commoner`` times as common, and
    ``form_n`` its count.  ``root`` is where following the forms ends, or the word itself.  Null
    words are ignored, other columns not read; an empty table gives an empty one.
    """
    if commoner <= 1:
        raise ValueError("a form must be commoner than the word, or forms could lead in a circle")
    counted = words.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))  # strings compare by code point
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    commonest = F.when(-F.col("best.order") >= commoner * F.col("n"), F.col("best"))
    variants = materialize(vocabulary.join(near, "word", "left").select(
        "word", commonest["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-commonest["order"]).alias("form_n")))
    roots = _roots(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``root`` to its end for every word: each round doubles the steps taken.

    Counts at least double along the way, so a handful of rounds reach every end.
    """
    while True:
        steps = materialize(steps)
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("_further", "root").alias("root"))
