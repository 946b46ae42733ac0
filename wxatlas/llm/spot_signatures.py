"""Document fingerprints from spot signatures: what follows common words.

Wherever a very common word stands, it and the next content words form a signature.  Page
furniture rarely has such words, so the set of signatures describes the running text.  Two
texts are as alike as their sets (Jaccard).  Sets of too different sizes cannot be alike,
so the search compares only neighbouring size classes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize

CHAIN = 2            # content words in a signature
REACH = 5            # words after the anchor among which they are looked for
FEW = 10             # signatures below which a text's words count too
MIN_LIKENESS = 0.8
# common words of English, German, French and Spanish; they are anchors and never content
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was with
au aux dans de des du en est et la le les pas pour que qui sur un une
al con del el las lo los no para por se su una y
als auf das dem den der des die ein eine für ich im ist mit nicht sich und von zu""".split()
BREAKS = r"[^\p{L}\p{N}]+"


def spot_signatures(text: Column) -> Column:
    """The sorted set of hashed signatures in ``text``.

    A text with few, which only short or unusual ones have, is also described by its words;
    one without words by its characters.  Null counts as empty.
    """
    common = sorted(set(ANCHORS))

    def described(words: Column) -> Column:
        # a content word is marked by a leading blank, so that the common words are consulted once a word
        marked = F.transform(words, lambda w: F.when(w.isin(*common), w).otherwise(F.concat(F.lit(" "), w)))
        plain = F.transform(words, lambda w: F.hash(w))
        whole = F.array(F.hash(F.coalesce(text, F.lit(""))))
        return _let(_let(marked, chains), lambda found: (
            F.when(F.size(found) >= FEW, found).when(F.size(words) > 0, F.concat(found, plain)).otherwise(whole)))

    def chains(marked: Column) -> Column:
        def chain(anchor: Column, i: Column) -> Column:
            following = F.filter(F.slice(marked, i + 2, F.lit(REACH)), lambda w: w.startswith(" "))
            return F.when(~anchor.startswith(" "), _let(following, lambda f: F.when(
                F.size(f) >= CHAIN, F.hash(anchor, F.slice(f, 1, CHAIN)))))

        return F.array_compact(F.transform(marked, chain))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS), lambda w: w != "")
    return F.array_sort(F.array_distinct(_let(words, described)))


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` mentions it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text; equal sets give equal fingerprints."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two sets of signatures, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def fingerprint_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``signatures`` and ``fingerprint``; other columns are not read."""
    return documents.select(F.col(key), spot_signatures(F.col(text)).alias("signatures")).withColumn("fingerprint", fingerprint(F.col("signatures")))


def similar_sets(prints: DataFrame, key: str = "doc_id", least: float = MIN_LIKENESS) -> tuple[DataFrame, DataFrame]:
    """All pairs of different sets at least ``least`` alike, and which rows have which set.

    ``prints`` comes from fingerprint_documents.  Returns pairs (a, b, likeness) of sets, and
    members (``set``, key); a set is named by its smallest key.  Rows with equal sets are
    thus linked through their set and never paired with each other.

    Size classes are wide enough for a match to lie in the same or the next class.  A match
    must also share one of each set's rarest signatures, as many as it could do without.
    """
    sets = materialize(prints.where(F.col(key).isNotNull()).groupBy("signatures").agg(F.min(key).alias("set"))
                       .withColumn("n", F.size("signatures")))
    members = prints.join(sets, "signatures").select("set", key)
    counts = sets.select(F.explode("signatures").alias("signature")).groupBy("signature").agg(F.count("*").alias("uses"))
    ranked = (sets.select("set", "n", F.explode("signatures").alias("signature")).join(counts, "signature")
              .groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "signature"))).alias("ranked")))
    spare = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    size_class = F.floor(F.log(F.col("n").cast("double")) / -math.log(least))
    keys = materialize(ranked.select("set", "n", size_class.alias("class"), F.explode(F.slice("ranked.signature", F.lit(1), spare)).alias("signature")))
    larger = keys.select(F.col("set").alias("b"), F.col("n").alias("n_b"), F.explode(F.array("class", F.col("class") - 1)).alias("class"), "signature")
    candidates = (keys.withColumnRenamed("set", "a").join(larger, ["class", "signature"])
                  .where((F.col("n") < F.col("n_b")) | ((F.col("n") == F.col("n_b")) & (F.col("a") < F.col("b"))))
                  .where(F.col("n") >= F.col("n_b") * least - 1e-9).select("a", "b").distinct())
    named = lambda name: sets.select(F.col("set").alias(name), F.col("signatures").alias(f"of_{name}"))
    pairs = (candidates.join(named("a"), "a").join(named("b"), "b")
             .select("a", "b", likeness(F.col("of_a"), F.col("of_b")).alias("likeness")).where(F.col("likeness") >= least))
    return pairs, members
