"""Benchmark passages in training documents, found through positional postings.

Test items are cut into windows of consecutive words.  The rarest words of each window, two
more than a match may lack, have their postings stored: word, document and position.  A match
holds at least two of them, so the lists are intersected first, for words of one window that
stand near each other.  Only around these places are the documents' words read again.  Shifted
by its word's offset in the window, a place says where the window would begin, and the words
around it tell whether the others stand at their offsets too.  The long lists of common words
are never stored, shuffled or read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .common import ascii_lower, read_table

WINDOW_WORDS = 10
NEAR_SHARE = 0.8    # of a window's words, in any order, for a proximity match
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"   # what separates words: ASCII but letters and digits
WORD = BREAKS.replace("[", "[^", 1)


def _split(text: str) -> Column:
    """The words of ``text`` as written; the first and last may be empty."""
    return F.split(F.coalesce(F.col(text), F.lit("")), BREAKS)


def test_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Every window of every item: item, phrase, words.  A shorter item is one window."""
    words = F.filter(F.split(ascii_lower(F.col(text)), BREAKS), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (items.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
            .withColumn("start", F.explode(starts)).select("item", F.slice("words", F.col("start"), F.lit(size)).alias("words"))
            .withColumn("phrase", F.array_join("words", " ")).distinct())


def rare_words(windows: DataFrame, tokens: DataFrame, near_share: float) -> DataFrame:
    """The words through which each window is found: window, ``needed`` words, ``word``, ``offset`` and ``rank``.

    ``rank`` counts from 0 for the word that is rarest in ``tokens``.  A match may lack all but
    two of a window's words listed here; words that no document holds are left out.
    """
    vocabulary = materialize(windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct())
    frequency = materialize(tokens.select(F.explode("all").alias("word")).select(F.lower("word").alias("word"))
                            .join(vocabulary, "word").groupBy("word").count())
    distinct = F.size(F.array_distinct("words"))
    placed = windows.select("*", F.ceil(distinct * near_share).cast("int").alias("needed"), F.posexplode("words").alias("offset", "own"))
    return (placed.where(F.array_position("words", F.col("own")) == F.col("offset") + 1)
            .withColumn("word", F.lower("own")).join(frequency, "word", "left")
            .groupBy("item", "phrase", "words", "needed")
            .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset"))).alias("ranked"))
            .select("item", "phrase", "words", "needed", F.posexplode(F.slice("ranked", F.lit(1), distinct - F.col("needed") + 2)).alias("rank", "of"))
            .select("item", "phrase", "words", "needed", "rank", "of.*").where(F.col("count") > 0).drop("count"))


def promising_places(postings: DataFrame, rare: DataFrame, size: int) -> DataFrame:
    """Where two of a window's ``rare`` words stand less than ``size`` words apart: key, text_hash, ``places``.

    A window of one repeated word is found through that word alone.
    """
    numbers = rare.select("item", "phrase", "needed", "offset", F.xxhash64("word").alias("word"))
    other = numbers.select("item", "phrase", F.col("offset").alias("at"), F.col("word").alias("other"))
    # words that differ only in the case of accented letters share a posting list
    pairs = materialize(numbers.join(other, ["item", "phrase"]).where("word <= other AND offset != at").select("word", "other").distinct())
    lone = numbers.where("needed < 2").select("word").distinct()
    text = Window.partitionBy("key", "text_hash").orderBy("position").rangeBetween(1, size - 1)
    near = (postings.withColumn("near", F.collect_list(F.struct("word", "position")).over(text))
            .select("key", "text_hash", "position", F.col("word").alias("own"), F.inline("near").alias("next", "then")))
    together = (near.withColumns({"word": F.least("own", "next"), "other": F.greatest("own", "next")}).join(pairs, ["word", "other"])
                .select("key", "text_hash", F.explode(F.array("position", "then")).alias("position")))
    return (together.unionByName(postings.join(lone, "word").select("key", "text_hash", "position"))
            .groupBy("key", "text_hash").agg(F.collect_set("position").alias("places")))  # no more than the text has words


def find_passages(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text",
                  size: int = WINDOW_WORDS, near_share: float = NEAR_SHARE) -> DataFrame:
    """Where windows of ``items`` occur: document key and ``text_hash``, item, ``start`` and
    ``length`` in words, and ``exact``.

    An exact match has the window's words in order.  A proximity match has at least
    ``near_share`` of them in any order around one of the window's rarest words.  Words are compared
    with A-Z in lower case.  Items with a null key are skipped, and equal windows of several
    items match for each.
    """
    windows = materialize(test_windows(items, item_key, text, size))
    # the words' written form is split, and only single words are put in lower case to look them up
    tokens = documents.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), _split(text).alias("all"))
    rare = materialize(rare_words(windows, tokens, near_share))
    sought = materialize(rare.select("word").distinct())
    postings = materialize(
        tokens.select("key", "text_hash", F.posexplode("all").alias("position", "written"))
        .withColumn("word", F.lower("written")).join(sought, "word").select(F.xxhash64("word").alias("word"), "key", "text_hash", "position"))
    places = materialize(promising_places(postings, rare, size))

    # texts travel as they are, since their words as a list take more than twice the room; the
    # places grow with the documents, so both sides are sorted at every size
    texts = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    same = texts["key"].eqNullSafe(places["key"]) & (texts["text_hash"] == places["text_hash"])
    first = F.greatest(F.lit(1), F.col("position") - size + 2)  # positions count from 0, slices from 1
    around = (texts.join(places.hint("merge"), same).select(texts["key"], texts["text_hash"], _split("text").alias("all"), "places")
              .select("key", "text_hash", "all", F.explode("places").alias("position"))
              .select("key", "text_hash", "position", (F.col("position") + 2 - first).alias("at"),
                      F.split(ascii_lower(F.array_join(F.slice("all", first, F.lit(2 * size - 1)), " ")), " ").alias("around"))
              .withColumn("word", F.lower(F.element_at("around", F.col("at")))))
    # a match may lack all but one of these words, so it is found through one of them
    anchors = rare.where(F.col("rank") <= F.size(F.array_distinct("words")) - F.col("needed")).withColumn("length", F.size("words")).drop("rank")
    begin = F.col("at") - F.col("offset")
    there = F.when(begin > 0, F.array_join(F.slice("around", begin, F.col("length")), " "))
    near = F.size(F.array_intersect("words", "around")) >= F.col("needed")
    return (around.join(anchors, "word")
            .withColumn("exact", F.coalesce(there == F.col("phrase"), F.lit(False))).where(F.col("exact") | near)
            .select("key", "text_hash", "item", (F.col("position") - F.col("offset")).alias("start"), "length", "exact").distinct())


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text",
                  size: int = WINDOW_WORDS) -> DataFrame:
    """For each row its key, words, words inside exact matches, the items matched and a verdict.

    ``n_near_items`` counts items with proximity matches or exact ones; these alone do not
    make a document contaminated.  Null and empty texts have no words.  Every row gives one
    row; rows with equal key and text share their matches.
    """
    found = materialize(find_passages(documents, items, key, item_key, text, size))
    spans = F.collect_set(F.when(F.col("exact"), F.struct("start", "length")))
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    # no longer than the document or the list of items
    by_text = materialize(found.groupBy("key", "text_hash").agg(
        spans.alias("spans"), F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.count_distinct("item").alias("n_near_items")).withColumn("n_hit", F.size(hit)).drop("spans"))
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    same = rows["key"].eqNullSafe(by_text["key"]) & (rows["text_hash"] == by_text["text_hash"])
    listed = F.coalesce("items", F.array().cast("array<string>"))
    hits = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(by_text, same, "left").select(
        rows["key"].alias(key), "n_words", hits.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"), listed.alias("items"))


def remove_contaminated(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the rows that hold a window of an item, columns as they are."""
    found = find_passages(documents, items, key, text=text, near_share=1.0).where("exact")
    leaked = materialize(found.select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).distinct())
    return documents.join(leaked, documents[key].eqNullSafe(leaked["_key"]) & (F.xxhash64(documents[text]) == leaked["_hash"]), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
