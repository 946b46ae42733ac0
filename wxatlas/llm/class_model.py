"""Scores of texts under a class-based bigram model.

Every word belongs to a class.  A text's probability is the product, over its words, of
the class given the previous word's class and the word given its class.  Classes come from
exchange clustering: words move between classes, one at a time, while that raises the
probability of the training text.  The commonest words move first, the others with them in
groups that share their last letters.  Then each of the others moves on its own, until few
still do.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .common import in_fold, read_table, text_slices

CLUSTERED_WORDS = 1_000   # the commonest words, which choose their classes first
ENDINGS = 250             # groups of other words, by a hash of their last three bytes
CLASSES = 40
SWEEPS = 8                # rounds over the commonest words and the groups, at most
ROUNDS = 12               # rounds over all other words, at most; half of them have their turn in each
SETTLED = 0.01            # share of all words: fewer moves in a round end the search
UNSEEN = 0.1              # added to the count of each pair of classes when words choose theirs
LISTED = 1_000_000        # neighbours in a row of the neighbour lists, about; a task holds several copies of a row
LOOKUP_WORDS = 100_000    # common words whose counts every task holds; the others' counts are joined
FLUSH_WORDS = 400_000     # distinct words that a task counts before it hands them on
JOINED_WORDS = 50_000     # words in a group of the join that numbers the others, about
TOKENS = 1_000_000        # words of whole texts that a task looks at together, at most, unless one text has more
PRIOR = 20.0              # weight of the classes' overall shares in the transition probabilities
END = b""                 # ends every text, and stands before its first word


def _words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` and the end: bytes split at ASCII white space only."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (binary) occurs in the column ``text``, ends included, as ``n``."""
    def count(batches):
        seen: Counter = Counter()
        for rows in text_slices(batches):
            for text in rows["text"].to_pylist():
                seen.update(_words(text))
            if len(seen) > FLUSH_WORDS:
                yield _rows(seen)
                seen = Counter()
        if seen:
            yield _rows(seen)

    def _rows(seen):
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def numbered(counts: DataFrame) -> DataFrame:
    """The stored table ``counts`` with a ``number`` for each word, from 0 on without gaps."""
    part = F.shiftright("row", 33)
    sizes = dict(counts.groupBy(part.cast("int")).count().collect())
    before, starts = 0, []
    for i in range(max(sizes, default=0) + 1):
        starts.append(before)
        before += sizes.get(i, 0)
    start = F.element_at(F.lit(starts).cast("array<long>"), part.cast("int") + 1)
    return counts.select("word", "n", (start + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))).cast("int").alias("number"))


@dataclass
class Vocabulary:
    """All words of the training texts as a table, and the common ones as arrays that every task holds."""

    words: DataFrame             # word, n, number: every training word
    lookup: dict[bytes, int]     # place of each common word, the commonest first
    lookup_counts: np.ndarray    # training count by place
    lookup_numbers: np.ndarray   # number by place
    tokens: int
    types: int


def learn_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the words in the column ``text`` of all rows."""
    words = numbered(materialize(word_counts(texts).withColumn("row", F.monotonically_increasing_id())))
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "word").limit(LOOKUP_WORDS).toArrow()
    return Vocabulary(words, {w: i for i, w in enumerate(top["word"].to_pylist())}, top["n"].to_numpy(), top["number"].to_numpy(), tokens, types)


def _packed(codes: np.ndarray) -> bytes:
    return pa.compress(codes.astype(np.int32).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: list[bytes], lengths: list[int]) -> np.ndarray:
    return np.frombuffer(b"".join(pa.decompress(x, 4 * n, "zstd", asbytes=True) for x, n in zip(packed, lengths)), np.int32)


def _codes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The codes of all words of ``rows``, one text after the other."""
    return _unpacked(rows["codes"].to_pylist(), rows["n_tokens"].to_pylist())


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, and ``codes`` (packed) for the words of its text.

    A common word's code is its place, that of any other training word its number after all
    places, and that of an unseen word -1 less its ending's group.  ``emitted`` sums log10 of
    one more than each word's count, over the ``n_known`` words.

    Only common words are looked up while texts are read.  Each run of texts then asks once
    for every other word in it, so neither texts nor single occurrences are joined.
    """
    lookup, common = vocabulary.lookup, len(vocabulary.lookup)
    frequency = np.log10(vocabulary.lookup_counts + 1.0)
    buckets = 1 + vocabulary.types // JOINED_WORDS
    kind = documents.schema[key].dataType.simpleString()

    def read(batches):
        first = TaskContext.get().partitionId() << 32
        for run, rows in enumerate(text_slices(batches), first):
            texts = [_words(text) for text in rows["text"].to_pylist()]
            words = list(chain.from_iterable(texts))
            codes = np.fromiter(map(lookup.get, words, repeat(-1)), np.int32, len(words))
            rare = np.flatnonzero(codes < 0)
            asked: dict[int, dict[bytes, None]] = {}
            own = [words[i] for i in rare.tolist()]
            for word in dict.fromkeys(own):
                asked.setdefault(zlib.crc32(word) % buckets, {})[word] = None
            asked = dict(sorted(asked.items()))
            place = {word: -1 - i for i, word in enumerate(chain.from_iterable(asked.values()))}
            codes[rare] = np.fromiter(map(place.__getitem__, own), np.int32, len(own))
            ends = np.cumsum([len(x) for x in texts])
            n, m = len(texts), len(asked)
            yield pa.RecordBatch.from_arrays([
                pa.array([run] * n, pa.int64()), pa.nulls(n, pa.int32()), rows["key"], pa.array([len(x) for x in texts], pa.int64()),
                pa.array([_packed(x) for x in np.split(codes, ends[:-1])], pa.binary()), pa.nulls(n, pa.binary())], names=names)
            yield pa.RecordBatch.from_arrays([
                pa.array([run] * m, pa.int64()), pa.array(list(asked), pa.int32()), pa.nulls(m, rows["key"].type), pa.nulls(m, pa.int64()),
                pa.nulls(m, pa.binary()), pa.array([b" ".join(x) for x in asked.values()], pa.binary())], names=names)

    def answer(asked: pa.Table, words: pa.Table) -> pa.Table:
        lists = [x.split(b" ") for x in asked["words"].to_pylist()]
        flat = pa.array(chain.from_iterable(lists), pa.binary())
        at = pc.fill_null(pc.index_in(flat, value_set=words["word"]), -1).to_numpy()
        codes = np.append(words["number"].to_numpy() + common, 0)[at].astype(np.int32)
        counts = np.append(words["n"].to_numpy(), 0)[at].astype(np.int64)
        unseen = np.flatnonzero(at < 0)
        codes[unseen] = [-1 - _ending(flat[i].as_py()) for i in unseen.tolist()]
        ends = np.cumsum([len(x) for x in lists])[:-1]
        return pa.table([asked["run"], asked["bucket"], *[pa.array([x.tobytes() for x in np.split(y, ends)][:len(lists)], pa.binary()) for y in (codes, counts)]],
                        names=["run", "bucket", "found", "counts"])

    def fill(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        found, counts = (np.frombuffer(b"".join(answers[c].to_pylist()), t) for c, t in (("found", np.int32), ("counts", np.int64)))
        codes = _codes(rows).copy()
        rare = codes < 0
        emitted = np.empty(len(codes))
        emitted[~rare] = frequency[codes[~rare]]
        asked = -1 - codes[rare]
        emitted[rare] = np.log10(counts[asked] + 1.0)
        codes[rare] = found[asked]
        ends = np.cumsum(rows["n_tokens"].to_numpy())
        starts = np.append(0, ends[:-1])
        return pa.table([rows["key"], rows["n_tokens"], pa.array(np.add.reduceat(codes >= 0, starts, dtype=np.int64)), pa.array(np.add.reduceat(emitted, starts)),
                         pa.array([_packed(x) for x in np.split(codes, ends[:-1])], pa.binary())], names=["key", "n_tokens", "n_known", "emitted", "codes"])

    names = ["run", "bucket", "key", "n_tokens", "codes", "words"]
    # the written table fixes which texts make a run
    parts = materialize(documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        read, f"run long, bucket int, key {kind}, n_tokens long, codes binary, words binary"))
    words = vocabulary.words.withColumn("bucket", (F.crc32("word") % buckets).cast("int"))
    answers = (parts.where("bucket is not null").select("run", "bucket", "words").groupBy("bucket").cogroup(words.groupBy("bucket"))
               .applyInArrow(answer, "run long, bucket int, found binary, counts binary"))
    return (parts.where("bucket is null").select("run", "key", "n_tokens", "codes").groupBy("run").cogroup(answers.groupBy("run"))
            .applyInArrow(fill, f"key {kind}, n_tokens long, n_known long, emitted double, codes binary").withColumnRenamed("key", key))


def _total(cells: DataFrame, width: int) -> np.ndarray:
    """The square table whose filled cells are the rows (cell, n), added up."""
    total = np.zeros(width * width, np.int64)
    rows = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # a Python row for each cell would take much more memory
    total[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return total.reshape(width, width)


def _filled(table: np.ndarray) -> pa.RecordBatch:
    filled = np.flatnonzero(table)
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(table[filled])], names=["cell", "n"])


def pair_counts(sequences: DataFrame, kind_by_code: np.ndarray) -> np.ndarray:
    """How often each kind of word follows each other kind: a square table of fixed size.

    Kinds are the commonest words and then the endings' groups.  Tasks add up their own
    table and hand on its filled cells, so what is shuffled is bounded for each task.
    """
    kinds = CLUSTERED_WORDS + ENDINGS

    def count(batches):
        table = np.zeros(kinds * kinds, np.int64)
        for rows in text_slices(batches, "n_tokens", TOKENS):
            at = kind_by_code.take(_codes(rows)).astype(np.int64)
            table += np.bincount(np.append(at[-1], at[:-1]) * kinds + at, minlength=kinds * kinds)  # the last word is an end
        yield _filled(table)

    return _total(sequences.select("n_tokens", "codes").mapInArrow(count, "cell long, n long"), kinds)


def neighbour_lists(sequences: DataFrame, tokens: int) -> DataFrame:
    """All neighbours of every word but the ``CLUSTERED_WORDS`` commonest, many words to a row.

    ``words`` and ``sizes`` say whose neighbours follow each other in ``others`` (packed):
    twice a neighbour's code, and one more if it stands before the word.
    """
    buckets = 1 + 2 * tokens // LISTED

    def listed(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, numbers of neighbours and neighbours of ``pairs``, which are sorted here: repeats pack well."""
        pairs.sort()
        word = pairs >> 32
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        return word[starts], np.diff(starts, append=len(word)), pairs & 0xFFFFFFFF

    def pairs(batches):
        for rows in text_slices(batches, "n_tokens", TOKENS):
            at = _codes(rows).astype(np.int64)
            before = np.append(at[-1:], at[:-1])
            word, other = np.append(before, at), np.append(at * 2, before * 2 + 1)
            free = word >= CLUSTERED_WORDS
            word, other = word[free], other[free]
            # words of one bucket become neighbours in the order
            span = int(word.max(initial=0)) // buckets + 1
            words, sizes, others = listed((word % buckets * span + word // buckets) << 32 | other)
            filled, starts = np.unique(words // span, return_index=True)
            words = words % span * buckets + words // span
            ends, cuts = np.append(starts[1:], len(words)), np.append(0, np.cumsum(sizes))
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *[pa.array(x, pa.binary()) for x in (
                [words[i:j].astype(np.int32).tobytes() for i, j in zip(starts, ends)], [sizes[i:j].astype(np.int32).tobytes() for i, j in zip(starts, ends)],
                [_packed(others[cuts[i]:cuts[j]]) for i, j in zip(starts, ends)])]], names=["bucket", "words", "sizes", "others"])

    def merge(rows: pa.Table) -> pa.Table:
        parts = [np.repeat(words.astype(np.int64), sizes) << 32 | others for words, sizes, others in _lists(rows.to_batches())]
        words, sizes, others = listed(np.concatenate(parts))
        return pa.table([pa.array([x], pa.binary()) for x in (words.astype(np.int32).tobytes(), sizes.astype(np.int32).tobytes(), _packed(others))],
                        names=["words", "sizes", "others"])

    return materialize(sequences.select("n_tokens", "codes").mapInArrow(pairs, "bucket int, words binary, sizes binary, others binary")
                       .groupBy("bucket").applyInArrow(merge, "words binary, sizes binary, others binary"))


def _lists(batches):
    for rows in batches:
        for row in zip(*[rows[c] for c in ("words", "sizes", "others")]):
            words, sizes = (np.frombuffer(x.as_py(), np.int32) for x in row[:2])
            yield words, sizes, _unpacked([row[2].as_py()], [int(sizes.sum())])


def class_pairs(lists: DataFrame, of: np.ndarray) -> np.ndarray:
    """How often each class follows each other class, but for pairs of two of the commonest words."""
    def count(batches):
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for words, sizes, others in _lists(batches):
            own, other, before = np.repeat(of[words], sizes).astype(np.int64), others >> 1, others & 1 == 1
            once = ~before | (other < CLUSTERED_WORDS)  # a pair of free words is in the lists of both
            near = of[other].astype(np.int64)
            table += np.bincount(np.where(before, near * CLASSES + own, own * CLASSES + near)[once], minlength=CLASSES * CLASSES)
        yield _filled(table)

    return _total(lists.mapInArrow(count, "cell long, n long"), CLASSES)


def better_classes(lists: DataFrame, of: np.ndarray, table: np.ndarray, numbers: np.ndarray, turn: int) -> list:
    """Words, and the classes that suit their neighbours better than their own do.

    Every second word has its turn, by its number, so that neighbours seldom move at the
    same time.  ``numbers`` has those of the common words by place.
    """
    smooth = table + UNSEEN
    weights = np.log(np.vstack([smooth.T, smooth]))
    cost = np.log(smooth.sum(axis=0)) + np.log(smooth.sum(axis=1))

    def move(batches):
        for words, sizes, others in _lists(batches):
            number = np.where(words < len(numbers), numbers.take(words, mode="clip"), words - len(numbers))
            mine = number // 2 % 2 == turn % 2
            others, words, sizes = others[np.repeat(mine, sizes)], words[mine], sizes[mine]
            cell = np.repeat(np.arange(len(words)), sizes) * 2 * CLASSES + (others & 1) * CLASSES + of[others >> 1]
            near = np.bincount(cell, minlength=len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            value = near @ weights - sizes[:, None] / 2 * cost
            best = value.argmax(axis=1)
            each = np.arange(len(words))
            moves = value[each, best] > value[each, of[words]] + 1e-9
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (words[moves], best[moves].astype(np.uint8))], names=["words", "classes"])

    return lists.mapInArrow(move, "words binary, classes binary").collect()


def settle_classes(lists: DataFrame, of: np.ndarray, vocabulary: Vocabulary, fixed_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word by code once few words move, and the table of class pairs.

    Each word but the commonest moves to the class that makes its neighbours likeliest.
    A round that does not make the whole text likelier is taken back.  Both halves of the
    words must have had a quiet round before the search ends.
    """
    def likelihood(table):
        weight = lambda n: (n * np.log(np.maximum(n, 1))).sum()
        return weight(table) - weight(table.sum(axis=0)) - weight(table.sum(axis=1))

    table, last = class_pairs(lists, of) + fixed_pairs, vocabulary.types
    for turn in range(ROUNDS):
        moved, after = 0, of.copy()
        for words, classes in better_classes(lists, of, table, vocabulary.lookup_numbers, turn):
            after[np.frombuffer(words, np.int32)] = np.frombuffer(classes, np.uint8)
            moved += len(classes)
        new = class_pairs(lists, after) + fixed_pairs
        if likelihood(new) > likelihood(table):
            of, table = after, new
        else:
            moved = 0
        if moved + last <= SETTLED * vocabulary.types:
            break
        last = moved
    return of, table


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each kind of word, by the exchange algorithm on its table of pairs.

    A move changes the log-likelihood only through the class pairs that it touches:
    sum of n log n over class pairs, less the same over the classes before and after.
    """
    def weight(n):
        return n * np.log(np.maximum(n, 1))

    kinds = len(pairs)
    pairs = pairs.astype(float)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    of = np.empty(kinds, np.int64)
    of[order] = np.arange(kinds) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for kind in order.tolist():
            if not (pairs[kind].any() or pairs[:, kind].any()):
                continue
            own = pairs[kind, kind]
            after, before = pairs[kind] @ member, pairs[:, kind] @ member
            old = of[kind]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            # the gain of joining each class: its row and column take up this kind's pairs
            gain = (weight(table + after) - weight(table)).sum(axis=1) + (weight(table.T + before) - weight(table.T)).sum(axis=1)
            corner = np.diag(table)
            gain += weight(corner + after + before + own) - weight(corner + after) - weight(corner + before) + weight(corner)
            gain -= weight(rows + after.sum() + own) - weight(rows) + weight(columns + before.sum() + own) - weight(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                member[kind, old], member[kind, new], of[kind] = 0, 1, new
                moved += 1
        if not moved:
            break
    return of


@dataclass
class ClassModel(Vocabulary):
    """What scoring needs: the vocabulary, and arrays."""

    class_by_number: np.ndarray  # class of every word, a byte each
    class_by_ending: np.ndarray  # class of unseen words
    transition: np.ndarray       # log10 probability of a class after a class
    class_size: np.ndarray       # log10 of each class's smoothed total


def learn_model(texts: DataFrame, vocabulary: Vocabulary | None = None) -> ClassModel:
    """Learn from the column ``text`` of all rows.

    With the ``vocabulary`` of those texts, ``texts`` are their stored rows of ``encode_texts``.
    """
    if vocabulary is None:
        vocabulary = learn_vocabulary(texts)
        texts = materialize(encode_texts(texts.select(F.lit(0).alias("key"), "text"), vocabulary, "key"))
    common, numbers = len(vocabulary.lookup), vocabulary.lookup_numbers

    def endings(batches):
        for rows in batches:
            group = np.array([_ending(w) for w in rows["word"].to_pylist()], np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (rows["number"].to_numpy(), group)], names=["numbers", "groups"])

    kind = np.zeros(common + vocabulary.types, np.int16)  # by code
    for number, groups in vocabulary.words.select("word", "number").mapInArrow(endings, "numbers binary, groups binary").toLocalIterator():
        kind[common + np.frombuffer(number, np.int32)] = CLUSTERED_WORDS + np.frombuffer(groups, np.uint8).astype(np.int16)
    kind[:common] = kind[common + numbers]
    kind[:min(CLUSTERED_WORDS, common)] = np.arange(min(CLUSTERED_WORDS, common))

    pairs = pair_counts(texts, kind)
    start = exchange_classes(pairs).astype(np.uint8)
    member = np.eye(CLASSES, dtype=np.int64)[start[:CLUSTERED_WORDS]]
    of, follows = settle_classes(neighbour_lists(texts, vocabulary.tokens), start[kind], vocabulary,
                                 member.T @ pairs[:CLUSTERED_WORDS, :CLUSTERED_WORDS] @ member)
    by_number = of[common:].copy()
    by_number[numbers] = of[:common]
    size = follows.sum(axis=0)
    share = (size + 1) / (size + 1).sum()
    transition = np.log10((follows + PRIOR * share) / (follows.sum(axis=1, keepdims=True) + PRIOR))
    return ClassModel(**vars(vocabulary), class_by_number=by_number, class_by_ending=start[CLUSTERED_WORDS:], transition=transition,
                      class_size=np.log10(size + np.bincount(by_number, minlength=CLASSES) + 1))


def score_texts(documents: DataFrame, model: ClassModel, key: str = "doc_id", text: str | None = "text") -> DataFrame:
    """Each row's key, tokens, known tokens, and log10 probabilities of its text.

    ``base_score`` is that of single words with add-one smoothing, ``score`` that of the
    class model; an unseen word counts as one event in either.  ``perplexity`` is the class
    model's, for each token.  Null and empty texts consist of their end alone.  Every row
    gives one row; other columns are not read.  Without ``text``, ``documents`` are rows of
    ``encode_texts``.
    """
    # the codes of unseen words are negative and so count from the end
    of = np.concatenate([model.class_by_number[model.lookup_numbers], model.class_by_number, model.class_by_ending[::-1]])
    transition, class_size, width = model.transition.ravel(), model.class_size, len(model.class_size)

    def score(batches):
        for rows in text_slices(batches, "n_tokens", TOKENS):
            classes, lengths = of.take(_codes(rows)).astype(np.int64), rows["n_tokens"].to_numpy()
            ends = np.cumsum(lengths)
            before = np.append(0, classes[:-1])
            before[ends - lengths] = classes[ends - 1]  # a text begins as if after an end
            value = np.add.reduceat(transition.take(before * width + classes) - class_size.take(classes), ends - lengths)
            yield pa.RecordBatch.from_arrays([*[rows[c] for c in (key, "n_tokens", "n_known", "emitted")], pa.array(value)],
                                             names=[key, "n_tokens", "n_known", "emitted", "classes"])

    encoded = documents if text is None else encode_texts(documents, model, key, text)
    scored = encoded.mapInArrow(score, f"`{key}` {documents.schema[key].dataType.simpleString()}, n_tokens long, n_known long, emitted double, classes double")
    return scored.select(
        key, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("emitted") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))).alias("base_score"),
        (F.col("emitted") + F.col("classes")).alias("score")).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model learned outside the held-out seventh.

    Texts are encoded once, for learning and for scoring.
    """
    documents = read_table(spark, tables_dir, "documents")
    vocabulary = learn_vocabulary(documents.where(~in_fold("doc_id", 7, 2)).select("text"))
    encoded = materialize(encode_texts(documents, vocabulary))
    model = learn_model(encoded.where(~in_fold("doc_id", 7, 2)), vocabulary)
    scores = score_texts(encoded, model, text=None)
    return scores.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), *[c for c in scores.columns if c != "doc_id"])
