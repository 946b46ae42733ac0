"""The corpus operators on small rows made up for these tests, odd ones included."""

import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wxatlas.llm import class_model, decontaminate, languages, mixing, shards, simhash, spot_signatures, token_counts, toxicity, url_rules

SCHEMA = "doc_id long, text string, shard string, n long"
# made up: plain, repeated, empty, blank, null and long texts, a null key, a special string
TEXTS = ["The cat sat on the mat and the dog lay by the door.", "The cat sat on the mat and the dog lay by the door.", "", " \n\t ", None,
         "word " * 3000, "x" * 5000, "A<|endoftext|> b's Été 日本 12", "!!! ???"]


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(None if i == 8 else i, t, "old", i) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return rows(spark)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = sorted((r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents, path).collect())
    assert found == sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark, empty):
    rng = np.random.default_rng(3)
    near = [int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))) for _ in range(150)]
    far = [int(x) for x in rng.integers(0, 2**63, 50)]
    values = [v - (1 << 64) if v >> 63 else v for v in near + far]
    prints = spark.createDataFrame(list(enumerate(values)), "key long, fingerprint long")
    group = list(range(len(values)))
    for i, a in enumerate(near + far):
        for j, b in enumerate((near + far)[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r["key"]: r["component_id"] for r in simhash.near_duplicate_groups(prints).collect()}
    assert found == dict(enumerate(group))
    assert simhash.simhash_groups(empty).count() == 0


def test_simhash_of_short_and_odd_texts(documents):
    found = {r["doc_id"]: r for r in simhash.simhash_groups(documents).collect()}
    assert found[1]["component_id"] == 0 and found[3]["component_id"] == found[4]["component_id"] == 2
    assert found[2]["fingerprint"] == "0" * 16
    assert found[6]["fingerprint"] == f"{xxhash.xxh64_intdigest('x' * 5000, 42):016x}"


def test_url_rules(spark):
    urls = ["http://A.example.ORG/es/1", "https://example.org/en/12?x", "http://x.org/a", "http://b.com/de/#t", "http://b.com/it/", "none", None, "http://org", "http://org"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: ("a.example.org", "example.org/es/", "block"), 1: ("example.org", "example.org/en/1", "block"), 2: ("x.org", "org/", "allow"),
                     3: ("b.com", "com/de/", "block"), 4: ("b.com", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
                     7: ("org", None, "allow"), 8: ("org", None, "allow")}


def test_shards_are_even_and_stable(documents, empty):
    names = shards.shard_names(8)
    table, fewer = shards.fill_table(names, 1009), shards.fill_table(names[:-1], 1009)
    assert max(map(table.count, names)) - min(map(table.count, names)) <= 1
    assert sum(a != b for a, b in zip(table, fewer)) < 1009 / 3
    placed = shards.assign_shards(documents, names)
    assert placed.columns == ["doc_id", "text", "n", "shard"] and placed.count() == len(TEXTS)
    assert shards.assign_shards(empty, names).count() == 0


def test_decontamination_equals_a_search_of_every_window(spark, documents, empty):
    passage = " ".join(f"w{i}" for i in range(14))
    texts = [f"Before {passage.upper()}, after", passage.replace("w7", "zz"), "short, ITEM here", None, "", passage + " " + passage, "É é", "go go go"]
    items = [("a", passage), ("b", "Short item"), ("c", "item here"), ("d", None), ("e", "..."), (None, "before"), ("f", "É é"), ("g", "go go")]
    pattern = re.compile(r"[0-9a-z\u0080-\uffff]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = {}
    for item, text in items:
        words = pattern.findall((text or "").translate(lower))
        for k in range(max(1, len(words) - 9)) if words and item else []:
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    tests = spark.createDataFrame(items, "item_id string, text string")
    for row in decontaminate.contamination(rows(spark, texts), tests).collect():
        words = pattern.findall((texts[row["doc_id"]] or "").translate(lower))
        hit, matched = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    matched |= owners
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(matched))
    assert decontaminate.contamination(empty, tests).count() == 0
    assert decontaminate.contamination(documents, tests.limit(0)).where("contaminated").count() == 0


def test_similar_signature_sets_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = list(range(40))
    sets = [sorted(set(base) - set(rng.choice(40, rng.integers(0, 9), replace=False).tolist())) for _ in range(30)] + [base, base, [1], [2]]
    prints = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<int>")
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(tuple(s), i)
    like = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    wanted = {frozenset((i, j)) for a, i in first.items() for b, j in first.items() if i < j and like(a, b) >= 0.8}
    pairs, members = spot_signatures.similar_sets(prints)
    assert {frozenset((r["a"], r["b"])) for r in pairs.collect()} == wanted
    assert {r["doc_id"]: r["set"] for r in members.collect()} == {i: first[tuple(s)] for i, s in enumerate(sets)}


def test_fingerprints_of_odd_texts(documents):
    found = {r["doc_id"]: r["fingerprint"] for r in spot_signatures.fingerprint_documents(documents).collect()}
    assert found[0] == found[1] and found[2] == found[4] and found[0] != found[5]


def test_languages_scores_and_toxicity_of_built_texts(spark, documents, empty):
    # made-up texts: two "languages", and insults that stand for toxic words
    rng = np.random.default_rng(7)
    speak = lambda parts, n: " ".join("".join(rng.choice(parts, 2)) for _ in range(n))
    north, south = ["ka", "tro", "vik", "sund"], ["lea", "mio", "rua", "nai"]
    data = [(i, speak(north if i % 2 else south, 30) + (" grobbledork" if i % 3 == 0 else ""), "n" if i % 2 else "s", int(i % 3 == 0), i % 2) for i in range(120)]
    table = spark.createDataFrame(data, "doc_id long, text string, lang string, toxic int, poor int")
    model = languages.learn_languages(languages.labelled_sample(table.where("doc_id < 60")))
    found = languages.identify_languages(table, model).join(table, "doc_id").where("doc_id >= 60")
    assert found.where("lang_pred != lang").count() == 0
    unlearned = languages.identify_languages(documents, languages.learn_languages(languages.labelled_sample(table.limit(0)))).collect()
    assert len(unlearned) == len(TEXTS) and {(r["lang_pred"], r["score"], r["foreign"]) for r in unlearned} <= {("und", 0.0, False), ("und", 0.0, None)}
    odd = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(documents, model).collect()}
    assert odd[2] == odd[3] == odd[4] == odd[None] == "und"

    learned = class_model.learn_model(table.where("doc_id < 60").select("text"))
    total = class_model.score_texts(table.where("doc_id >= 60"), learned).agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
    assert class_model.score_texts(documents, learned).count() == len(TEXTS)

    chain = toxicity.learn_chain(table.where("doc_id < 90"), table, ["poor", "toxic"])
    judged = toxicity.classify(table.where("doc_id >= 90"), chain).join(table, "doc_id")
    assert judged.where("is_toxic != (toxic = 1)").count() == 0
    assert toxicity.classify(documents, chain).count() == len(TEXTS)

    labelled = table.select("doc_id", F.when(F.col("toxic") == 1, "bad").otherwise("fine").alias("domain"))
    rates = mixing.mixing_rates(table, labelled, {"fine": 1.0, "bad": 0.0}).join(labelled, "doc_id")
    assert rates.where("(domain = 'bad') != (copies = 0)").count() == 0
    assert mixing.mixing_rates(empty, labelled, {"fine": 1.0, "bad": 0.0}).count() == 0


def test_good_text_is_repeated_until_it_has_its_share(spark):
    # made-up texts: seven good ones to each poor one, told apart by their words
    data = [(i, f"{'murk' if i % 8 == 0 else 'clear'} text", "poor" if i % 8 == 0 else "good") for i in range(2000)]
    table = spark.createDataFrame(data, "doc_id long, text string, domain string")
    mixed = mixing.mixing_rates(table, table.select("doc_id", "domain"), mixing.TARGETS).join(table, "doc_id")
    total = {r["domain"]: r["n"] for r in mixed.groupBy("domain").agg(F.sum(F.col("copies") * F.col("tokens")).alias("n")).collect()}
    assert abs(total["good"] / sum(total.values()) - 0.92) < 0.01


def test_uncommon_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    # made-up words: all end alike, and only what stands around them tells the two kinds apart
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 5)
    monkeypatch.setattr(class_model, "LOOKUP_WORDS", 30)
    texts = [(f"the n{i % 40}xyz is a v{i * 7 % 40}xyz",) for i in range(800)]
    model = class_model.learn_model(spark.createDataFrame(texts, "text string"))
    classes = {bytes(r["word"]).decode(): int(model.class_by_number[r["number"]]) for r in model.words.collect()}
    nouns, verbs = ({c for w, c in classes.items() if w.startswith(x) and w.endswith("xyz")} for x in "nv")
    assert len(nouns) == len(verbs) == 1 and nouns != verbs


def test_scores_count_every_word_and_store_less_than_the_texts(spark, monkeypatch, tmp_path):
    # made-up words: nearly all are uncommon, repeated all over, and some stand in held-out texts only
    monkeypatch.setattr(class_model, "LOOKUP_WORDS", 20)
    monkeypatch.setattr(class_model, "JOINED_WORDS", 1000)
    rng = np.random.default_rng(3)
    known = ["".join(x) for x in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (5000, 12))]
    held = {i for i in range(300) if zlib.crc32(str(i).encode()) % 7 == 2}
    texts = {i: " ".join(rng.choice(known, 1000)) + (" Unseen unseen É" if i in held else " É\u00a0é") for i in range(300)} | {300: None, 301: " \t"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    stored = lambda: sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("*.parquet") if f.is_file())
    before = stored()
    found = {r["doc_id"]: r for r in class_model.document_scores(spark, str(tmp_path)).collect()}
    assert 0 < stored() - before < sum(len(t or "") for t in texts.values())

    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] < 0


def test_proximity_matches_may_lack_any_two_words(spark):
    # made-up passage: two of its ten words are replaced, each pair once
    words = [f"w{i}" for i in range(10)]
    texts = [" ".join("changed" if k in (i, j) else w for k, w in enumerate(words)) for i in range(10) for j in range(i)]
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    found = decontaminate.contamination(rows(spark, texts[:8] + texts[9:]), items).collect()
    assert [r["n_near_items"] for r in found] == [1] * 44 and not any(r["contaminated"] for r in found)


def test_passages_are_found_without_shuffling_lists_of_words(spark):
    # texts and items are made up for the test
    from wxatlas.llm.decontaminate import find_passages

    passage = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing of it"), (3, None)], "doc_id long, text string")
    found = find_passages(documents, spark.createDataFrame([("a", passage)], "item_id string, text string"))
    assert [(r["key"], r["item"], r["start"], r["exact"]) for r in found.collect()] == [(1, "a", 1, True)]
    plans, shuffles = [found._jdf.queryExecution().executedPlan()], []
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            if kind == "ShuffleExchangeExec":
                shuffles.append(plan.schema().simpleString())
            plans.extend(plan.children().apply(i) for i in range(plan.children().size()))
    assert any("text:string" in s for s in shuffles) and not any("all:array" in s for s in shuffles)
