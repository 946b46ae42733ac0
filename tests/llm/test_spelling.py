"""Spelling variants against a plain comparison of words.

The words are made up for these tests.
"""

import random
from collections import Counter

from wxatlas.llm.spelling import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def plain_variants(words):
    """{word: (form, root, n, n_near, form_n)} from the occurrences of all words."""
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 5 and n >= 3}
    shorter = lambda w: {w} | {w[:i] + w[i + 1:] for i in range(len(w))}
    sharing = {}  # words one edit apart are equal once each has lost at most a letter
    for w in counts:
        for s in shorter(w):
            sharing.setdefault(s, []).append(w)
    near = {w: [v for v in {v for s in shorter(w) for v in sharing[s]} if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def test_variants_equal_a_plain_comparison(spark):
    rng = random.Random(11)
    words = [None, None, None, "", "÷÷÷÷÷", "÷÷÷÷÷", "÷÷÷÷÷", *["long" * 500] * 3, *["long" * 250 + "x" + "long" * 250] * 7]
    words += [w for w in ("a" * 49, "a" * 50, "a" * 51, "a" * 52, "b" + "a" * 50) for _ in range(len(w) - 46)]
    for _ in range(400):
        word = "".join(rng.choices("abzé", k=rng.choice([4, 5, 5, 6, 7])))
        words += [word] * rng.choice([1, 2, 3, 4, 7, 15, 40, 100])
    table = spark.createDataFrame([(w, "x", 1) for w in words], "word string, form string, n long")
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(table).collect()}
    assert found == plain_variants(words)
    assert any(root != form for form, root, *_ in found.values() if form)
    assert spelling_variants(table.limit(0)).count() == 0
