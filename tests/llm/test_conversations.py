"""Repair of conversations, against a plain search of every conversation as a whole.

All turns are made up for these tests.
"""

import random

import pytest

from wxatlas.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position int, blank string"
BLANK = " \t\n\v\f\r"


NAMES = {"u": "user", "a": "assistant"}


def with_inserted(best):
    for _ in range(3):
        for last in ("", "s", "u", "a"):
            then = "a" if last == "u" else "u"
            if then in best:
                cost, audit, turns = best[then]
                option = (cost + 2, "I" + audit, ((NAMES[then], ""), *turns))
                best[last] = min(best.get(last, option), option)
    return best


def plain_repair(rows):
    """Report and repaired turns of [(turn, role, text)] in order."""
    seen, told = set(), []
    for _, role, text in rows:
        ending = text.rstrip(BLANK)
        told.append((role, text, "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else ""))
        seen.add((role, text))

    # (cost, audit, turns) of the rest of the conversation, by the last turn so far
    best = with_inserted({"": (0, "", ()), "a": (0, "", ())})
    for role, text, fault in reversed(told):
        before, cut = {}, fault == "truncated"
        for last in ("", "s", "u", "a"):
            then = "a" if last == "u" else "u"
            options = [(3, "D", (), last)]
            if fault not in ("blank", "duplicate"):
                options.append((2 + cut, "R", ((NAMES[then], text),), then))
                if role[:1] == then or (role[:1], last) == ("s", ""):
                    options.append((cut, "K", ((role, text),), role[:1]))
            before[last] = min((c + best[to][0], e + best[to][1], t + best[to][2]) for c, e, t, to in options)
        best = with_inserted(before)
    cost, audit, turns = best[""]
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    faults = [sum(f == name for _, _, f in told) for name in ("blank", "duplicate", "truncated")]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *faults, sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), list(turns)


def repaired(spark, rows, bits):
    turns, report = repair_conversations(spark.createDataFrame([(*r, 0, "other") for r in rows], SCHEMA), chunk_bits=bits)
    kept = {}
    for r in sorted(turns.collect(), key=lambda r: (r["part"], r["place"])):
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: (tuple(r)[1:], kept.get(r["conv_id"], [])) for r in report.collect()}


@pytest.mark.parametrize("bits", [1, 12])
def test_repair_equals_a_plain_search(spark, bits):
    rng = random.Random(bits)
    rows = []
    for conversation in [None, *range(60)]:
        likely = rng.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "tool"], ["tool", "assistant"]])
        for turn in range(rng.choice([1, 2, 3, 6, 25])):
            text = rng.choice(["", " \n", "Yes.", "Yes.", f"Said {turn}.", f"Said {turn}!\n", f"Cut {turn}", "é" * 50 + str(turn)])
            number = None if (conversation, turn) == (5, 0) else 3 * turn if conversation == 7 else turn
            rows.append((conversation, number, rng.choice(likely), text))
    rows += [r for r in rows if rng.random() < 0.1]
    # rows of one conversation share a number only if they are copies, so their order is settled
    own = {c: sorted((r[1:] for r in rows if r[0] == c), key=lambda r: (r[0] is not None, r[0] or 0)) for c in {r[0] for r in rows}}
    assert repaired(spark, rows, bits) == {c: plain_repair(turns) for c, turns in own.items()}


def test_nulls_and_an_empty_table(spark):
    found = repaired(spark, [(1, None, None, "Lost."), (1, None, "user", None), (2, 4, "assistant", "Well?"), (3, 0, "user", "")], 12)
    assert found[1] == ((0, 1, 0, 0, 1, 6, "DD"), [])
    assert found[2] == ((0, 0, 0, 0, 0, 2, "IK"), [("user", ""), ("assistant", "Well?")])
    assert found[3] == ((0, 1, 0, 0, 0, 3, "D"), [])
    turns, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert turns.count() == report.count() == 0
