"""Repair of damaged conversations with the cheapest edits, by a rank-convergent Viterbi search.

A sound conversation has an optional system turn, then pairs of a user's and an assistant's
turn.  Long conversations are cut into chunks that are searched side by side: each chunk
works backwards from a guessed vector of remaining costs, and fix-up passes rerun it from
the vectors that its neighbours came to, only until old and new differ by a constant.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.joins import materialize
from .common import join_same

BLANKS = " \t\n\x0b\f\r"
CHUNK_BITS = 12  # a chunk holds at most 2 ** CHUNK_BITS distinct turns of one conversation

# A conversation's state is its last turn: none yet, the system's, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FITS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = (USER, USER, ASSISTANT, USER)  # the turn that can be inserted, or made by a new role
CLOSING = ("", "II", "I", "")  # inserted turns that complete the last pair
END = tuple(2 * len(edits) for edits in CLOSING)
LEGAL = {"su", "ua", "au"}


def _edits(state: int, initial: str, truncated: bool) -> list[tuple[str, int, int]]:
    """The edits open to a turn in ``state``, by their initials: (initial, cost, state after)."""
    keep = FITS.get(initial, {}).get(state)
    return [("D", 3, state), ("I", 2, NEXT[state]), *([("K", truncated, keep)] if keep is not None else []),
            ("R", 2 + truncated, NEXT[state])]


@lru_cache(maxsize=None)
def _costs(initial: str, truncated: bool, after: tuple[int, ...]) -> tuple[int, ...]:
    """Remaining costs before a turn, by state, from those after it."""
    costs = [min(cost + after[to] for edit, cost, to in _edits(state, initial, truncated) if edit != "I") for state in range(4)]
    for _ in range(3):  # inserted turns lead from one state to the next
        costs = [min(own, 2 + costs[NEXT[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def _before(initial: str, truncated: bool, after: tuple[int, ...]) -> tuple[int, ...]:
    """As ``_costs``, less their minimum: vectors that differ by a constant become equal."""
    costs = _costs(initial, truncated, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def _trace(state: int, initial: str, truncated: bool, after: tuple[int, ...]) -> tuple[str, int]:
    """The least of the cheapest edits up to and including a turn's own, and the state after it."""
    costs, audit = _costs(initial, truncated, after), ""
    while True:
        for edit, cost, to in _edits(state, initial, truncated):
            if cost + (costs if edit == "I" else after)[to] == costs[state]:
                break
        audit, state = audit + edit, to
        if edit != "I":
            return audit, state


def _searched(rows: list[dict]) -> list[tuple[str, bool]]:
    """Initial and truncation of the turns that may stay; others are deleted whatever the costs."""
    return [(r["initial"], r["truncated"]) for r in rows if not (r["blank"] or r["duplicate"])]


def _first_run(turns: list[tuple[str, bool]], end: tuple[int, ...]) -> tuple[int, ...]:
    for turn in reversed(turns):
        end = _before(*turn, end)
    return end


def _fix_up(turns: list[tuple[str, bool]], guess: tuple[int, ...], start: tuple[int, ...], end: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before a chunk for ``end`` after it, given that ``guess`` led to ``start``."""
    for turn in reversed(turns):
        if guess == end:
            return start
        guess, end = _before(*turn, guess), _before(*turn, end)
    return start if guess == end else end


def _facts(turns: DataFrame) -> DataFrame:
    """One row per distinct turn with its copies; ``content`` stands for conversation, role and text."""
    ending = F.rtrim("text", F.lit(BLANKS))
    return turns.groupBy("conversation", "turn", "role", "content", (ending == "").alias("blank"),
                         (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("truncated")).agg(F.count("*").alias("copies"))


def _chunks(facts: DataFrame, bits: int) -> DataFrame:
    """Runs of a conversation's turns in order, each of at most 2 ** ``bits`` rows, named by their first position."""
    repeated = (facts.where("NOT blank").groupBy("content").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("content", "first"))
    told = facts.join(repeated, "content", "left").withColumn(
        "duplicate", ~F.col("blank") & F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn")))
    order = ["conversation", "turn", "role", "content"]
    placed = told.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id())
    row = F.struct("position", F.substring("role", 1, 1).alias("initial"), "role", "content", "copies", "blank", "duplicate", "truncated")
    return (placed.groupBy("conversation", F.shiftright("position", bits).alias("block")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select("conversation", F.col("rows")[0]["position"].alias("part"), "rows"))


def _vector(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split()))


def _text(vector: tuple[int, ...]) -> str:
    return " ".join(map(str, vector))


def _runs(chunks: DataFrame, ends: list[str]) -> DataFrame:
    """(part, before, after): what each chunk makes of each vector of ``ends``; the first is the guess."""
    def run(batches):
        for batch in batches:
            found = []
            for part, rows in zip(batch["part"].to_pylist(), batch["rows"].to_pylist()):
                turns, guess = _searched(rows), END
                start = _first_run(turns, guess)
                found += [(part, end, _text(_fix_up(turns, guess, start, _vector(end)))) for end in ends]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "after", "before"), x)) for x in found], run_schema)

    run_schema = pa.schema([("part", pa.int64()), ("after", pa.string()), ("before", pa.string())])
    return chunks.select("part", "rows").mapInArrow(run, "part long, after string, before string")


def _followed(steps: DataFrame, first: str, backwards: bool) -> DataFrame:
    """(part, value) for each part of a conversation: the value that reaches it from ``first``.

    ``steps`` has conversation, part and ``leads``, the value after a part for each value before it.
    It holds a row for thousands of turns, so one conversation's rows fit a task.
    """
    def follow(table: pa.Table) -> pa.Table:
        value, found = first, []
        for row in sorted(table.to_pylist(), key=lambda r: r["part"], reverse=backwards):
            found.append({"part": row["part"], "value": value})
            value = dict(row["leads"])[value]
        return pa.Table.from_pylist(found, pa.schema([("part", pa.int64()), ("value", pa.string())]))

    return steps.groupBy("conversation").applyInArrow(follow, "part long, value string")


def _stitched(chunks: DataFrame) -> DataFrame | None:
    """For the parts of conversations with several: costs after the part, state and role before it, whether it is the last."""
    several = chunks.groupBy("conversation").agg(F.count("*").alias("n"), F.max("part").alias("last")).where("n > 1")
    cut = materialize(join_same(chunks, several, "conversation").withColumn("last", F.col("part") == F.col("last")))
    if cut.isEmpty():
        return None
    ends, passes = [_text(END)], []
    seen = set(ends)
    while ends:  # cost vectors differ little between states, so only a few exist and few passes are needed
        passes.append(materialize(_runs(cut, ends)))
        ends = [r["before"] for r in passes[-1].select("before").distinct().collect() if r["before"] not in seen]
        seen.update(ends)
    runs = passes[0]
    for more in passes[1:]:
        runs = runs.unionByName(more)
    leads = runs.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("after", "before"))).alias("leads"))
    names = cut.select("conversation", "part")
    after = materialize(_followed(names.join(leads, "part"), _text(END), backwards=True).withColumnRenamed("value", "after"))

    def states(batches):
        for batch in batches:
            found = [{"part": r["part"], "leads": [(str(s), str(_walk(r["rows"], s, _vector(r["after"]))[1])) for s in range(4)]}
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("part", pa.int64()), ("leads", pa.map_(pa.string(), pa.string()))]))

    moves = cut.join(after, "part").select("part", "rows", "after").mapInArrow(states, "part long, leads map<string,string>")
    state = _followed(names.join(moves, "part"), str(START), backwards=False).withColumnRenamed("value", "state")
    role = F.lag(F.element_at("rows", -1)["initial"]).over(Window.partitionBy("conversation").orderBy("part"))
    edges = cut.select("part", role.alias("role_before"), "last")
    return materialize(edges.join(after, "part").join(state, "part"))


def _walk(rows: list[dict], state: int, after: tuple[int, ...]) -> tuple[list[str], int]:
    """The edits of each row of a chunk entered in ``state``, and the state that it leaves."""
    vectors = [after]
    for turn in reversed(_searched(rows)[1:]):
        vectors.append(_before(*turn, vectors[-1]))
    audits = []
    for row in rows:
        audit = "D"
        if not (row["blank"] or row["duplicate"]):
            audit, state = _trace(state, row["initial"], row["truncated"], vectors.pop())
        audits.append(audit)
    return audits, state


PLAN = ("part long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "kept array<struct<role:string,content:string>>")
PLAN_ARROW = pa.schema([("part", pa.int64()), *[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                        ("kept", pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())])))])


def _repair(part: int, rows: list[dict], after: str | None, state: str | None, role_before: str | None, last: bool | None) -> dict:
    """Faults, edits and remaining turns of one chunk; a conversation's only chunk has no stitched values."""
    state = int(state or START)
    audits, _ = _walk(rows, state, _vector(after) if after else END)
    out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0) | {"part": part}
    kept, audit = [], []
    inserted = lambda to: {"role": "user" if to == USER else "assistant", "content": None}
    for row, edits in zip(rows, audits):
        copies, initial = row["copies"], row["initial"]
        out["illegal"] += (role_before is not None and role_before + initial not in LEGAL) + copies - 1
        role_before = initial
        fault = "blank" if row["blank"] else "duplicate"
        out[fault] += copies - (not (row["blank"] or row["duplicate"]))
        if not (row["blank"] or row["duplicate"]):
            out["truncated"] += row["truncated"]
        for edit in edits:
            if edit != "D":
                state = FITS[initial][state] if edit == "K" else NEXT[state]
                made = inserted(state)
                kept.append(made if edit == "I" else {"role": row["role"] if edit == "K" else made["role"], "content": row["content"]})
            out["cost"] += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and row["truncated"])
        audit.append(edits + "D" * (copies - 1))
        out["cost"] += 3 * (copies - 1)
    if last is not False:
        for edit in CLOSING[state]:
            state = NEXT[state]
            kept.append(inserted(state))
            audit.append(edit)
            out["cost"] += 2
    return out | {"audit": "".join(audit), "kept": kept}


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         chunk_bits: int = CHUNK_BITS) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with a row per conversation.

    Turns are taken in the order of ``turn``, null first, then by role and content.  A turn is
    blank without any character but white space, duplicate if role and text came before, and
    truncated if it doesn't end in ``.``, ``!`` or ``?``.  Edits: Keep is free; Rerole to user or
    assistant costs 2; Delete costs 3 and befalls every blank or duplicate turn; Insert, an
    empty turn of a user or assistant, costs 2; a truncated turn that stays adds 1.  Of the
    cheapest ways to reach ``(system? (user assistant)+)?`` the report's ``audit`` spells the one
    whose initials come first in the alphabet.

    Repaired turns have the conversation, their place in it (``part``, then ``place``), role and
    text.  The report counts numbers missing between the first and last turn (``gaps``), blank,
    duplicate and truncated turns, neighbours whose roles may not meet (``illegal``) and the
    ``cost``.  Null roles and texts count as empty; rows without a conversation form one; an empty
    table gives two empty ones.  Other columns are not read.
    """
    id_text = F.col("conversation").cast("string")
    content = F.md5(F.concat_ws(":", F.length(id_text), id_text, F.length("role"), "role", "text"))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("content", content)
    facts = materialize(_facts(rows))
    chunks = materialize(_chunks(facts, chunk_bits))
    edges = _stitched(chunks)
    names = ("after", "state", "role_before", "last")
    if edges is None:
        work = chunks.select("part", "rows", *[F.lit(None).cast("boolean" if n == "last" else "string").alias(n) for n in names])
    else:
        work = chunks.join(edges, "part", "left").select("part", "rows", *names)

    def repair(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_repair(**row) for row in batch.to_pylist()], PLAN_ARROW)

    plan = materialize(chunks.select("conversation", "part").join(work.mapInArrow(repair, PLAN), "part"))
    kept = plan.select("conversation", "part", F.posexplode("kept").alias("place", "turn")).select("conversation", "part", "place", "turn.*")
    texts = rows.select("content", "text").dropDuplicates(["content"])
    # an inserted turn has no content; its place stands in for it, or all of them would meet in one task
    kept = kept.withColumn("content", F.coalesce("content", F.concat_ws(":", "part", "place")))
    repaired = kept.join(texts, "content", "left").select(F.col("conversation").alias(conversation), "part", "place",
                                                          F.col("role").alias(role), F.coalesce("text", F.lit("")).alias(text))
    return repaired, _report(plan, facts).withColumnRenamed("conversation", conversation)


def _report(plan: DataFrame, facts: DataFrame) -> DataFrame:
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda piece: piece["audit"]), "")
    sums = plan.groupBy("conversation").agg(*[F.sum(c).alias(c) for c in counts], audit.alias("audit"))
    gaps: Column = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    numbers = facts.select("conversation", "turn").distinct().groupBy("conversation").agg(gaps.alias("gaps"))
    return join_same(sums, numbers, "conversation").select("conversation", "gaps", *counts, "audit")
