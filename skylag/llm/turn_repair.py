"""Cheapest repair of conversations whose turns are damaged.

A repaired conversation is empty, or turns of a user and an assistant take it in turns,
user first and assistant last, with at most one system turn before them. Rows are kept,
given the other role, deleted, or new turns without text are put in, each at a price.

Equal neighbours (same kind of role and same fault) form runs. What a run does to the four
states of a conversation is a min-plus matrix, whose powers of two are kept, so a run costs
the logarithm of its length. The choices are then unrolled run by run. Runs are found in
slices of the sorted rows, so a conversation may be spread over any number of tasks; only its
audit, one letter a row, ever comes together.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm import inputs

#: A choice is its cost and its letters; of equal costs the letters that sort first win.
Choice = tuple[int, str]
#: The best choice, if any, for each pair of states.
Matrix = list[list[Choice | None]]
KEEP, REROLE, DELETE, INSERT = (0, "K"), (1, "R"), (2, "D"), (5, "I")
#: What a turn costs that stays though its text breaks off.
TRUNCATED = 5
BLANKS = " \t\n\v\f\r"
ROLES, FAULTS = ("s", "u", "a", "other"), ("none", "blank", "duplicate", "truncated")
#: States of a conversation: nothing yet, after a system, a user and an assistant turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each role, where that role may follow.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = (NONE, ASSISTANT)
ORDER = ["conv_id", "at", "role", "text_hash", "row"]


def added(state: int) -> tuple[str, int]:
    """The role that an added or changed turn gets in ``state``, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def times(left: Matrix, right: Matrix) -> Matrix:
    """The min-plus product: the best choice over every state in between."""
    return [[min(((a[0] + b[0], a[1] + b[1]) for a, b in ((row[m], right[m][t]) for m in range(4)) if a and b), default=None)
             for t in range(4)] for row in left]


def _inserts() -> Matrix:
    """Up to two turns put in; more never help."""
    found: Matrix = [[(0, "") if s == t else None for t in range(4)] for s in range(4)]
    for start in range(4):
        state = start
        for count in (1, 2):
            state = added(state)[1]
            choice = (count * INSERT[0], count * INSERT[1])
            found[start][state] = min(found[start][state] or choice, choice)
    return found


INSERTS = _inserts()


@lru_cache(maxsize=None)
def power(symbol: int, k: int) -> Matrix:
    """What 2**k rows of one kind do, turns put in before each of them included."""
    if k:
        half = power(symbol, k - 1)
        return times(half, half)
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    step: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        step[state][state] = DELETE
        if fault in ("blank", "duplicate"):
            continue
        more = TRUNCATED if fault == "truncated" else 0
        for (cost, letter), after in ((REROLE, added(state)[1]), (KEEP, NEXT[state].get(role))):
            if after is not None:
                choice = (cost + more, letter)
                step[state][after] = min(step[state][after] or choice, choice)
    return times(INSERTS, step)


@lru_cache(maxsize=4096)
def run_matrix(symbol: int, length: int) -> Matrix:
    """What a run does, from the powers of two in its length."""
    found = None
    for k in range(length.bit_length()):
        if length >> k & 1:
            found = times(found, power(symbol, k)) if found else power(symbol, k)
    return found


def cheapest(symbols: list[int], lengths: list[int]) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation given as runs.

    Costs to the end are found from the last run back; then each run's letters are chosen
    from the first run on. No choice of letters for a run begins another, so taking the
    least letters run by run gives the least audit.
    """
    after = [[min((INSERTS[s][t][0] for t in ENDS if INSERTS[s][t]), default=None) for s in range(4)]]
    for symbol, length in zip(reversed(symbols), reversed(lengths)):
        last = after[-1]
        after.append([min(x[0] + last[t] for t, x in enumerate(row) if x) for row in run_matrix(symbol, length)])
    after.reverse()
    state, letters = NONE, []
    for last, symbol, length in zip(after[1:], symbols, lengths):
        row = run_matrix(symbol, length)[state]
        _, found, state = min((x[0] + last[t], x[1], t) for t, x in enumerate(row) if x)
        letters.append(found)
    letters.append(min(INSERTS[state][t] for t in ENDS if INSERTS[state][t])[1])
    return after[0][NONE], "".join(letters)


def marked(turns: DataFrame) -> DataFrame:
    """``turns`` with their faults, written to shared storage: conv_id, turn, role, text and
    the columns that order the rows of a conversation.

    Rows go by turn, null first, then by role and a hash of the text. A null role or text
    counts as one space. The first fault counts: blank (only white space), duplicate (role and
    text stood earlier in the conversation), truncated (the last character that is not white
    space is none of ``.!?``).
    """
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = inputs.stored(turns.select("conv_id", "turn", role, text).select(
        "*", F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("at"), F.xxhash64("text").alias("text_hash"),
        F.struct("conv_id", "role", F.xxhash64("text"), F.hash("text")).alias("alike"), F.monotonically_increasing_id().alias("row"),
        F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1).alias("end")), "turns")
    firsts = rows.groupBy("alike").agg(F.min(F.struct("at", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("end") == "", 1).when(F.struct("at", "row") > F.col("first"), 2).when(~F.col("end").isin(*".!?"), 3).otherwise(0)
    return inputs.stored(rows.join(firsts, "alike", "left").select(*ORDER, "turn", "text", (4 * kind + fault).cast("int").alias("symbol")), "faults")


def runs(rows: DataFrame) -> DataFrame:
    """Runs of equal neighbours: conv_id, place (ascending within a conversation), symbol, length.

    A run may come in several parts where the rows of a conversation lie in several tasks.
    """
    spread = rows.select(*ORDER, "symbol").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)

    def cut(batches):
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, symbols = batch.column("conv_id"), batch.column("symbol").to_numpy()
            known, absent = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            new = np.ones(len(symbols), bool)
            new[1:] = (known[1:] != known[:-1]) | (absent[1:] != absent[:-1]) | (symbols[1:] != symbols[:-1])
            starts = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict({
                "conv_id": ids.take(pa.array(starts)), "place": place + starts, "symbol": symbols[starts],
                "length": np.diff(np.append(starts, len(symbols)))})
            place += len(symbols)

    return spread.mapInArrow(cut, "conv_id long, place long, symbol int, length long")


def _planned(conversations: pa.Array) -> pa.Array:
    found = []
    for parts in conversations:
        symbols, lengths = (parts.values.field(name).to_pylist() for name in ("symbol", "length"))
        faults = [sum(n for x, n in zip(symbols, lengths) if x % 4 == fault) for fault in (1, 2, 3)]
        roles = [x // 4 for x in symbols]
        illegal = sum(lengths) - len(lengths) + sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
        found.append((*faults, illegal, *cheapest(symbols, lengths)))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.string() if name == "audit" else pa.int64()) for name, column in zip(names, zip(*found))], names)


def plans(rows: DataFrame) -> DataFrame:
    """Per conversation of ``marked`` rows: conv_id, blank, duplicate, truncated (rows by first
    fault), illegal (neighbours other than system-user, user-assistant, assistant-user), cost,
    and audit: the letters of the cheapest edits in order, those that sort first among equals."""
    parts = runs(rows).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "symbol", "length"))).alias("parts"))
    planned = F.arrow_udf(_planned, "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>")
    return parts.select("conv_id", planned("parts").alias("plan")).select("conv_id", "plan.*")


def repaired(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans leave: conv_id, place (from 0), role, text.

    The turns of a conversation follow one another in order, and pass one at a time, so its
    length does not matter.
    """
    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(0).cast("long").alias("at"), F.lit("").alias("role"),
                         F.lit(0).cast("long").alias("text_hash"), F.lit(0).cast("long").alias("row"), F.col("audit").alias("text"))
    both = heads.unionByName(rows.select(*ORDER, "text", F.lit(True).alias("is_turn")))
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER[1:])

    def edit(batches):
        made: list[tuple] = []
        current, audit, at, state, place = None, "", 0, NONE, 0

        def turn(role: str, text: str, after: int) -> None:
            nonlocal state, place
            made.append((current, place, role, text))
            state, place = after, place + 1

        def insert() -> None:
            nonlocal at
            while audit[at: at + 1] == INSERT[1]:
                at += 1
                role, after = added(state)
                turn(role, "", after)

        for batch in batches:
            for name, is_turn, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "is_turn", "role", "text"))):
                if not is_turn:
                    insert()
                    current, audit, at, state, place = name, text, 0, NONE, 0
                    continue
                insert()
                letter, at = audit[at], at + 1
                if letter == KEEP[1]:
                    turn(role, text, NEXT[state][role[0]])
                elif letter == REROLE[1]:
                    role, after = added(state)
                    turn(role, text, after)
            yield packed(made)
            made.clear()
        insert()
        yield packed(made)

    def packed(made):
        columns = list(zip(*made)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
            ["conv_id", "place", "role", "text"])

    return both.select("conv_id", "is_turn", "role", "text").mapInArrow(edit, "conv_id long, place long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of ``role:text`` for each turn, one line feed apart, for turns that
    come in order as ``repaired`` gives them."""

    def read(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for name, place, role, text in zip(*(x.to_pylist() for x in batch.columns)):
                if not place:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = name, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield packed(done)
        yield packed([(current, state.hexdigest())] if state else [])

    def packed(done):
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([x for x, _ in done], pa.int64()),
                                           "repaired_sha256": pa.array([x for _, x in done], pa.string())})

    return turns.select("conv_id", "place", "role", "text").mapInArrow(read, "conv_id long, repaired_sha256 string")


def summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repair of ``turns`` for every conv_id of
    ``conversations``, with gaps: turn numbers missing between the first and the last.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    rows = marked(turns)
    planned = inputs.stored(plans(rows), "plans")
    gaps = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"))
    found = conversations.select("conv_id").distinct()
    for part in (gaps, planned, digests(repaired(rows, planned))):
        found = found.join(part, found.conv_id.eqNullSafe(part.conv_id), "left").drop(part.conv_id)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *numbers, "audit", "repaired_sha256")
