"""Repairs conversations so that roles alternate, with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted. Only a turn's role and
fault matter for the cost, so equal consecutive turns form runs. Between turns the conversation is
in one of four states; a turn is a matrix of costs from state to state, and a run is a power of
that matrix in the algebra of minimum and sum. Powers of two are kept, so a run of any length takes
a few steps. Working back from the end gives the cost that remains at each run. Then the choices
are unrolled from the start, halving runs to get at their inner turns.

Spark sorts turns by conversation and finds repeated ones with a window, both of which spill to
disk. One task then reads a conversation's turns and returns it as one row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import groupby, pairwise
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_NEVER = 1 << 60
_BATCH_CHARS = 1 << 20
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_AFTER_NEW = (2, 2, 3, 2)  # the state after a turn whose role is chosen to fit
_AFTER_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_ENDS = (0, 3)
_ROLES = {2: "user", 3: "assistant"}

Costs = tuple[int, ...]


def _choices(symbol: tuple[str, str], state: int) -> list[tuple[str, int, int]]:
    """What can happen to a turn in a state, in order of the letters: letter, cost and next state."""
    initial, fault = symbol
    found = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED * (fault == "truncated")
        if state in _AFTER_KEPT.get(initial, {}):
            found.append(("K", extra, _AFTER_KEPT[initial][state]))
        found.append(("R", RELABEL + extra, _AFTER_NEW[state]))
    return found


def _with_inserts(costs: Costs) -> Costs:
    """Costs from each state if turns may be inserted first; more than two never pay."""
    for _ in range(2):
        costs = tuple(min(costs[s], INSERT + costs[_AFTER_NEW[s]]) for s in _STATES)
    return costs


@cache
def _power(symbol: tuple[str, str], k: int) -> tuple[Costs, ...]:
    """Costs from state to state over 2**k turns of one symbol, inserts included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in _STATES) for t in _STATES) for s in _STATES)
    to = []
    for t in _STATES:
        costs = tuple(min((c for _, c, after in _choices(symbol, s) if after == t), default=_NEVER) for s in _STATES)
        to.append(_with_inserts(costs))
    return tuple(zip(*to))


def _before(symbol: tuple[str, str], many: int, costs: Costs) -> Costs:
    """Remaining costs before ``many`` turns of one symbol, given those after them."""
    for k in range(many.bit_length()):
        if many >> k & 1:
            costs = tuple(min(map(add, row, costs)) for row in _power(symbol, k))
    return costs


def _after_each(symbol: tuple[str, str], many: int, costs: Costs):
    """Remaining costs after each of ``many`` turns, first to last."""
    if many == 1:
        yield costs
    else:
        yield from _after_each(symbol, many - many // 2, _before(symbol, many // 2, costs))
        yield from _after_each(symbol, many // 2, costs)


def cheapest_edits(symbols: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of turns, given as (role initial, fault): K keep, R relabel,
    D delete, I insert. Of equally cheap ones, the first in ASCII order."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    left = [_with_inserts(tuple(0 if s in _ENDS else _NEVER for s in _STATES))]
    for symbol, many in reversed(runs):
        left.append(_before(symbol, many, left[-1]))
    cost, state, letters = left.pop()[0], 0, []
    for symbol, many in runs:
        for after in _after_each(symbol, many, left.pop()):
            here = _before(symbol, 1, after)
            while True:
                options = [*_choices(symbol, state), ("I", INSERT, None)]
                total = lambda o: o[1] + (here[_AFTER_NEW[state]] if o[2] is None else after[o[2]])
                letter, _, then = min(o for o in options if total(o) == here[state])
                letters.append(letter)
                state = _AFTER_NEW[state] if then is None else then
                if then is not None:
                    break
    while state not in _ENDS:
        letters.append("I")
        state = _AFTER_NEW[state]
    return cost, "".join(letters)


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[dict[str, str]]:
    """The (role, text) turns after edits; new roles are those that fit."""
    found, state, rest = [], 0, iter(turns)
    for letter in letters:
        role, text = next(rest) if letter != "I" else ("", "")
        if letter == "D":
            continue
        state = _AFTER_KEPT[role[0]][state] if letter == "K" else _AFTER_NEW[state]
        found.append({"role": role if letter == "K" else _ROLES[state], "text": text})
    return found


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):

    ``gaps`` (turn numbers missing between the first and the last), how many turns are ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (not ending in ``.``, ``!`` or ``?``), the
    first that holds counting; ``illegal`` neighbours, whose roles may not follow each other; the ``cost``
    of the cheapest repair, its letters in ``audit`` (see ``cheapest_edits``), and the ``repaired`` turns.

    Blank and duplicate turns must be deleted. Turns are taken by number, those without number first, and
    equal numbers by role and text. Null roles and texts are empty; rows without ``conv_id`` are one
    conversation. Other columns are ignored; no rows give no rows. A conversation must fit in a row.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *texts).repartition("conv_id")
    rows = rows.withColumn("again", F.row_number().over(same) > 1)
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    rows = rows.select("conv_id", "turn", "role", "text", "again", fault.alias("fault"))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "again")

    def one_by_one(batches):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")))

    def repair(batches):
        found, size = [], 0
        for conv_id, same in groupby(one_by_one(batches), key=lambda row: row[0]):
            _, numbers, roles, texts, faults = zip(*same)
            known = {n for n in numbers if n is not None}
            row = {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0}
            row |= {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
            initials = [role[:1] for role in roles]
            row["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
            row["cost"], row["audit"] = cheapest_edits(zip(initials, faults))
            row["repaired"] = apply_edits(list(zip(roles, texts)), row["audit"])
            found.append(row)
            size += sum(map(len, texts))
            if size > _BATCH_CHARS or len(found) >= 1000:
                yield pa.RecordBatch.from_pylist(found, arrow_schema)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, arrow_schema)

    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    schema = f"conv_id {id_type}, {counts}, audit string, repaired array<struct<role:string,text:string>>"
    arrow_schema = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)
    return rows.mapInArrow(repair, schema)
