"""Conversation repair against a search over all edits, on small made-up turns."""

import heapq
import re
from itertools import product

import pytest

from launchlake.llm import turn_repair


def plain_edits(symbols):
    """Cheapest edits in ASCII order by trying them all, cheapest first, on (role initial, fault) turns."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, letters, at, roles = heapq.heappop(waiting)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (at, roles, letters) in seen or not re.fullmatch("s?(ua)*u?", roles) or len(roles) > len(symbols) + 2:
            continue
        seen.add((at, roles, letters))
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, letters + "I", at, roles + role))
        if at < len(symbols):
            initial, fault = symbols[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(waiting, (cost + more, letters + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 2 + more, letters + "R", at + 1, roles + role))
    raise AssertionError("no edits found")


def test_edits_are_the_cheapest():
    turns = [("s", ""), ("u", ""), ("a", ""), ("a", "truncated"), ("", ""), ("u", "blank")]
    for n in range(5):
        for symbols in product(turns, repeat=n):
            assert turn_repair.cheapest_edits(symbols) == plain_edits(symbols), symbols


@pytest.mark.parametrize("many", [1, 2, 7, 100])
def test_long_runs_cost_what_their_turns_cost(many):
    assert turn_repair.cheapest_edits([("u", "")] * 2 * many)[0] == 2 * many
    assert turn_repair.cheapest_edits([("u", ""), ("a", "")] * many) == (0, "KK" * many)
    assert turn_repair.cheapest_edits([("a", "blank")] * many) == (3 * many, "D" * many)


def test_conversations_are_repaired_row_by_row(spark):
    # These chat turns are made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 5, "user", "Hello?"),
        (1, 6, "user", "Cut off"), (1, 7, "assistant", " \t"),
        (2, None, None, None), (2, None, "user", "No number!"), (2, 3, "assistant", "Fine."), (2, 3, "assistant", "Fine."),
        (None, 1, "assistant", "Alone."),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn int, role string, text string, again int")
    found = {r["conv_id"]: r.asDict(recursive=True) for r in turn_repair.repair_conversations(df.repartition(5)).collect()}
    numbers = lambda r: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    assert numbers(found[1]) == (2, 1, 1, 1, 1, 9) and found[1]["audit"] == "KKKDDD"
    assert [t["role"] for t in found[1]["repaired"]] == ["system", "user", "assistant"]
    assert numbers(found[2]) == (0, 1, 1, 0, 2, 6) and found[2]["audit"] == "DKKD"
    assert [t["text"] for t in found[2]["repaired"]] == ["No number!", "Fine."]
    assert found[None]["audit"] == "IK" and found[None]["repaired"][0] == {"role": "user", "text": ""}
    assert turn_repair.repair_conversations(df.limit(0)).count() == 0
