"""Structure repair against all possible edits of short conversations.

The turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from trendhouse.llm import structure_repair
from trendhouse.llm.structure_repair import Costs, repair_structure, structure_report

SPACE = " \t\n\x0b\x0c\r"


def plain_report(turns: list[tuple], costs: Costs) -> dict:
    """Try every edit of every turn, with up to two inserted turns at each place."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    found = {(0, "", ())}
    for place in range(len(turns) + 1):
        inserted = set(found)
        for roles in (["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
            inserted |= {(c + costs.insert * len(roles), a + "I" * len(roles), t + tuple((r, "") for r in roles)) for c, a, t in found}
        # the beginning of a sound conversation, of which only the cheapest with the least letters can win
        found = {}
        for cost, audit, written in inserted:
            initials = "".join(r[:1] or "-" for r, _ in written)
            if re.fullmatch("s?(ua)*u?", initials):
                found[initials[-1:]] = min(found.get(initials[-1:], (10**9,)), (cost, audit, written))
        if place == len(turns):
            break
        (_, role, text), fault = turns[place], faults[place]
        step = set()
        for cost, audit, written in found.values():
            step.add((cost + costs.delete, audit + "D", written))
            if fault not in ("blank", "duplicate"):
                extra = costs.truncated if fault == "truncated" else 0
                step.add((cost + extra, audit + "K", (*written, (role, text))))
                step |= {(cost + extra + costs.rerole, audit + "R", (*written, (r, text))) for r in ("user", "assistant")}
        found = step
    cost, audit, written = min(found[state] for state in ("", "a") if state in found)
    numbers = [t[0] for t in turns if t[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in written).encode()).hexdigest()}


def made_conversations(n: int, longest: int) -> dict[int, list[tuple]]:
    made = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "And then", " \n", "", "One. ", "Two.\t", "Three", *(f"Point {i}." for i in range(40))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return {c: [(made.choice([None, *range(longest)]), made.choice(roles), made.choice(texts)) for _ in range(made.randrange(1, longest))]
            for c in range(n)}


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=7, insert=2, truncated=1)])
@pytest.mark.parametrize("block_bits", [2, 16])
def test_equals_all_edits_tried(spark, monkeypatch, costs, block_bits):
    monkeypatch.setattr(structure_repair, "BLOCK_BITS", block_bits)
    conversations = made_conversations(60, 14)
    rows = [(c, *turn, 1) for c, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int")
    found = {r["conversation"]: r.asDict() for r in structure_report(repair_structure(table, costs=costs), costs).collect()}
    for c, turns in conversations.items():
        del found[c]["conversation"]
        assert found[c] == plain_report(turns, costs), turns
    assert len(found) == len(conversations)


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = structure_report(repair_structure(spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi.")], schema))).collect()
    assert [(r["conversation"], r["gaps"], r["blank"], r["illegal"], r["audit"]) for r in rows] == [(None, 0, 1, 1, "DD")]
    assert structure_report(repair_structure(spark.createDataFrame([], schema))).count() == 0
