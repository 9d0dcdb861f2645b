"""Repairs of made-up conversations against a search of all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from textloom.llm import conversation_repair as R

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"


def cheapest(rows):
    """(cost, audit, repaired lines) of ordered (role, text) rows: the first
    sound end in the order of cost, then audit."""
    seen, faults = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("go" if not words or (role, text) in seen else "" if words[-1] in ".!?" else "cut")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, k, roles, lines = heapq.heappop(heap)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        state = (k, roles[-1:])
        if state in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", k, roles + role[0], (*lines, role + ":")))
        if k < len(rows):
            (role, text), extra = rows[k], 3 * (faults[k] == "cut")
            heapq.heappush(heap, (cost + 4, audit + "D", k + 1, roles, lines))
            if faults[k] != "go":
                heapq.heappush(heap, (cost + extra, audit + "K", k + 1, roles + (role[0] if role[0] in "sua" else "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", k + 1, roles + new[0], (*lines, f"{new}:{text}")))


def made_conversations(rng):
    """Made-up turns in which every fault and odd role is common."""
    out = []
    for conv in range(120):
        rows = []
        for turn in range(rng.randrange(12)):
            role = rng.choices(["user", "assistant", "system", None, "tool"], [6, 6, 2, 1, 1])[0]
            rows.append((conv, rng.choice([turn, turn + 3, None]), role, rng.choice(["Yes.", "No?\n", "So", " \t", None, "", f"Hi {turn}!"])))
        out += rows + rows[:1] * rng.randrange(3)
    return out


@pytest.mark.parametrize("segment", [3, 1 << 16])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(R, "SEGMENT", segment)
    rows = made_conversations(random.Random(segment))
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    everyone = spark.createDataFrame([(c,) for c in range(121)] * 2, "conv_id bigint")
    found = {r.conv_id: r for r in R.repair_report(turns, everyone).collect()}
    assert len(found) == 121
    for conv, r in found.items():
        own = [(t, role or " ", " " if text is None else text) for c, t, role, text in rows if c == conv]
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        cost, audit, lines = cheapest([x[1:] for x in own])
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        roles = "".join(x[1][0] for x in own)
        assert r.illegal == sum(roles[k : k + 2] not in ("su", "ua", "au") for k in range(len(roles) - 1))
        numbers = {x[0] for x in own} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        blank = [not x[2].strip() for x in own]
        again = [not b and x[1:] in [y[1:] for y in own[:k]] for k, (x, b) in enumerate(zip(own, blank))]
        cut = [not b and not a and x[2].strip()[-1] not in ".!?" for x, a, b in zip(own, again, blank)]
        assert (r.blank, r.duplicate, r.truncated) == (sum(blank), sum(again), sum(cut))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert R.repair_report(turns, turns).count() == R.repair(turns).turns.count() == 0
