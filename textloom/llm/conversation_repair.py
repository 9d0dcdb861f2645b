"""The cheapest repair of broken conversations.

A sound conversation has an optional system turn, then user and assistant
turns by turns, and ends with the assistant.  Turns may be kept, given the
other role, deleted or inserted, each at its price, and turns that are blank
or repeated must go.  What is left of a conversation after some turn depends
on one of four states only: nothing yet, after the system, after the user,
after the assistant.

The edits are found by halving: the least costs from the start to each state
in the middle meet those from there to the end, and every state with the least
sum can be crossed.  Of these the first half takes the one that its own edits
reach in the least alphabetical order, and both halves are halved again.  So
only a few vectors of four costs are held at any time.

Long conversations are cut into segments that tasks handle on their own: each
first gives a table of costs between states at its two ends, from which follow
the costs beyond it, then its edits from each state it can be entered in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import stored

#: Prices of edits; a turn that breaks off costs TRUNCATED more if it stays.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Rows of a segment, at most.
SEGMENT = 1 << 16

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that continues each state as it should.
TURN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: More than any difference between the costs of two states.
NEVER = 1000
#: What it costs to end in each state: a system turn alone needs a question and an answer.
ENDS = (0, 2 * INSERT, INSERT, 0)
#: A row's code is its role's initial as a state (0 for others) and these.
MUST_GO, BROKEN = 4, 8

#: Types of what the functions below make.
SUMMARY = "struct<costs:array<array<int>>,illegal:bigint,first:int,last:int>"
JOINED = "struct<cost:bigint,illegal:bigint,ends:array<array<int>>>"
WAYS = "array<struct<edits:string,state:int>>"
ENTERED = "array<int>"
TURNS = "array<struct<at:bigint,place:int,edit:string,role:string>>"


@cache
def options(state: int, code: int) -> list[tuple[int, str, int]]:
    """(cost, edits, next state) for each way to treat a row, after up to two insertions."""
    found, extra = [], TRUNCATED * bool(code & BROKEN)
    for inserted in range(3):
        cost, edits = inserted * INSERT, "I" * inserted
        found.append((cost + DELETE, edits + "D", state))
        if not code & MUST_GO:
            if code & 3 == TURN[state] or (state, code & 3) == (START, SYSTEM):
                found.append((cost + extra, edits + "K", code & 3))
            found.append((cost + extra + REROLE, edits + "R", TURN[state]))
        state = TURN[state]
    return found


def _level(costs: Iterable[int]) -> tuple[tuple[int, ...], int]:
    """Costs over the least of them, and that."""
    costs = list(costs)
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs), least


@cache
def _before(costs: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
    return _level(min(c + costs[end] for c, _, end in options(s, code)) for s in range(4))


@cache
def _after(costs: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
    found = [NEVER] * 4
    for s in range(4):
        for c, _, end in options(s, code):
            found[end] = min(found[end], costs[s] + c)
    return _level(found)


def _passed(step, costs: tuple[int, ...], codes: Iterable[int]) -> tuple[tuple[int, ...], int]:
    """The costs after all rows, over the least of them, and that."""
    total = 0
    for code in codes:
        costs, more = step(costs, code)
        total += more
    return costs, total


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in range(4))


def least_edits(codes: list[int], state: int, ends: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of one or more rows from ``state`` on, where ending in a
    state costs what ``ends`` has for it, and the state that they end in.  Of
    equally cheap ones, the first in alphabetical order."""
    edits: list[str] = []

    def halve(low: int, high: int, state: int, ends: tuple[int, ...]) -> int:
        if high - low == 1:
            _, made, end = min((c + ends[e], made, e) for c, made, e in options(state, codes[low]) if ends[e] < NEVER)
            edits.append(made)
            return end
        middle = (low + high) // 2
        reached, _ = _passed(_after, _only(state), codes[low:middle])
        left, _ = _passed(_before, ends, reversed(codes[middle:high]))
        both = [a + b for a, b in zip(reached, left)]
        crossing = tuple(c if b == min(both) else NEVER for b, c in zip(both, left))
        return halve(middle, high, halve(low, middle, state, crossing), ends)

    end = halve(0, len(codes), state, ends)
    return "".join(edits), end


def _illegal(a: int, b: int) -> bool:
    return (a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))


def _summary(codes):
    """Of a segment: the costs from each state to each, and its neighbours that don't follow each other."""
    codes = [int(c) for c in codes]
    tables = [_passed(_after, _only(s), codes) for s in range(4)]
    roles = [c & 3 for c in codes]
    costs = [[c + total if c < NEVER else -1 for c in costs] for costs, total in tables]
    return {"costs": costs, "illegal": sum(map(_illegal, roles, roles[1:])), "first": roles[0], "last": roles[-1]}


def _joined(segments):
    """Of a conversation: what its repair costs, its neighbours that don't
    follow each other, and what ending each segment in each state costs."""
    ends, below = [ENDS], 0
    for s in reversed(segments):
        rows = [[int(c) for c in row] for row in s["costs"]]
        costs, least = _level(min((c + e for c, e in zip(row, ends[-1]) if c >= 0), default=NEVER) for row in rows)
        below += least
        ends.append(costs)
    illegal = sum(s["illegal"] for s in segments) + sum(_illegal(a["last"], b["first"]) for a, b in zip(segments, segments[1:]))
    return {"cost": ends[-1][START] + below, "illegal": illegal, "ends": [list(e) for e in ends[-2::-1]]}


def _ways(codes, ends, first, last):
    """The edits of a segment from each state that it can be entered in."""
    codes, ends, ways = [int(c) for c in codes], tuple(int(e) for e in ends), []
    for state in (START,) if first else range(4):
        edits, end = least_edits(codes, state, ends)
        ways.append({"edits": edits + "I" * (ENDS[end] // INSERT if last else 0), "state": end})
    return ways


def _entered(states):
    """The state that each segment is entered in, from those it can end in."""
    found = [START]
    for ends in states[:-1]:
        found.append(int(ends[found[-1]]))
    return found


def _turns(ats, codes, edits, state):
    """The turns that stay or come in, each with the row that it is or stands before."""
    out, row, ats, codes = [], 0, [int(a) for a in ats], [int(c) for c in codes]
    for place, edit in enumerate(edits):
        if edit != "D":
            state = codes[row] & 3 if edit == "K" else TURN[state]
            out.append({"at": ats[min(row, len(ats) - 1)], "place": place, "edit": edit, "role": None if edit == "K" else ROLES[state]})
        row += edit != "I"
    return out


def _made(function: Callable, kind: str, *columns: Column | str) -> Column:
    """What a function of this module makes of each row."""
    return F.udf(function, kind, useArrow=True)(*columns)


class Repair:
    """A repaired collection: ``conversations`` and ``turns``, as :func:`repair` says."""

    def __init__(self, conversations: DataFrame, turns: DataFrame):
        self.conversations, self.turns = conversations, turns


def _coded(rows: DataFrame) -> DataFrame:
    """(conv_id, at, turn, fault, code) for every row: its first fault, if any."""
    said = ("conv_id", "role", F.sha2("text", 256).alias("said"))
    first = rows.select("at", *said).groupBy("conv_id", "role", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    small = rows.select("conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), ending.alias("ending"))
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("new").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    initial = F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(F.col("initial") == "a", ASSISTANT).otherwise(0)
    weight = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", BROKEN).otherwise(0)
    return small.join(first, "at", "left").withColumn("fault", fault).select("conv_id", "at", "turn", "fault", (initial + weight).alias("code"))


def _by_segment(segments: DataFrame, *values: Column | str) -> Column:
    return F.array_sort(F.collect_list(F.struct("segment", *values))).alias("s")


def repair(turns: DataFrame) -> Repair:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text).

    ``turns`` of the result has (conv_id, at, place, edit, role, text): the
    sound conversation by ``at`` and ``place``, each turn kept (K), with a new
    role (R) or inserted without a text (I).  ``conversations`` has, for each
    conv_id: ``gaps``, the numbers missing between its turns; how many rows are
    ``blank``, else ``duplicate`` (of an earlier row's role and text), else
    ``truncated`` (not ending in a full stop, exclamation or question mark);
    ``illegal``, the neighbours whose roles don't follow each other; the
    ``cost`` of the repair; and ``audit``, the initials of its edits, where D
    is a deletion.  Of equally cheap repairs, the one whose audit comes first
    in alphabetical order is taken.

    Rows stand in the order of their turn, nulls first, then role and text.  A
    null role or text reads as one space, so such a text is blank, and such a
    role fits nowhere.  Other columns are ignored.  An empty table has no
    conversations.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    # Dealt by ranges of that order, so a long conversation spreads over tasks, and numbered in it.
    rows = stored(plain.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")
    coded = stored(_coded(rows), "coded-turns")
    listed = coded.groupBy("conv_id", F.expr(f"at div {SEGMENT}").alias("segment")).agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("r"))
    segments = stored(listed.select("conv_id", "segment", F.col("r.at").alias("ats"), F.col("r.code").alias("codes")), "segments")

    summed = segments.select("conv_id", "segment", _made(_summary, SUMMARY, "codes").alias("x")).groupBy("conv_id").agg(_by_segment(segments, "x.*"))
    whole = stored(summed.select("conv_id", "s.segment", _made(_joined, JOINED, "s").alias("x")).select("conv_id", "segment", "x.*"), "conversation-costs")
    ends = whole.select("conv_id", F.size("segment").alias("n"), F.posexplode(F.arrays_zip("segment", "ends")).alias("k", "x"))
    ends = ends.select("conv_id", "x.segment", "x.ends", (F.col("k") == 0).alias("first"), (F.col("k") == F.col("n") - 1).alias("last"))
    ways = stored(segments.join(ends, ["conv_id", "segment"]).select("conv_id", "segment", "ats", "codes", _made(_ways, WAYS, "codes", "ends", "first", "last").alias("ways")), "edits")
    met = ways.groupBy("conv_id").agg(_by_segment(ways, F.col("ways.state").alias("states")))
    entered = met.select("conv_id", F.explode(F.arrays_zip(F.col("s.segment").alias("segment"), _made(_entered, ENTERED, "s.states").alias("state"))).alias("x"))
    way = F.get("ways", F.col("state"))["edits"]
    chosen = ways.join(entered.select("conv_id", "x.*"), ["conv_id", "segment"]).select("conv_id", "segment", "ats", "codes", "state", way.alias("edits"))
    chosen = stored(chosen, "chosen-edits")

    audits = chosen.groupBy("conv_id").agg(_by_segment(chosen, "edits")).select("conv_id", F.array_join("s.edits", "").alias("audit"))
    counts = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    conversations = counts.join(whole.select("conv_id", "illegal", "cost"), "conv_id").join(audits, "conv_id")
    kept = chosen.select("conv_id", F.inline(_made(_turns, TURNS, "ats", "codes", "edits", "state"))).withColumnRenamed("role", "given")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    mended = kept.join(rows.select("at", "role", "text"), "at").select(
        "conv_id", "at", "place", "edit", F.coalesce("given", "role").alias("role"), text.alias("text")
    )
    return Repair(conversations, mended)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what was wrong with it,
    how it is repaired, and a digest of the repaired turns.  A conversation
    without turns has zeros and an empty audit.  A digest is over a whole
    conversation, so one task reads all turns of each."""
    mended = repair(turns)
    line = F.struct("at", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = mended.turns.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n").alias("text"))
    found = conversations.select("conv_id").distinct().join(mended.conversations, "conv_id", "left").join(texts, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))
