"""Preference records: one prompt with a chosen and a rejected completion.

Two conversations about the same thing begin alike.  Their longest common run
of turns becomes the prompt, rendered once.  What follows in each becomes its
completion, with the places of the assistant's words, which are the ones to
learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands around a turn: before the role, between role and text, after.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """(pair_id, name): each conversation's turns in order, as one array.

    Rows that repeat are one turn.  A missing role or text is empty.  Turns
    without a number come last, and turns of equal number in order of role
    and text.  The group is one conversation, which a record holds as well.
    """
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    gathered = turns.select("pair_id", order.alias("t")).groupBy("pair_id").agg(F.array_sort(F.collect_set("t")).alias(name))
    return gathered.select("pair_id", F.transform(name, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(name))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns both arrays begin with alike."""
    shortest = F.least(F.size(a), F.size(b))
    apart = F.filter(F.sequence(F.lit(0), shortest), lambda i: (i == shortest) | (F.get(a, i) != F.get(b, i)))
    return F.array_min(apart)


def rendered(turns: Column) -> Column:
    before, between, after = map(F.lit, MARKS)
    return F.array_join(F.transform(turns, lambda t: F.concat(before, t.role, between, t.text, after)), "")


def learned_spans(turns: Column, role: str) -> Column:
    """Where, in characters from 0, the rendered turns have text of ``role``."""
    before, between, after = map(len, MARKS)
    empty = F.struct(F.lit(0).cast("int").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state.at + before + F.length(t.role) + between
        end = start + F.length(t.text)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + after).alias("at"), F.when(t.role == role, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, empty, add, lambda s: s.spans)


def preference_records(chosen: DataFrame, rejected: DataFrame, role: str = "assistant") -> DataFrame:
    """(pair_id, n_common, prompt, chosen, chosen_spans, rejected,
    rejected_spans) for each pair that both inputs have.

    Both have pair_id, turn, role and text.  The prompt holds the turns that
    the two begin with alike; it is empty if there are none.  A conversation
    that ends there has an empty completion.  A pair without an id, or with
    only one side, gives no record.
    """
    both = conversations(chosen, "c").join(conversations(rejected, "r"), "pair_id")
    split = both.withColumn("n_common", common_turns(F.col("c"), F.col("r")))
    rest = {side: F.slice(side, F.col("n_common") + 1, F.size(side)) for side in "cr"}
    split = split.select("pair_id", "n_common", F.slice("c", 1, F.col("n_common")).alias("p"), *[x.alias(k) for k, x in rest.items()])
    c, r = F.col("c"), F.col("r")
    return split.select(
        "pair_id",
        "n_common",
        rendered(F.col("p")).alias("prompt"),
        rendered(c).alias("chosen"),
        learned_spans(c, role).alias("chosen_spans"),
        rendered(r).alias("rejected"),
        learned_spans(r, role).alias("rejected_spans"),
    )
