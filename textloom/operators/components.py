"""Groups of nodes that links connect, over any number of steps."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node, root`` for every end of ``links``: the smallest node that can be
    reached from it, itself included.

    Every node points to a smaller node of its group, at first to itself.  In
    each round it takes the least that its neighbours point to, hands that on
    to the node it pointed to before, and then skips one step along the
    pointers.  Chains thereby halve, so even long ones need few rounds.
    ``store`` writes a round's pointers under the name given and reads them
    back; each round costs shuffles of one row per node and link, never of
    pairs within a group.
    """
    u, v = links.columns
    ends = links.dropna().toDF("node", "other")
    ends = store(ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "ends")
    roots = store(ends.select("node").distinct().withColumn("root", F.col("node")), "roots-0")
    before, now, turn = None, _total(roots), 0
    while now != before:
        turn += 1
        seen = ends.join(roots.toDF("other", "seen"), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        offered = roots.join(seen, "node").select(
            F.explode(F.array(F.struct("node", F.least("root", "seen").alias("root")), F.struct(F.col("root").alias("node"), F.col("seen").alias("root")))).alias("o")
        )
        lower = offered.groupBy("o.node").agg(F.min("o.root").alias("root"))
        roots = store(lower, f"lower-{turn}")
        onward = roots.toDF("root", "next")
        roots = store(roots.join(onward, "root").select("node", F.col("next").alias("root")), f"roots-{turn}")
        before, now = now, _total(roots)
    return roots


def _total(roots: DataFrame) -> Decimal | None:
    """The sum of all pointers, which only ever fall; null without any."""
    return roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
