"""Connected components of a graph too large for one machine.

Alternates two steps until the links stop changing.  The first hangs every
larger neighbour of a node on the smallest node of its neighbourhood, the
second does so with the smaller ones.  A group of any shape ends as a star
around its smallest node, after rounds that grow with the logarithm of its
size.  Each step is a minimum (combined before the shuffle) and a join
against one row per node, so a hub's links are spread like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``.

    ``links`` has two columns of type bigint, the ends of each link, in any
    order and with repeats.  A link with a null end is no link; a link from a
    node to itself only makes the node appear.  ``component`` is the smallest
    node that can be reached.
    """
    u, v = links.columns
    ends = links.select(F.col(u).alias("u"), F.col(v).alias("v")).dropna()
    alone = ends.filter("u = v").select("u")
    stars = stored(_directed(ends), "components")
    state = _state(stars)
    while True:
        stars = stored(_small_star(_large_star(stars)), "components")
        if (now := _state(stars)) == state:
            break
        state = now
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node")).union(alone.select("u")).distinct()
    rest = roots.join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.union(rest)


def _directed(ends: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return ends.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _directed(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _directed(moved.union(least))
