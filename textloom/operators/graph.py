"""Graph operators over edge and vertex tables.

A graph is two DataFrames: ``edges(src, dst, ...)`` and ``vertices(id or
token, ...)``.  Parallel edges stay separate rows unless merged explicitly.
Joins are plain equi-joins; Catalyst picks broadcast (when a side is under
the broadcast threshold by its size statistics), shuffled hash or sort-merge,
and adaptive execution splits skewed keys such as a hub vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions import first_char, parse_count
from textloom.operators.checked import Checked

# Attributes given to a relationship endpoint that has no people row.
DEFAULT_NAME = "John Doe"
DEFAULT_POSITION = "Missing"


# --------------------------------------------------------------------------
# Character graphs from edge records
# --------------------------------------------------------------------------


def edges_from_records(records: DataFrame) -> Checked:
    """Typed edges from ``_id, from, to, count`` records.

    A record is usable when ``from`` and ``to`` are non-empty and ``count`` is
    not null.  ``src``/``dst`` are the first code points; ``weight`` is the
    count as given (zero and negative included).  Others are quarantined
    with their ``_id`` and a reason.
    """
    ok_from = F.coalesce(F.length("from") > 0, F.lit(False))
    ok_to = F.coalesce(F.length("to") > 0, F.lit(False))
    ok_count = F.col("count").isNotNull()
    rows = records.filter(ok_from & ok_to & ok_count).select(
        "_id",
        first_char("from").alias("src"),
        first_char("to").alias("dst"),
        F.col("count").cast("long").alias("weight"),
    )
    reason = (
        F.when(~ok_from, F.lit("from is null or empty"))
        .when(~ok_to, F.lit("to is null or empty"))
        .otherwise(F.lit("count is null"))
    )
    quarantine = records.filter(~(ok_from & ok_to & ok_count)).select("_id", reason.alias("reason"))
    return Checked(rows, quarantine)


def merge_edges(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """One edge per ordered pair: summed weight and number of merged records."""
    return edges.groupBy("src", "dst").agg(
        F.sum(weight).cast("long").alias("weight"), F.count(F.lit(1)).alias("n_records")
    )


def edges_above(edges: DataFrame, threshold: int = 10, weight: str = "weight") -> DataFrame:
    """Edges whose weight is strictly above ``threshold``."""
    return edges.filter(F.col(weight) > threshold)


def vertex_set(edges: DataFrame, name: str = "token", attr: Column | None = None) -> DataFrame:
    """Distinct endpoints of ``edges``, each with the constant attribute."""
    v = edges.select(F.explode(F.array("src", "dst")).alias(name)).distinct()
    if attr is not None:
        v = v.withColumn("attr", attr)
    return v


def graph_size(edges: DataFrame) -> DataFrame:
    """``n_vertices, n_edges`` in one row.  Both counts come from one scan of
    the edge table: the edge count sums the per-vertex out-edge counts."""
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("src").alias("v"), F.lit(1).alias("out")),
                          F.struct(F.col("dst").alias("v"), F.lit(0).alias("out")))).alias("e")
    )
    per_vertex = ends.groupBy(F.col("e.v").alias("v")).agg(F.sum("e.out").alias("out"))
    return per_vertex.agg(
        F.count(F.lit(1)).alias("n_vertices"), F.coalesce(F.sum("out"), F.lit(0)).cast("long").alias("n_edges")
    )


# --------------------------------------------------------------------------
# Edge-info records: counts written as text, last write wins
# --------------------------------------------------------------------------


def parse_edge_info(records: DataFrame) -> Checked:
    """Type the numeric text fields of edge-info records.

    Rows whose ``count``, ``fromCount`` and ``toCount`` are all valid counts
    (see :func:`textloom.functions.parse_count`) come back with bigint
    columns and ``from``/``to`` as stored; the others are quarantined.
    """
    typed = records.select(
        "_id", "seq", "from", "to",
        parse_count("count").alias("count"),
        parse_count("fromCount").alias("fromCount"),
        parse_count("toCount").alias("toCount"),
    )
    good = F.col("count").isNotNull() & F.col("fromCount").isNotNull() & F.col("toCount").isNotNull()
    return Checked(
        typed.filter(good),
        typed.filter(~good).select("_id", F.lit("numeric field is not a valid count").alias("reason")),
    )


def valid_edge_info(records: DataFrame) -> Checked:
    """Edge-info records usable as graph edges: valid counts and non-empty
    ``from``/``to``.  Adds ``src``/``dst`` (first code points)."""
    parsed = parse_edge_info(records)
    ends_ok = F.coalesce((F.length("from") > 0) & (F.length("to") > 0), F.lit(False))
    rows = parsed.rows.filter(ends_ok).select(
        "_id", "seq", first_char("from").alias("src"), first_char("to").alias("dst"),
        "count", "fromCount", "toCount",
    )
    bad_ends = parsed.rows.filter(~ends_ok).select("_id", F.lit("from or to is null or empty").alias("reason"))
    return Checked(rows, parsed.quarantine.unionByName(bad_ends))


def frequency_lookup(info: DataFrame, order_col: str = "seq") -> DataFrame:
    """One frequency per character: the value recorded last.

    Each record names two characters; ``dst`` takes ``toCount`` and ``src``
    takes ``fromCount``.  The record with the largest ``order_col`` naming a
    character wins, and within a record the ``dst`` side wins, so a self-loop
    takes its ``toCount``.  ``max_by`` keeps this a single partial + final
    aggregate: no window, no sort.
    """
    sides = info.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("token"), F.col("fromCount").alias("freq"),
                         F.struct(F.col(order_col), F.lit(0)).alias("at")),
                F.struct(F.col("dst").alias("token"), F.col("toCount").alias("freq"),
                         F.struct(F.col(order_col), F.lit(1)).alias("at")),
            )
        )
    )
    return sides.groupBy("token").agg(F.max_by("freq", "at").cast("long").alias("freq"))


def total_frequency(lookup: DataFrame) -> DataFrame:
    """Sum of the frequencies of distinct characters (0 when empty)."""
    return lookup.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("total"))


def attach_counts(vertices: DataFrame, lookup: DataFrame, key: str = "token", default: int = 0) -> DataFrame:
    """Give each vertex its frequency from ``lookup``; ``default`` when absent."""
    return vertices.join(lookup.select(key, "freq"), key, "left").select(
        *[c for c in vertices.columns], F.coalesce(F.col("freq"), F.lit(default)).cast("long").alias("freq")
    )


# --------------------------------------------------------------------------
# Property graph of people and relationships
# --------------------------------------------------------------------------


def resolve_people(people: DataFrame) -> DataFrame:
    """One row per person id: the smallest ``(name, position)`` among its
    rows, nulls first, in code-point order."""
    return people.groupBy("id").agg(F.min(F.struct("name", "position")).alias("a")).select(
        "id", F.col("a.name").alias("name"), F.col("a.position").alias("position")
    )


def property_graph_vertices(
    people: DataFrame,
    relationships: DataFrame,
    default_name: str = DEFAULT_NAME,
    default_position: str = DEFAULT_POSITION,
) -> DataFrame:
    """Vertex table ``id, name, position, present``.

    People keep their attributes (nulls included); relationship endpoints
    without a people row get the defaults and ``present = false``; people
    without edges stay.
    """
    known = resolve_people(people).withColumn("present", F.lit(True))
    endpoints = relationships.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = endpoints.join(people.select("id"), "id", "left_anti").select(
        "id", F.lit(default_name).alias("name"), F.lit(default_position).alias("position"),
        F.lit(False).alias("present"),
    )
    return known.unionByName(missing)


def triplets(vertices: DataFrame, relationships: DataFrame) -> DataFrame:
    """One row per relationship with both endpoints' names and the line
    ``'<source name> <relation> <destination name>'`` (null parts empty).

    Both joins use the same ``id, name`` table, so its exchange (broadcast
    or shuffle) is computed once and reused.
    """
    names = vertices.select("id", "name")
    s = names.alias("s")
    d = names.alias("d")
    r = relationships.alias("r")
    t = r.join(s, F.col("r.src") == F.col("s.id"), "left").join(d, F.col("r.dst") == F.col("d.id"), "left")
    src_name, dst_name = F.col("s.name"), F.col("d.name")
    text = F.concat_ws(
        " ",
        F.coalesce(src_name, F.lit("")),
        F.coalesce(F.col("r.relation"), F.lit("")),
        F.coalesce(dst_name, F.lit("")),
    )
    return t.select(
        F.col("r.src").alias("src"), F.col("r.dst").alias("dst"), F.col("r.relation").alias("relation"),
        src_name.alias("src_name"), dst_name.alias("dst_name"), text.alias("text"),
    )


def vertices_where(vertices: DataFrame, predicate: Column) -> DataFrame:
    """Vertices satisfying ``predicate``."""
    return vertices.filter(predicate)


def position_is(position: str) -> Column:
    """Exact, case- and space-sensitive position match (null never matches)."""
    return F.coalesce(F.col("position") == F.lit(position), F.lit(False))
