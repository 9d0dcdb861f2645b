"""Jobs over the commenter property graph (``people`` and ``relationships``).

Vertices are the distinct people ids plus every relationship endpoint without
a people row, which gets the default name and position.  An id registered
more than once takes its smallest ``(name, position)`` row, nulls first.
Relationships are directed edges; repeats are parallel edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import graph as G
from textloom.operators.pagerank import edge_transition_weights, pagerank
from textloom.plans.common import output_dir
from textloom.sources.tables import read_table
from textloom.sources.text_files import write_text_lines


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    people = read_table(spark, tables_dir, "people")
    rels = read_table(spark, tables_dir, "relationships")
    return G.property_graph_vertices(people, rels), rels


def property_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, position, present`` for every vertex."""
    vertices, _ = _graph(spark, tables_dir)
    return vertices


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, relation, src_name, dst_name, text`` per relationship."""
    vertices, rels = _graph(spark, tables_dir)
    return G.triplets(vertices, rels)


def vertices_where(spark: SparkSession, tables_dir: str, position: str = "postdoc") -> DataFrame:
    """``id, name, position`` of vertices whose position is exactly ``position``."""
    vertices, _ = _graph(spark, tables_dir)
    return G.vertices_where(vertices, G.position_is(position)).select("id", "name", "position")


def property_graph_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``n_vertices, n_edges, n_postdoc`` of the property graph; every edge
    is also rendered as a ``'<source> <relation> <destination>'`` line."""
    out = output_dir(spark, "property_graph_report", out_dir)
    vertices, rels = _graph(spark, tables_dir)
    write_text_lines(G.triplets(vertices, rels), "text", f"{out}/triplets")
    # One aggregate over both tables: each row says what it counts.
    counted = vertices.select(
        F.lit(1).alias("v"), G.position_is("postdoc").cast("int").alias("p"), F.lit(0).alias("e")
    ).unionByName(rels.select(F.lit(0).alias("v"), F.lit(0).alias("p"), F.lit(1).alias("e")))
    return counted.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("n_vertices"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("n_postdoc"),
    )


def _ranks(spark: SparkSession, tables_dir: str, normalize: bool) -> DataFrame:
    people = read_table(spark, tables_dir, "people")
    rels = read_table(spark, tables_dir, "relationships")
    return pagerank(rels.select("src", "dst"), vertices=people.select("id"), normalize=normalize)


def people_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, rank``: PageRank of every person, not rescaled."""
    return _ranks(spark, tables_dir, normalize=False)


def pagerank_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, rank``: PageRank rescaled so ranks sum to the vertex count."""
    return _ranks(spark, tables_dir, normalize=True)


def pagerank_edge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, p``: each relationship's transition probability."""
    return edge_transition_weights(read_table(spark, tables_dir, "relationships").select("src", "dst"))
