"""Jobs over character-graph edge records (the ``char_graph`` collection).

Each record says that character ``from`` was followed by ``to`` ``count``
times.  Records are typed by their first code points; unusable ones (empty
or null ends, null count) are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import graph as G
from textloom.operators.pagerank import pagerank
from textloom.plans.common import output_dir, write_quarantine
from textloom.sources.tables import read_table


def _usable(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None):
    checked = G.edges_from_records(read_table(spark, tables_dir, "char_graph"))
    write_quarantine(checked.quarantine, output_dir(spark, job, out_dir))
    return checked.rows


def edges_from_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed edges ``_id, src, dst, weight``, one per usable record."""
    return _usable(spark, tables_dir, "edges_from_records", out_dir)


def merge_edge_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One edge per ordered character pair: summed count and records merged."""
    return G.merge_edges(_usable(spark, tables_dir, "merge_edge_records", out_dir))


def graph_from_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vertex set ``token, attr`` (attr = 0) of the character graph."""
    edges = _usable(spark, tables_dir, "graph_from_edges", out_dir)
    return G.vertex_set(edges, "token", F.lit(0).cast("long"))


def char_graph_size(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``n_vertices, n_edges`` of the unpruned character graph."""
    return G.graph_size(_usable(spark, tables_dir, "char_graph_size", out_dir))


def edge_threshold_graph(
    spark: SparkSession, tables_dir: str, threshold: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Records counted more than ``threshold`` times, as edges ``_id, src,
    dst, weight``; their endpoints form the vertex table written beside them."""
    out = output_dir(spark, "edge_threshold_graph", out_dir)
    checked = G.edges_from_records(read_table(spark, tables_dir, "char_graph"))
    write_quarantine(checked.quarantine, out)
    kept = G.edges_above(checked.rows, threshold)
    G.vertex_set(kept, "token").write.parquet(f"{out}/vertices")
    return kept


def pruned_char_rank(
    spark: SparkSession, tables_dir: str, threshold: int = 10, out_dir: str | None = None
) -> DataFrame:
    """PageRank ``token, rank`` over records counted more than ``threshold``
    times, each record a separate (unweighted) edge."""
    kept = G.edges_above(_usable(spark, tables_dir, "pruned_char_rank", out_dir), threshold)
    edges = kept.select("src", "dst")
    ranks = pagerank(edges)
    return ranks.select(F.col("id").alias("token"), "rank")
