"""Jobs over edge-info records: character pairs with both characters'
frequencies, all numbers stored as text.

A character's frequency is the value recorded last (largest ``seq``), never a
sum.  Records with an invalid number or an empty end are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import graph as G
from textloom.operators.pagerank import pagerank
from textloom.plans.common import materialize, output_dir, write_quarantine, write_report
from textloom.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None):
    out = output_dir(spark, job, out_dir)
    checked = G.valid_edge_info(read_table(spark, tables_dir, "edge_info"))
    write_quarantine(checked.quarantine, out)
    return checked.rows, out


def collection_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed scan of the edge-info collection: ``_id, seq, from, to, count,
    fromCount, toCount`` with bigint counts; records with an invalid count
    are quarantined."""
    out = output_dir(spark, "collection_scan", out_dir)
    checked = G.parse_edge_info(read_table(spark, tables_dir, "edge_info"))
    write_quarantine(checked.quarantine, out)
    return checked.rows


def char_frequency_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``token, freq``: each character's last recorded frequency."""
    rows, _ = _valid(spark, tables_dir, "char_frequency_lookup", out_dir)
    return G.frequency_lookup(rows)


def total_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``total``: sum of the last recorded frequencies of distinct characters."""
    rows, _ = _valid(spark, tables_dir, "total_frequency", out_dir)
    return G.total_frequency(G.frequency_lookup(rows))


def char_graph_vertex_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vertices of the character graph with their edge-info frequency (0 when
    none is recorded): ``token, freq``."""
    out = output_dir(spark, "char_graph_vertex_counts", out_dir)
    edges = G.edges_from_records(read_table(spark, tables_dir, "char_graph"))
    write_quarantine(edges.quarantine, f"{out}/char_graph")
    info = G.valid_edge_info(read_table(spark, tables_dir, "edge_info"))
    write_quarantine(info.quarantine, f"{out}/edge_info")
    vertices = G.vertex_set(edges.rows, "token")
    return G.attach_counts(vertices, G.frequency_lookup(info.rows))


def character_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """PageRank of the edge-info graph with each character's frequency:
    ``token, freq, rank``; the total frequency is reported beside it."""
    rows, out = _valid(spark, tables_dir, "character_rank", out_dir)
    rows = materialize(rows, f"{out}/valid")
    lookup = G.frequency_lookup(rows)
    edges = rows.select("src", "dst")
    ranks = pagerank(edges)
    result = ranks.select(F.col("id").alias("token"), "rank").join(lookup, "token", "left").select(
        "token", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"), "rank"
    )
    total = G.total_frequency(lookup).first()["total"]
    write_report(spark, out, {"total_frequency": int(total)})
    return result
