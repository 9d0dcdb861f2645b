"""Jobs over raw comments: cleaning, character pairs, character and word
graphs, n-grams and ingest.

Comments can be re-delivered; copies share an ``_id`` and are identical, so
every job first keeps one row per ``_id`` (shuffling only the columns it
needs).  Cleaning deletes line feeds, carriage returns, ASCII colons and
backslashes; a character is one Unicode code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from textloom.functions import clean_text as clean_expr
from textloom.functions import is_blank
from textloom.operators import text as T
from textloom.operators.pagerank import pagerank, pagerank_by_graph
from textloom.plans.common import distinct_comments, materialize, output_dir, write_report
from textloom.sources.tables import empty_table, read_table
from textloom.sources.text_files import write_text_lines
from textloom.sources.workspace import path_exists


def _cleaned(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    docs = distinct_comments(spark, tables_dir, "content", *extra)
    return docs.select("_id", *extra, clean_expr("content").alias("text"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_id, text``: each distinct comment with its content cleaned."""
    return _cleaned(spark, tables_dir)


def char_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_id, pos, src, dst``: every adjacent pair of every cleaned comment."""
    return T.char_pairs(_cleaned(spark, tables_dir), "text", ("_id",))


def head_of(comments: DataFrame, n: int) -> DataFrame:
    """The ``n`` distinct comments with the smallest ``_id`` (all for 0).

    Only ids are shuffled to find the first ``n``; the rows are then picked
    with a semi-join, so the content crosses the network once.
    """
    if n < 0:
        raise ValueError("n must be >= 0 (0 means all)")
    if n == 0:
        return T.distinct_documents(comments)
    ids = comments.select("_id").distinct().orderBy("_id").limit(n)
    return T.distinct_documents(comments.join(ids, "_id", "left_semi"))


def collection_head(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` comments in ``_id`` order, all columns; 0 means all."""
    return head_of(read_table(spark, tables_dir, "comments"), n)


def comment_char_edges(
    spark: SparkSession, tables_dir: str, limit: int = 0, out_dir: str | None = None
) -> DataFrame:
    """``src, dst, weight``: how often each character follows another in the
    cleaned comments (the first ``limit`` comments by ``_id``, 0 = all).

    The edge list is also written as ``(src,dst,weight)`` text lines and the
    number of edges is reported.
    """
    out = output_dir(spark, "comment_char_edges", out_dir)
    comments = read_table(spark, tables_dir, "comments").select("_id", "content")
    docs = head_of(comments, limit).select("_id", clean_expr("content").alias("text"))
    edges = materialize(T.pair_counts(docs, "text"), f"{out}/edges")
    write_text_lines(edges, _edge_line(), f"{out}/edges_text")
    write_report(spark, out, {"edges": edges.count()})
    return edges


def _edge_line():
    return F.concat(F.lit("("), F.col("src"), F.lit(","), F.col("dst"), F.lit(","), F.col("weight").cast("string"), F.lit(")"))


def edge_text_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """``src, dst, line``: merged pair counts rendered as ``(src,dst,weight)``
    and written as text to ``path``, which must not exist yet."""
    out = output_dir(spark, "edge_text_export", None)
    target = path or f"{out}/edges_text"
    if path_exists(spark, target):
        raise FileExistsError(f"the target of the export exists: {target}")
    edges = T.pair_counts(_cleaned(spark, tables_dir), "text")
    lines = materialize(edges.select("src", "dst", _edge_line().alias("line")), f"{out}/edges_table")
    write_text_lines(lines, "line", target)
    return lines


def edge_records_append(
    spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Append one ``from, to, count`` document per ordered pair to the edge
    collection at ``target`` (existing documents stay; nothing is updated or
    de-duplicated) and return the documents this run appended."""
    out = output_dir(spark, "edge_records_append", None)
    target = target or f"{out}/edges_collection"
    docs = T.pair_counts(_cleaned(spark, tables_dir), "text").select(
        F.col("src").alias("from"), F.col("dst").alias("to"), F.col("weight").alias("count")
    )
    run = materialize(docs, f"{out}/appended")
    run.write.format(fmt).mode("append").save(target)
    return run


def comment_character_rank(
    spark: SparkSession, tables_dir: str, threshold: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Raw comments to ranked characters: ``token, freq, rank``.

    Pairs of the cleaned comments are merged into weighted edges, edges of
    weight ``<= threshold`` are dropped, and unweighted PageRank runs on the
    rest; ``freq`` counts the character in all cleaned comments.
    """
    out = output_dir(spark, "comment_character_rank", out_dir)
    succ = materialize(T.successor_counts(_cleaned(spark, tables_dir), "text"), f"{out}/successors")
    freq = succ.groupBy(F.col("src").alias("token")).agg(F.sum("weight").cast("long").alias("freq"))
    edges = succ.filter(F.col("dst").isNotNull() & (F.col("weight") > threshold)).select("src", "dst")
    ranks = pagerank(edges)
    return ranks.select(F.col("id").alias("token"), "rank").join(freq, "token", "left").select(
        "token", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"), "rank"
    )


def comment_edge_info(
    spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Edge-info records from comments: ``from, to, count, fromCount,
    toCount``, written to the edge-info collection at ``target``."""
    out = output_dir(spark, "comment_edge_info", None)
    succ = materialize(T.successor_counts(_cleaned(spark, tables_dir), "text"), f"{out}/successors")
    freq = succ.groupBy(F.col("src").alias("c")).agg(F.sum("weight").cast("long").alias("f"))
    pairs = succ.filter(F.col("dst").isNotNull())
    records = (
        pairs.join(freq.select(F.col("c").alias("src"), F.col("f").alias("fromCount")), "src")
        .join(freq.select(F.col("c").alias("dst"), F.col("f").alias("toCount")), "dst")
        .select(
            F.col("src").alias("from"), F.col("dst").alias("to"), F.col("weight").alias("count"),
            "fromCount", "toCount",
        )
    )
    stored = materialize(records, f"{out}/records")
    stored.write.format(fmt).mode("append").save(target or f"{out}/edge_info_collection")
    return stored


def article_char_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``article_id, src, dst, weight``: a character graph per article."""
    return T.pair_counts(_cleaned(spark, tables_dir, "article_id"), "text", by=("article_id",))


def approx_distinct_chars_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``article_id, distinct_chars``: estimated distinct characters (raw
    content) per article."""
    docs = distinct_comments(spark, tables_dir, "article_id", "content")
    return T.distinct_chars_per_group(docs, "article_id", "content")


def approx_top_char_pairs(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """``src, dst, est``: the ``n`` most frequent adjacent pairs.

    The pair counts come from one scan with map-side partial aggregation; the
    number of distinct pairs is bounded by the alphabet, so the counts are
    exact and the estimate carries no error.
    """
    pairs = T.pair_counts(_cleaned(spark, tables_dir), "text")
    return T.top_pairs(pairs, n).select("src", "dst", F.col("weight").alias("est"))


def comments_clean_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean comments table: one row per ``_id`` with non-blank content.

    Rows with null or white-space-only content are quarantined with ``_id``
    and reason ``'null'`` or ``'blank'``.  Both outputs come from one pass:
    the de-duplicated rows are written once, split by status into
    ``<out>/ingest/status=clean`` (the clean table) and
    ``<out>/ingest/status=quarantined``, so the comments are scanned and
    shuffled a single time.
    """
    out = output_dir(spark, "comments_clean_ingest", out_dir)
    docs = T.distinct_documents(read_table(spark, tables_dir, "comments"))
    reason = F.when(F.col("content").isNull(), F.lit("null")).when(is_blank("content"), F.lit("blank"))
    tagged = docs.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    tagged.write.mode("errorifexists").partitionBy("status").parquet(f"{out}/ingest")
    columns = [f.name for f in docs.schema.fields]
    try:
        return spark.read.schema(docs.schema).parquet(f"{out}/ingest/status=clean").select(*columns)
    except AnalysisException:
        # Every row was quarantined.
        return empty_table(spark, docs.schema)


def ingest_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rows :func:`comments_clean_ingest` quarantined: ``_id, reason``."""
    try:
        return spark.read.parquet(f"{out}/ingest/status=quarantined").select("_id", "reason")
    except AnalysisException:
        return empty_table(spark, "_id string, reason string")


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gram, n, freq`` for overlapping bigrams and trigrams of raw content."""
    return T.ngram_counts(distinct_comments(spark, tables_dir, "content"), "content", (2, 3))


def ngram_lattice_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, weight`` of the bigram/trigram lattice of raw content."""
    return T.lattice_edges(distinct_comments(spark, tables_dir, "content"), "content")


def bigram_edge_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, weight``: the overlapping-word graph keyed by word ids."""
    return T.bigram_edge_ids(distinct_comments(spark, tables_dir, "content"), "content")


def bigram_vertex_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, word``: the vertices of the word graph, each word recovered from
    its numeric id alone."""
    vertices = T.word_vertices(distinct_comments(spark, tables_dir, "content"), "content")
    return T.word_labels(vertices.select("id"))


def word_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, word, freq``: vertices of the overlapping-word graph."""
    return T.word_vertices(distinct_comments(spark, tables_dir, "content"), "content")


def word_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, word, rank``: PageRank of two-character words over the
    overlapping-word graph (each distinct transition one edge)."""
    edges = T.word_edges(distinct_comments(spark, tables_dir, "content"), "content").select("src", "dst")
    out = output_dir(spark, "word_graph_pagerank", None)
    edges = materialize(edges, f"{out}/edges")
    # An id holds its word, so the ranks need no table of words.
    return T.word_labels(pagerank(edges)).select("id", "word", "rank")


def article_character_rank(
    spark: SparkSession, tables_dir: str, threshold: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Characters ranked within each article: ``article_id, token, freq, rank``.

    Every article gets its own character graph (pairs of its cleaned
    comments, weight above ``threshold``) and its own PageRank; ``freq``
    counts the character in that article's comments.  Articles are ranked
    many to a task, except viral ones with very large graphs, each of which is
    spread over the cluster.
    """
    out = output_dir(spark, "article_character_rank", out_dir)
    docs = _cleaned(spark, tables_dir, "article_id")
    succ = materialize(T.successor_counts(docs, "text", by=("article_id",)), f"{out}/successors")
    freq = succ.groupBy("article_id", F.col("src").alias("token")).agg(F.sum("weight").cast("long").alias("freq"))
    edges = succ.filter(F.col("dst").isNotNull() & (F.col("weight") > threshold)).select(
        F.col("article_id").alias("graph"), "src", "dst"
    )
    ranks = pagerank_by_graph(edges).toDF("article_id", "token", "rank")
    return ranks.join(freq, ["article_id", "token"], "left").select(
        "article_id", "token", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"), "rank"
    )
