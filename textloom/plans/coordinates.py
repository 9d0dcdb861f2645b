"""Jobs over digit-encoded comment vectors (the ``coordinates`` collection).

A valid coordinate is exactly eight ASCII digits; each digit is one feature.
Invalid values are quarantined.  Repeated rows share an ``_id`` and are
identical, so each ``_id`` counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import clean_text
from textloom.operators import classify as C
from textloom.operators import cluster as K
from textloom.operators.deciles import decile, decile_bounds
from textloom.operators.text import distinct_documents, successor_counts
from textloom.operators.text_measures import MEASURES, text_measures
from textloom.plans.common import distinct_comments, materialize, output_dir, write_quarantine, write_report
from textloom.sources.tables import read_table
from textloom.sources.text_files import write_text_lines

DIMS = 8


def _features(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None):
    out = output_dir(spark, job, out_dir)
    coords = materialize(distinct_documents(read_table(spark, tables_dir, "coordinates")), f"{out}/distinct")
    checked = K.digit_features(coords, "coordinate", DIMS)
    write_quarantine(checked.quarantine, out)
    return checked.rows, out


def fixed_centres(rows: DataFrame, k: int = 7) -> list[list[float]]:
    """The first ``k`` distinct valid coordinate values in ascending ``_id``
    order, as feature vectors numbered ``0 .. k-1``."""
    firsts = K.first_distinct_values(rows, "coordinate", "_id", k).orderBy("cluster").collect()
    return [[float(ch) for ch in r["value"]] for r in firsts]


def comment_coordinates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``_id, coordinate``: every comment's text as the eight digits that the
    jobs below cluster.

    Each digit says in which tenth of all comments one measure of the text
    falls; see :data:`~textloom.operators.text_measures.MEASURES`.  Comments
    without text are all zeros.  The result is written as the table
    ``coordinates`` of ``out_dir``, which the other jobs take as ``tables_dir``.
    """
    out = output_dir(spark, "comment_coordinates", out_dir)
    store = lambda df, name: materialize(df, f"{out}/steps/{name}")
    docs = store(distinct_comments(spark, tables_dir, "content").select("_id", clean_text("content").alias("text")), "texts")
    successors = store(successor_counts(docs, "text"), "successors")
    measured = store(text_measures(docs, successors, store), "measures")
    bounds = decile_bounds(measured, MEASURES, store)
    digits = measured.select("_id", F.concat(*[decile(m, bounds[m]).cast("string") for m in MEASURES]).alias("coordinate"))
    empty = docs.filter("text IS NULL OR text = ''").select("_id", F.lit("0" * DIMS).alias("coordinate"))
    return materialize(digits.unionByName(empty), f"{out}/coordinates.parquet")


def digit_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``_id, coordinate, features`` for every valid coordinate."""
    rows, _ = _features(spark, tables_dir, "digit_features", out_dir)
    return rows


def kmeans_fit(
    spark: SparkSession, tables_dir: str, k: int = 7, max_iter: int = 200, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """``cluster, center, size``: k-means (k-means|| start) over all valid
    vectors; sizes count the rows nearest to each final centre."""
    rows, _ = _features(spark, tables_dir, "kmeans_fit", out_dir)
    centres = K.kmeans_fit(rows, k, max_iter, seed)
    return K.cluster_report(K.assign(rows, centres), centres)


def cluster_count_selection(
    spark: SparkSession, tables_dir: str, counts: Sequence[int] = range(2, 13), max_iter: int = 200, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """``k, centers, cost, silhouette, chosen``: k-means over all valid vectors
    for each number of clusters, compared by how well the clusters separate.

    The number with the highest silhouette is chosen, of equal ones the
    smallest, and none where no silhouette exists.
    """
    rows, _ = _features(spark, tables_dir, "cluster_count_selection", out_dir)
    models = K.compare_cluster_counts(rows, counts, DIMS, max_iter, seed)
    best = models.filter("silhouette is not null").orderBy(F.col("silhouette").desc(), "k").first()
    return models.withColumn("chosen", F.col("k") == best["k"] if best else F.lit(False))


def kmeans_from_initial_centers(
    spark: SparkSession, tables_dir: str, k: int = 7, max_iter: int = 20, out_dir: str | None = None
) -> DataFrame:
    """``cluster, center, size`` after Lloyd iterations from the first ``k``
    distinct coordinates in ``_id`` order."""
    rows, _ = _features(spark, tables_dir, "kmeans_from_initial_centers", out_dir)
    centres, _ = K.lloyd(rows, fixed_centres(rows, k), max_iter=max_iter)
    return K.cluster_report(K.assign(rows, centres), centres)


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = 7, out_dir: str | None = None) -> DataFrame:
    """``_id, cluster, distance`` to the nearest of the fixed centres."""
    rows, _ = _features(spark, tables_dir, "kmeans_assign", out_dir)
    return K.assign(rows, fixed_centres(rows, k)).select("_id", "cluster", "distance")


def cluster_member_lists(spark: SparkSession, tables_dir: str, k: int = 7, out_dir: str | None = None) -> DataFrame:
    """``cluster, members``: ids with their distance per fixed centre, sorted
    by id, empty clusters included."""
    rows, _ = _features(spark, tables_dir, "cluster_member_lists", out_dir)
    assigned = K.assign(rows, fixed_centres(rows, k)).select(F.col("_id").alias("id"), "cluster", "distance")
    return K.member_lists(assigned, k, ("id", "distance"), "id")


def train_test_split(
    spark: SparkSession, tables_dir: str, seed: int = 42, weights: tuple[float, float] = (0.7, 0.3)
) -> DataFrame:
    """``_id, coordinate, split``: a keyed, reproducible train/test split of
    every distinct document, valid or not."""
    coords = distinct_documents(read_table(spark, tables_dir, "coordinates"))
    return C.keyed_split(coords, "_id", seed, weights).select("_id", "coordinate", "split")


def cluster_members_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``cluster, line``: membership lines for a stand-in clustering by the
    first digit (k = 10), written as text files."""
    rows, out = _features(spark, tables_dir, "cluster_members_export", out_dir)
    members = rows.select(
        F.substring("coordinate", 1, 1).cast("int").alias("cluster"), F.col("_id").alias("id"), "coordinate"
    )
    lines = materialize(C.membership_lines(members, 10), f"{out}/lines_table")
    write_text_lines(lines, "line", f"{out}/membership")
    return lines


def _cluster_all(spark, tables_dir, job, k, max_iter, seed, out_dir):
    rows, out = _features(spark, tables_dir, job, out_dir)
    centres = K.kmeans_fit(rows, k, max_iter, seed)
    assigned = K.assign(rows, centres)
    spark_centres = K.centre_table(spark, centres)
    write_report(spark, out, {"centres": centres})
    members = assigned.select("cluster", F.col("_id").alias("id"), "coordinate")
    write_text_lines(C.membership_lines(members, k), "line", f"{out}/membership")
    return assigned, spark_centres, out


def coordinate_clustering(
    spark: SparkSession, tables_dir: str, k: int = 7, max_iter: int = 200, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """``_id, coordinate, cluster, center, distance`` for every valid row,
    with the membership file written beside it."""
    assigned, centres, _ = _cluster_all(spark, tables_dir, "coordinate_clustering", k, max_iter, seed, out_dir)
    return assigned.join(F.broadcast(centres), "cluster").select("_id", "coordinate", "cluster", "center", "distance")


def cluster_then_classify(
    spark: SparkSession,
    tables_dir: str,
    k: int = 7,
    max_iter: int = 200,
    target: int = 1,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Coordinates to a classifier report: cluster, label the target cluster
    0 and the rest 1, split by key, fit Naive Bayes on train, count outcomes
    on test.  One row ``total, positive, negative, correct, pc, nc, pe, ne``;
    the test ids of each outcome are written as text."""
    assigned, _, out = _cluster_all(spark, tables_dir, "cluster_then_classify", k, max_iter, seed, out_dir)
    labelled = C.keyed_split(C.label_one_vs_rest(assigned, target), "_id", seed, weights)
    labelled = labelled.select(F.col("_id").alias("id"), "label", "features", "split")
    model = C.naive_bayes_scores(C.naive_bayes_fit(labelled.filter(F.col("split") == "train"), DIMS))
    scored = C.naive_bayes_predict(labelled.filter(F.col("split") == "test"), model)
    scored = materialize(scored.select("id", "label", "prediction", C.outcome().alias("outcome")), f"{out}/scored")
    scored.select("outcome", "id").write.partitionBy("outcome").text(f"{out}/outcomes")
    return C.confusion_summary(scored)
