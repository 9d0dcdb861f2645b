"""Digit features and Euclidean k-means.

Feature vectors are fixed-size ``array<double>`` columns.  Centres are few
(``k`` rows of ``dims`` doubles), so they travel to the executors as literals
inside one generated expression: assigning a row to its nearest centre is a
narrow, codegen'd projection with no join and no shuffle.  Only centres and
per-cluster sums come back to the driver, exactly the traffic of Spark's own
k-means.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textloom.functions import digit_vector, is_digit_string
from textloom.operators.checked import Checked


def digit_features(df: DataFrame, col: str = "coordinate", dims: int = 8, key: str = "_id") -> Checked:
    """Valid rows get ``features``: the digit values as doubles.

    A valid value is exactly ``dims`` ASCII digits; anything else (other
    lengths, letters, full-width digits, spaces, empty, null) goes to the
    quarantine with its key.
    """
    ok = is_digit_string(col, dims)
    rows = df.filter(ok).withColumn("features", digit_vector(col, dims))
    quarantine = df.filter(~ok).select(key, F.col(col).alias("value"), F.lit("not a digit string").alias("reason"))
    return Checked(rows, quarantine)


def _check_centres(centres: Sequence[Sequence[float]]) -> None:
    if not centres:
        raise ValueError("at least one centre is needed")
    dims = len(centres[0])
    if any(len(c) != dims for c in centres):
        raise ValueError("centres differ in dimension")


def _double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def nearest_centre(features: str, centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre and its squared distance.

    Ties go to the lower cluster number because structs compare field by
    field.  The expression is written as one SQL string, so building it
    costs a single call into the JVM however many centres there are.
    """
    _check_centres(centres)
    candidates = []
    for idx, c in enumerate(centres):
        terms = " + ".join(
            f"({features}[{j}] - {_double(v)}) * ({features}[{j}] - {_double(v)})" for j, v in enumerate(c)
        )
        candidates.append(f"named_struct('d2', {terms}, 'cluster', {idx})")
    if len(candidates) == 1:
        return F.expr(candidates[0])
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def assign(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and
    ``distance`` (Euclidean, not squared)."""
    best = nearest_centre(f"`{features}`", centres)
    return df.withColumn("_best", best).select(
        *df.columns,
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.sqrt(F.col("_best.d2")).alias("distance"),
    )


def first_distinct_values(df: DataFrame, value: str, order: str, k: int) -> DataFrame:
    """The first ``k`` distinct values of ``value`` in ascending ``order``,
    numbered ``0 .. k-1``: ``cluster, value``.

    Each distinct value is keyed by its smallest ``order``; only ``k`` rows
    leave the final top-k.
    """
    firsts = df.groupBy(value).agg(F.min(order).alias("_first"))
    top = firsts.orderBy("_first", value).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy("_first", value)) - 1)
        .cast("int")
        .alias("cluster"),
        F.col(value).alias("value"),
    )


def cluster_sums(assigned: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Per-cluster size and feature sums of vectors that stand for ``copies``
    rows each (partial + final aggregate)."""
    sums = [F.expr(f"sum(copies * `{features}`[{j}]) AS s{j}") for j in range(dims)]
    return assigned.groupBy("cluster").agg(F.expr("sum(copies) AS size"), *sums)


def lloyd(
    df: DataFrame,
    initial_centres: Sequence[Sequence[float]],
    max_iter: int = 20,
    tol: float = 1e-4,
    features: str = "features",
) -> tuple[list[list[float]], int]:
    """Lloyd iterations from given centres.

    Each iteration assigns every row to its nearest centre (ties to the lower
    number) and moves each centre to its members' mean; a centre without
    members stays.  Stops after the first iteration in which no centre moves
    more than ``tol``, or after ``max_iter`` iterations.  Returns the final
    centres and the number of iterations run.  Equal vectors are grouped once
    and counted together in every iteration.
    """
    centres = [list(map(float, c)) for c in initial_centres]
    _check_centres(centres)
    dims = len(centres[0])
    data = df.groupBy(features).agg(F.count(F.lit(1)).alias("copies")).persist()
    try:
        it = 0
        while it < max_iter:
            it += 1
            sums = cluster_sums(assign(data, centres, features), dims, features).collect()
            moved = 0.0
            new = [list(c) for c in centres]
            for r in sums:
                c = r["cluster"]
                mean = [r[f"s{j}"] / r["size"] for j in range(dims)]
                shift = sum((a - b) ** 2 for a, b in zip(mean, centres[c])) ** 0.5
                moved = max(moved, shift)
                new[c] = mean
            centres = new
            if moved <= tol:
                break
        return centres, it
    finally:
        data.unpersist()


def kmeans_fit(
    df: DataFrame,
    k: int = 7,
    max_iter: int = 200,
    seed: int = 1,
    tol: float = 1e-4,
    features: str = "features",
) -> list[list[float]]:
    """Euclidean k-means with Spark ML: k-means|| initialisation (the
    parallel form of k-means++) and Lloyd steps until no centre moves more
    than ``tol`` or ``max_iter`` is reached.  Returns ``k`` centres; with
    fewer different vectors than that, the last one repeats and the clusters
    beyond it stay empty."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = df.select(array_to_vector(F.col(features)).alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features").fit(vecs)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return centres + centres[-1:] * (k - len(centres))


def _measured(vectors: DataFrame, models: dict[int, list[list[float]]], features: str, dims: int) -> DataFrame:
    """``model, copies, features, d2, cluster``: every vector with its nearest
    centre (ties to the lower number) in each model.

    The models are one constant, written as one SQL string: only its value
    differs from round to round, so the generated code is compiled once.
    """

    rows = [f"named_struct('model', {k}, 'centers', array({', '.join(f'array({", ".join(map(_double, c))})' for c in centres)}))" for k, centres in models.items()]
    square = " + ".join(f"(`{features}`[{j}] - c[{j}]) * (`{features}`[{j}] - c[{j}])" for j in range(dims))
    near = F.expr(f"array_min(transform(centers, (c, j) -> named_struct('d2', {square}, 'cluster', j)))")
    tried = vectors.select("copies", features, F.expr(f"inline(array({', '.join(rows)}))"))
    return tried.select("model", "copies", features, near.alias("_near")).select("model", "copies", features, "_near.*")


def _cluster_figures(vectors: DataFrame, models: dict[int, list[list[float]]], features: str, dims: int) -> DataFrame:
    """``model, cluster, size, mean, q``: size, mean vector and mean squared
    length of every cluster with members, in all models.

    A task measures its vectors against all centres as matrices, which is many
    times faster here than an expression, and sends one row for each cluster.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(features).flatten().to_numpy().reshape(-1, dims)
            w = batch.column("copies").to_numpy().astype(float)
            parts = np.column_stack([np.ones(len(x)), x, (x * x).sum(axis=1)]) * w[:, None]
            for model, centres in models.items():
                near = ((x[:, None, :] - np.array(centres)) ** 2).sum(axis=2).argmin(axis=1)
                found, place = np.unique(near, return_inverse=True)
                total = np.zeros((len(found), dims + 2))
                np.add.at(total, place, parts)
                yield pa.RecordBatch.from_pydict(
                    {"model": pa.array([model] * len(found), pa.int32()), "cluster": pa.array(found, pa.int32()), "s": pa.array(total.tolist(), pa.list_(pa.float64()))}
                )

    found = vectors.select(features, "copies").mapInArrow(sums, "model int, cluster int, s array<double>")
    whole = found.groupBy("model", "cluster").agg(F.array(*[F.sum(F.col("s")[j]) for j in range(dims + 2)]).alias("s"))
    size = F.col("s")[0]
    mean = F.transform(F.slice("s", 2, dims), lambda x: x / size)
    return whole.select("model", "cluster", size.alias("size"), mean.alias("mean"), (F.col("s")[dims + 1] / size).alias("q"))


def spread_seeds(vectors: DataFrame, k: int, seed: int, features: str) -> list[list[float]]:
    """Up to ``k`` different vectors, each drawn with a chance that grows with
    its squared distance to those before it (k-means++).

    Any first few of them are such a draw themselves, so one list starts models
    of every size.  A draw is a race: the least exponential number, made from a
    hash of the vector, wins, which takes one minimum over all tasks.
    """
    seeds: list[list[float]] = []
    for draw in range(k):
        chance = F.col("copies") * (nearest_centre(f"`{features}`", seeds)["d2"] if seeds else F.lit(1.0))
        unit = (F.shiftrightunsigned(F.xxhash64(features, F.lit(seed), F.lit(draw)), 11) + 0.5) / 2.0**53
        race = vectors.select(features, chance.alias("chance")).filter("chance > 0").select((-F.log(unit) / F.col("chance")).alias("time"), features)
        first = race.agg(F.min(F.struct("time", features)).alias("first")).first()["first"]
        if first is None:
            break
        seeds.append(list(first[features]))
    return seeds


def settle(vectors: DataFrame, models: dict[int, list[list[float]]], dims: int, max_iter: int, tol: float, features: str) -> dict[int, list[list[float]]]:
    """Move the centres of several models to their members' means, all in one
    job a round, until none of a model moves more than ``tol``."""
    models = {k: [list(c) for c in centres] for k, centres in models.items()}
    moving = dict(models)
    for _ in range(max_iter):
        moved = dict.fromkeys(moving, 0.0)
        for c in _cluster_figures(vectors, moving, features, dims).collect():
            centre = moving[c["model"]][c["cluster"]]
            moved[c["model"]] = max(moved[c["model"]], math.dist(centre, c["mean"]))
            centre[:] = c["mean"]
        moving = {k: centres for k, centres in moving.items() if moved[k] > tol}
        if not moving:
            break
    return models


def compare_cluster_counts(
    df: DataFrame,
    counts: Sequence[int],
    dims: int,
    max_iter: int = 200,
    seed: int = 42,
    tol: float = 1e-3,
    features: str = "features",
) -> DataFrame:
    """``k, centers, cost, silhouette`` of k-means with each number of clusters.

    The silhouette is exact, with squared distances.  The mean squared distance
    from a vector ``x`` to a cluster with mean ``m`` and mean squared length
    ``q`` is ``x.x - 2 x.m + q``, so a few figures for each cluster stand for
    all pairs of rows.  Equal vectors are counted once and weighted, and one
    pass serves all models.  A row alone in its cluster has silhouette 0; with
    one cluster only there is none.
    """
    spark = df.sparkSession
    vectors = df.groupBy(features).agg(F.count(F.lit(1)).alias("copies")).persist()
    try:
        seeds = spread_seeds(vectors, max(counts), seed, features)
        if not seeds:
            return spark.range(0).selectExpr("int(id) AS k", "array(array(double(id))) AS centers", "double(id) AS cost", "double(id) AS silhouette")
        models = settle(vectors, {k: seeds[:k] for k in counts}, dims, max_iter, tol, features)
        measured = _measured(vectors, models, features, dims)
        figures = _cluster_figures(vectors, models, features, dims).groupBy("model").agg(F.collect_list(F.struct("cluster", "size", "mean", "q")).alias("clusters"))

        def dot(a: Column | str, b: Column | str) -> Column:
            return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, d: total + d)

        own = F.filter("clusters", lambda c: c["cluster"] == F.col("cluster"))[0]
        rest = F.filter("clusters", lambda c: c["cluster"] != F.col("cluster"))

        def apart(c: Column) -> Column:
            return F.greatest(dot(features, features) - 2 * dot(features, c["mean"]) + c["q"], F.lit(0.0))

        a = apart(own) * own["size"] / (own["size"] - 1)
        b = F.array_min(F.transform(rest, apart))
        rated = measured.join(F.broadcast(figures), "model").withColumn("alone", own["size"] == 1)
        rated = rated.withColumns({"a": F.when(~F.col("alone"), a), "b": b})
        score = F.when(F.col("b").isNull(), None).when(F.col("alone") | (F.col("a") == F.col("b")), 0.0)
        score = score.otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
        totals = rated.groupBy("model").agg(
            F.sum(F.col("copies") * F.col("d2")).alias("cost"), (F.sum(F.col("copies") * score) / F.sum("copies")).alias("silhouette")
        )
        found = {r["model"]: r for r in totals.collect()}
    finally:
        vectors.unpersist()
    rows = [
        F.struct(
            F.lit(k).alias("k"),
            F.array(*[F.array(*map(F.lit, c)) for c in models[k]]).alias("centers"),
            F.lit(found[k]["cost"]).alias("cost"),
            F.lit(found[k]["silhouette"]).cast("double").alias("silhouette"),
        )
        for k in counts
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def centre_table(spark, centres: Sequence[Sequence[float]]) -> DataFrame:
    """A small ``cluster, center`` table from driver-side centres, built
    from literals (no Python worker is involved)."""
    _check_centres(centres)
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return spark.range(len(centres)).select(
        F.col("id").cast("int").alias("cluster"),
        F.element_at(table, F.col("id").cast("int") + 1).alias("center"),
    )


def cluster_report(assigned: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``cluster, center, size`` for every cluster ``0 .. k-1``, empty ones
    included (size 0)."""
    spark = assigned.sparkSession
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return (
        centre_table(spark, centres)
        .join(sizes, "cluster", "left")
        .select("cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    )


def member_lists(assigned: DataFrame, k: int, payload: Sequence[str], order: str) -> DataFrame:
    """``cluster, members`` for clusters ``0 .. k-1``: the ``payload`` structs
    of each cluster's rows sorted by ``order``; empty clusters get ``[]``.

    The list of one cluster is one value, so it is bounded by the size of the
    largest cluster; use the row-per-member form for unbounded clusters.
    """
    spark = assigned.sparkSession
    fields = [order] + [p for p in payload if p != order]
    lists = assigned.groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias("members")
    )
    list_type = lists.schema["members"].dataType.simpleString()
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(lists, "cluster", "left").select(
        "cluster", F.coalesce("members", F.array().cast(list_type)).alias("members")
    )
