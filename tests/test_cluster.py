"""Digit features and k-means on the six-point example and small cases."""

from __future__ import annotations

import numpy as np
import pytest

from textloom.operators import cluster as K

SIX = [[v, v, v] for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)]


def _points(spark, pts):
    return spark.createDataFrame([(f"p{i}", p) for i, p in enumerate(pts)], "_id string, features array<double>")


def test_digit_features_quarantine(spark):
    # Made-up coordinates, most of them deliberately malformed.
    df = spark.createDataFrame(
        [("a", "01234567"), ("b", "0123456"), ("c", "012345678"), ("d", "0123456x"), ("e", " 1234567"),
         ("f", "０1234567"), ("g", ""), ("h", None)],
        "_id string, coordinate string",
    )
    checked = K.digit_features(df, "coordinate", 8)
    assert [(r["_id"], r["features"]) for r in checked.rows.collect()] == [("a", [0.0, 1, 2, 3, 4, 5, 6, 7])]
    assert sorted(r["_id"] for r in checked.quarantine.collect()) == list("bcdefgh")


def test_kmeans_fit_six_points(spark):
    centres = sorted(K.kmeans_fit(_points(spark, SIX), k=2, max_iter=20, seed=1))
    assert centres[0] == pytest.approx([0.1] * 3) and centres[1] == pytest.approx([9.1] * 3)
    assigned = K.assign(_points(spark, SIX), centres).collect()
    dist = {r["_id"]: r["distance"] for r in assigned}
    assert dist["p1"] == pytest.approx(0.0, abs=1e-9) and dist["p4"] == pytest.approx(0.0, abs=1e-9)
    assert dist["p0"] == pytest.approx(0.173205, abs=1e-6)


def test_assign_breaks_ties_to_the_lower_cluster(spark):
    df = _points(spark, [[1.0, 0.0]])
    r = K.assign(df, [[2.0, 0.0], [0.0, 0.0]]).first()
    assert r["cluster"] == 0 and r["distance"] == pytest.approx(1.0)


def test_lloyd_matches_a_numpy_model(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.5, size=(40, 2)) for c in ((0, 0), (5, 5), (0, 5))])
    init = [pts[0].tolist(), pts[1].tolist(), pts[2].tolist()]
    centres, _ = K.lloyd(_points(spark, pts.tolist()), init, max_iter=20)
    cur = np.array(init)
    for _ in range(20):
        d = ((pts[:, None, :] - cur[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = np.array([pts[lab == j].mean(0) if (lab == j).any() else cur[j] for j in range(3)])
        moved = np.sqrt(((new - cur) ** 2).sum(1)).max()
        cur = new
        if moved <= 1e-4:
            break
    assert np.allclose(np.array(centres), cur, atol=1e-9)


def test_member_lists_include_empty_clusters(spark):
    assigned = spark.createDataFrame(
        [(0, "b", 1.0), (0, "a", 2.0), (2, "c", 0.5)], "cluster int, id string, distance double"
    )
    rows = {r["cluster"]: [tuple(m) for m in r["members"]] for r in K.member_lists(assigned, 3, ("id", "distance"), "id").collect()}
    assert rows == {0: [("a", 2.0), ("b", 1.0)], 1: [], 2: [("c", 0.5)]}


def test_first_distinct_values(spark):
    df = spark.createDataFrame(
        [("03", "x"), ("01", "y"), ("02", "x"), ("04", "z"), ("05", "w")], "_id string, coordinate string"
    )
    rows = [(r["cluster"], r["value"]) for r in K.first_distinct_values(df, "coordinate", "_id", 3).orderBy("cluster").collect()]
    assert rows == [(0, "y"), (1, "x"), (2, "z")]
