"""Jobs without a fixed answer, checked against their laws, brute force or
an exact count."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.plans import comments, coordinates, daily_upsert
from textloom.sources.tables import read_table

from tests.reference import duckdb_rows, rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


def _valid_vectors(tables):
    con = duckdb.connect()
    got = con.execute(
        f"SELECT DISTINCT _id, coordinate FROM read_parquet('{tables}/coordinates.parquet') "
        "WHERE regexp_full_match(coordinate, '[0-9]{8}') ORDER BY _id"
    ).fetchall()
    return [g[0] for g in got], [g[1] for g in got], np.array([[int(c) for c in v] for _, v in got], dtype=float)


def test_kmeans_fit_laws(spark, tables):
    res = coordinates.kmeans_fit(spark, tables, k=7, max_iter=200, seed=3).collect()
    ids, _, x = _valid_vectors(tables)
    assert sorted(r["cluster"] for r in res) == list(range(7))
    assert sum(r["size"] for r in res) == len(ids)
    centres = np.array([r["center"] for r in sorted(res, key=lambda r: r["cluster"])])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    sizes = np.bincount(d.argmin(1), minlength=7)
    assert sizes.tolist() == [r["size"] for r in sorted(res, key=lambda r: r["cluster"])]


def test_kmeans_from_initial_centers_matches_numpy(spark, tables):
    res = sorted(coordinates.kmeans_from_initial_centers(spark, tables).collect(), key=lambda r: r["cluster"])
    ids, coords, x = _valid_vectors(tables)
    seen, init = set(), []
    for c in coords:
        if c not in seen:
            seen.add(c)
            init.append([float(ch) for ch in c])
        if len(init) == 7:
            break
    cur = np.array(init)
    for _ in range(20):
        lab = ((x[:, None, :] - cur[None, :, :]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else cur[j] for j in range(7)])
        moved = np.sqrt(((new - cur) ** 2).sum(1)).max()
        cur = new
        if moved <= 1e-4:
            break
    assert np.allclose(np.array([r["center"] for r in res]), cur, atol=1e-9)
    lab = ((x[:, None, :] - cur[None, :, :]) ** 2).sum(-1).argmin(1)
    assert [r["size"] for r in res] == np.bincount(lab, minlength=7).tolist()


def _silhouette(x, centres):
    """Cost and silhouette from the squared distances of all pairs of rows."""
    to_centres = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    label = to_centres.argmin(1)
    apart = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    used = np.unique(label)
    if len(used) == 1:
        return to_centres.min(1).sum(), None
    scores = []
    for i, own in enumerate(label):
        size = (label == own).sum()
        a = apart[i, label == own].sum() / (size - 1) if size > 1 else 0
        b = min(apart[i, label == c].mean() for c in used if c != own)
        scores.append(0 if size == 1 or a == b else (b - a) / max(a, b))
    return to_centres.min(1).sum(), float(np.mean(scores))


def _check_cluster_counts(models, x):
    different = len(np.unique(x, axis=0))
    for r in models:
        centres = np.array(r["centers"])
        assert len(centres) == min(r["k"], different)
        cost, silhouette = _silhouette(x, centres)
        assert r["cost"] == pytest.approx(cost, abs=1e-6)
        assert r["silhouette"] == (None if silhouette is None else pytest.approx(silhouette, abs=1e-9))
        label = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
        for c in np.unique(label):
            assert np.abs(x[label == c].mean(0) - centres[c]).max() < 0.01


def test_cluster_counts_are_compared_by_exact_silhouettes(spark, tables):
    models = coordinates.cluster_count_selection(spark, tables).collect()
    assert [r["k"] for r in models] == list(range(2, 13))
    _check_cluster_counts(models, _valid_vectors(tables)[2])
    best = max(models, key=lambda r: (r["silhouette"], -r["k"]))
    assert [r["k"] for r in models if r["chosen"]] == [best["k"]]


@pytest.mark.parametrize("digits", [["00000000"] * 3, ["00000000", "99999999", "99999999"], ["12345678"], []])
def test_cluster_counts_of_few_vectors(spark, scratch, digits):
    rows = [(f"{i:024x}", d) for i, d in enumerate(digits)]
    spark.createDataFrame(rows, "_id string, coordinate string").write.parquet(f"{scratch}/coordinates.parquet")
    models = coordinates.cluster_count_selection(spark, scratch, counts=(2, 3)).collect()
    assert len(models) == (2 if digits else 0)
    _check_cluster_counts(models, np.array([[float(c) for c in d] for d in digits]))
    assert sum(r["chosen"] for r in models) == (len(set(digits)) > 1)


def test_coordinate_clustering_laws(spark, tables):
    res = coordinates.coordinate_clustering(spark, tables, seed=5).collect()
    ids, _, _ = _valid_vectors(tables)
    assert sorted(r["_id"] for r in res) == ids
    centres = {}
    for r in res:
        centres.setdefault(r["cluster"], r["center"])
        assert r["center"] == centres[r["cluster"]]
    cs = np.array([centres[c] for c in sorted(centres)])
    keys = sorted(centres)
    for r in res:
        d = np.sqrt(((np.array([float(ch) for ch in r["coordinate"]]) - cs) ** 2).sum(1))
        assert keys[int(d.argmin())] == r["cluster"]
        assert r["distance"] == pytest.approx(d.min())


def test_cluster_then_classify_laws(spark, tables):
    s = coordinates.cluster_then_classify(spark, tables, seed=5).first().asDict()
    ids, _, _ = _valid_vectors(tables)
    assert s["pc"] + s["pe"] == s["positive"] and s["nc"] + s["ne"] == s["negative"]
    assert s["positive"] + s["negative"] == s["total"] and s["correct"] == s["pc"] + s["nc"]
    assert 0.2 * len(ids) < s["total"] < 0.4 * len(ids)


def test_approx_distinct_chars_within_five_percent(spark, odd):
    got = {r["article_id"]: r["distinct_chars"] for r in comments.approx_distinct_chars_per_article(spark, odd).collect()}
    exact = dict(
        duckdb.connect().execute(
            f"""SELECT article_id, count(DISTINCT ch) FROM (
                  SELECT article_id, unnest(CASE WHEN content IS NULL OR content = '' THEN [NULL]
                                                 ELSE string_split(content, '') END) AS ch
                  FROM (SELECT DISTINCT ON (_id) * FROM read_parquet('{odd}/comments.parquet'))
                ) GROUP BY article_id"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for a, n in exact.items():
        assert abs(got[a] - n) <= 0.05 * n, (a, got[a], n)


def test_approx_top_pairs_bounds(spark, odd):
    top = comments.approx_top_char_pairs(spark, odd).collect()
    exact = {(r[0], r[1]): r[2] for r in comments.comment_char_edges(spark, odd).collect()}
    n = sum(exact.values())
    assert len(top) == min(100, len(exact))
    for r in top:
        assert abs(r["est"] - exact[(r["src"], r["dst"])]) <= 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[99]
    must = {p for p, w in exact.items() if w > hundredth + 0.002 * n}
    assert must <= {(r["src"], r["dst"]) for r in top}


def test_collection_head(spark, odd):
    all_ids = sorted({r["_id"] for r in read_table(spark, odd, "comments").select("_id").collect()})
    head = comments.collection_head(spark, odd, 25).collect()
    assert [r["_id"] for r in sorted(head, key=lambda r: r["_id"])] == all_ids[:25]
    assert comments.collection_head(spark, odd, 0).count() == len(all_ids)
    assert comments.collection_head(spark, odd, len(all_ids) + 10).count() == len(all_ids)
    with pytest.raises(ValueError):
        comments.collection_head(spark, odd, -1)


def test_comments_clean_ingest(spark, odd, scratch):
    got = comments.comments_clean_ingest(spark, odd, out_dir=scratch)
    kept = {r["_id"] for r in got.select("_id").collect()}
    raw = read_table(spark, odd, "comments").dropDuplicates(["_id"]).collect()
    expected = {r["_id"] for r in raw if r["content"] is not None and r["content"].strip() != ""}
    assert kept == expected
    reasons = {r["_id"]: r["reason"] for r in comments.ingest_quarantine(spark, scratch).collect()}
    for r in raw:
        if r["content"] is None:
            assert reasons[r["_id"]] == "null"
        elif r["content"].strip() == "":
            assert reasons[r["_id"]] == "blank"


def test_daily_upsert_batches_and_reruns(spark, tables, scratch):
    sql = open(os.path.join(os.path.dirname(daily_upsert.__file__), "sql", "edge_counts_daily_upsert.sql")).read()
    expected = duckdb_rows(tables, sql)
    store = f"{scratch}/store"
    comments_df = read_table(spark, tables, "comments")
    days = daily_upsert.pending_days(comments_df)
    for d in days[:5]:
        daily_upsert.merge_batch(spark, store, comments_df, [d])
    # Re-running merged days changes nothing; the rest goes in one batch.
    assert not daily_upsert.merge_batch(spark, store, comments_df, days[:5])
    daily_upsert.merge_batch(spark, store, comments_df, days)
    assert rows(daily_upsert.current_edges(spark, store).collect()) == expected
    assert not daily_upsert.merge_batch(spark, store, comments_df, days)


def test_edge_text_export_refuses_existing_path(spark, tables, scratch):
    target = f"{scratch}/edges"
    lines = comments.edge_text_export(spark, tables, target)
    back = sorted(r["value"] for r in spark.read.text(target).collect())
    assert back == sorted(r["line"] for r in lines.collect())
    with pytest.raises(Exception):
        comments.edge_text_export(spark, tables, target)


def test_edge_records_append_keeps_existing_documents(spark, tables, scratch):
    target = f"{scratch}/edges"
    first = comments.edge_records_append(spark, tables, target).count()
    comments.edge_records_append(spark, tables, target)
    stored = spark.read.parquet(target)
    assert stored.count() == 2 * first
    assert stored.groupBy("from", "to").count().filter(F.col("count") != 2).count() == 0


def test_text_export_refuses_an_existing_target_and_leaves_nothing_behind(spark, odd, scratch):
    import shutil

    from textloom.plans import comments

    target = f"{scratch}/taken"
    spark.range(1).selectExpr("'x' AS value").write.text(target)
    with pytest.raises(FileExistsError):
        comments.edge_text_export(spark, odd, target)
    shutil.rmtree(target)
    assert comments.edge_text_export(spark, odd, target).count() > 0


def test_every_merged_day_has_its_own_delta(spark, odd, scratch):
    from textloom.plans import daily_upsert as U

    comments = read_table(spark, odd, "comments")
    days = U.pending_days(comments)[:5]
    picked = [days[0], days[1], days[3], days[4]]  # not in a row
    comments.filter(F.to_date("loaded_at").isin(picked)).write.parquet(f"{scratch}/some/comments.parquet")
    store = f"{scratch}/store"
    whole = U.edge_counts_daily_upsert(spark, f"{scratch}/some", store)
    assert sorted(r.day for r in U.merged_days(spark, store).collect()) == picked
    for day in picked:
        own = U.daily_pair_counts(comments.filter(F.to_date("loaded_at") == F.lit(day))).select("src", "dst", "weight")
        delta = U.day_deltas(spark, store, [1]).filter(F.col("day") == F.lit(day)).select("src", "dst", "weight")
        assert rows(delta.collect()) == rows(own.collect())
    before = rows(whole.collect())
    U.fold(spark, store)
    assert rows(U.current_edges(spark, store).collect()) == before
    assert not U.merge_batch(spark, store, comments, picked)
    # A day more adds to the snapshot, and a second run of all changes nothing.
    assert U.merge_batch(spark, store, comments, days)
    for _ in range(2):
        U.edge_counts_daily_upsert(spark, f"{scratch}/some", store, days_per_batch=1)
        after = rows(U.current_edges(spark, store).collect())
        assert sum(r[2] for r in after) == U.daily_pair_counts(comments.filter(F.to_date("loaded_at").isin(days))).agg(F.sum("weight")).first()[0]
