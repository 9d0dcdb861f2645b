"""The nearest vectors against distances between all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.llm import nearest

VECTORS = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, queries, k):
    """(query, rank, id, distance) from every distance in double precision."""
    out = []
    for q, x in queries:
        far = [(float(np.sqrt(((np.float64(x) - np.float64(y)) ** 2).sum())), i) for i, y in rows if i != q and len(x) == len(y)]
        out += [(q, n, i, d) for n, (d, i) in enumerate(sorted(far)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1 << 9, 1 << 22])
def test_the_nearest_of_all_are_found(spark, monkeypatch, size):
    monkeypatch.setattr(nearest, "BLOCK", size)
    monkeypatch.setattr(nearest, "LANE", size)
    rng = np.random.default_rng(8)
    kinds = [rng.normal(size=12) * 10.0**e for e in (-30, -3, 0, 5, 30)]
    vectors = [np.float32(kinds[i % 5] * (1 + rng.normal(size=12) * rng.choice([0, 1e-6, 0.1, 3]))).tolist() for i in range(300)]
    rows = [*enumerate(vectors), (300, [1.0, 2.0]), (305, [1.0, 3.0]), (310, [0.5]), (311, vectors[0]), (311, vectors[0])]
    odd = [(320, None), (325, []), (330, [0.0] * 12), (335, [None] * 12), (340, [float("nan")] * 12), (345, [float("inf")] * 12), (None, vectors[3])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], VECTORS)
    found = nearest.nearest_vectors(table, F.col("vec_id") % 5 == 0, k=7)
    expected = brute_force(rows, [r for r in rows if r[0] % 5 == 0], 7)
    got = sorted(tuple(r) for r in found.collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=1e-12, atol=0)


def test_tables_without_queries_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0], None), (2, [2.0], None)], VECTORS)
    assert nearest.nearest_vectors(table, F.col("vec_id") == 3).count() == 0
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert [r.vec_id for r in nearest.nearest_vectors(table, F.col("vec_id") == 1).collect()] == [2]
