"""Bounds that part the rows of a table into tenths."""

from __future__ import annotations

from textloom.operators.deciles import decile, decile_bounds
from textloom.plans.common import materialize


def _digits(values: list[float]) -> list[int]:
    return [10 * sum(x < v for x in values) // len(values) for v in values]


def test_deciles_read_the_rows_once(spark, scratch):
    a, b = [float(k % 37) for k in range(200)], [1.0] * 150 + [float(k) for k in range(50)]
    stored = materialize(spark.createDataFrame([*zip(a, b)], "a double, b double"), f"{scratch}/rows")
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = stored.mapInArrow(seen, stored.schema)
    bounds = decile_bounds(rows, ["a", "b"], lambda df, name: materialize(df, f"{scratch}/{name}"))
    assert read.value == len(a)
    got = stored.select("a", "b", decile("a", bounds["a"]).alias("da"), decile("b", bounds["b"]).alias("db")).collect()
    assert sorted(map(tuple, got)) == sorted(zip(a, b, _digits(a), _digits(b)))


def test_no_rows_have_no_bounds(spark, scratch):
    none = spark.createDataFrame([], "a double, b double")
    assert decile_bounds(none, ["a", "b"], lambda df, name: materialize(df, f"{scratch}/{name}")) == {"a": [], "b": []}
