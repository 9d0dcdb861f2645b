"""Exact ranks of values in a large table, as digits from 0 to 9."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def decile_bounds(rows: DataFrame, measures: list[str], store: Callable[[DataFrame, str], DataFrame]) -> dict[str, list[float]]:
    """For each measure the nine values that part its rows into tenths.

    The bound ``j`` is the value at place ``ceil(j * n / 10)`` of the ``n``
    sorted rows.  Equal values are counted first; the counts are sorted over
    all tasks, and each task adds up its own range, starting from the total of
    the ranges before it.  Only the bounds reach Spark's driver.
    """
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(k).alias("m"), F.col(c).cast("double").alias("x")) for k, c in enumerate(measures)])).alias("v"))
    counts = values.groupBy("v.m", "v.x").agg(F.count(F.lit(1)).alias("n"))
    spread = store(counts.repartitionByRange("m", "x").withColumn("part", F.spark_partition_id()), "value-counts")
    # One row for each measure and range.
    parts = store(spread.groupBy("m", "part").agg(F.sum("n").alias("size")), "value-ranges")
    n = parts.filter("m = 0").agg(F.sum("size")).first()[0]
    if not n:
        return {m: [] for m in measures}
    before = F.sum("size").over(Window.partitionBy("m").orderBy("part")) - F.col("size")
    parts = parts.select("m", "part", before.alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("m", "part").orderBy("x"))
    placed = spread.join(F.broadcast(parts), ["m", "part"]).select("m", "x", "n", upto.alias("upto"))
    places = F.array(*[F.lit((j * n + 9) // 10) for j in range(1, 10)])
    held = F.filter(places, lambda p: (p <= F.col("upto")) & (p > F.col("upto") - F.col("n")))
    bounds: dict[str, list[float]] = {m: [] for m in measures}
    # Sorted here: to sort so few rows over tasks, Spark would add up the ranges twice.
    for r in sorted(placed.select("m", "x", F.explode(held).alias("place")).collect()):
        bounds[measures[r["m"]]].append(r["x"])
    return bounds


def decile(value: Column | str, bounds: list[float]) -> Column:
    """``floor(10 * s / n)`` where ``s`` of ``n`` rows have a smaller value."""
    x = F.col(value) if isinstance(value, str) else value
    return sum((F.when(x > b, 1).otherwise(0) for b in bounds), F.lit(0))
