"""Idempotent micro-batch output: one folder per batch id."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from textloom.sources.tables import empty_table


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``fn(batch)`` for every named
    output to ``<out_dir>/<name>/batch_id=<id>``, overwriting that folder, so
    a replayed batch replaces its own earlier attempt.  The batch is
    persisted while its outputs are written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, fn in outputs.items():
                fn(batch).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All batch folders of output ``name`` with a ``batch_id`` column; an
    empty table when nothing has been written yet."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_dir}/{name}")
    except AnalysisException:
        # No batch has produced this output yet.
        return empty_table(spark, f"{schema}, batch_id bigint")


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For update-mode outputs: the row of the latest batch for each key."""
    return df.groupBy(*keys).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in value_cols]
    )


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a streaming query with ``n`` shuffle (and state) partitions.

    A stateful query fixes its number of state partitions when it first
    starts with a new checkpoint, from the session's
    ``spark.sql.shuffle.partitions``; the query copies the session at start,
    so the setting is restored right after.  ``None`` keeps the session's.
    """
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
