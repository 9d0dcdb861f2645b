"""Assign arriving coordinate documents to fixed cluster centres.

Each ``_id`` is handled once (``dropDuplicates`` state), invalid coordinates
go to the quarantine, and valid ones get their nearest centre and distance
from an expression with the centres inlined, so scoring needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textloom.operators.cluster import assign, digit_features
from textloom.streaming.sinks import batch_writer, read_batches, shuffle_partitions

ASSIGNMENT_SCHEMA = "_id string, cluster int, distance double"
QUARANTINE_SCHEMA = "_id string, value string, reason string"


def start_assign(
    coordinates: DataFrame,
    centres: Sequence[Sequence[float]],
    out_dir: str,
    checkpoint: str,
    dims: int = 8,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start scoring a stream of ``_id, coordinate`` documents;
    ``state_partitions`` as in :func:`start_pair_counts`."""
    distinct = coordinates.select("_id", "coordinate").dropDuplicates(["_id"])
    centres = [list(map(float, c)) for c in centres]

    def assigned(batch: DataFrame) -> DataFrame:
        return assign(digit_features(batch, "coordinate", dims).rows, centres).select("_id", "cluster", "distance")

    def quarantine(batch: DataFrame) -> DataFrame:
        return digit_features(batch, "coordinate", dims).quarantine

    writer = distinct.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer({"assigned": assigned, "quarantine": quarantine}, out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with shuffle_partitions(coordinates.sparkSession, state_partitions):
        return writer.start()


def read_assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every assignment written so far: ``_id, cluster, distance``."""
    return read_batches(spark, out_dir, "assigned", ASSIGNMENT_SCHEMA).drop("batch_id")
