"""Import cluster-membership files as they land in a folder.

The file source records every processed file in the checkpoint, so after a
restart each file is processed exactly once: none is skipped, none repeated.
Parsing is stateless; each batch writes its member rows and its quarantined
lines to folders named after the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textloom.operators.classify import parse_member_lines
from textloom.streaming.sinks import batch_writer, read_batches, shuffle_partitions

MEMBER_SCHEMA = "source_file string, cluster int, id string, coordinate string"
QUARANTINE_SCHEMA = "source_file string, value string, reason string"


def start_member_import(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Parse a stream of ``value, source_file`` lines into member rows."""

    def members(batch: DataFrame) -> DataFrame:
        return parse_member_lines(batch).rows

    def quarantine(batch: DataFrame) -> DataFrame:
        return parse_member_lines(batch).quarantine

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer({"members": members, "quarantine": quarantine}, out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with shuffle_partitions(lines.sparkSession, state_partitions):
        return writer.start()


def read_members(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every member row imported so far."""
    return read_batches(spark, out_dir, "members", MEMBER_SCHEMA).drop("batch_id")


def read_member_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every malformed line seen so far, with its file."""
    return read_batches(spark, out_dir, "quarantine", QUARANTINE_SCHEMA).drop("batch_id")
