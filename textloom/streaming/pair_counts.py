"""Running character-pair counts over a comment stream.

Each ``_id`` counts once: ``dropDuplicates`` keeps every id seen in the
operator state, so a re-delivery arriving any number of batches later is
ignored, and no watermark ever drops a row for being late.  Counts are kept
in aggregation state and emitted in update mode; the result is the latest
emitted count of each key.  The id state grows with the number of distinct
comments, so clusters should use the RocksDB state store
(:func:`use_rocksdb_state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textloom.functions import clean_text, utc_day
from textloom.operators.text import pair_counts
from textloom.streaming.sinks import batch_writer, latest_per_key, read_batches, shuffle_partitions

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk and
    is snapshotted to the checkpoint) instead of the JVM heap.  Must be set
    before a query first starts with a new checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)


def pair_count_updates(comments: DataFrame, by_day: bool = False) -> DataFrame:
    """Streaming plan: distinct comments → cleaned pairs → running counts.

    With ``by_day`` the counts are per UTC day of ``created_at``.
    """
    keys = ["day"] if by_day else []
    docs = comments.select("_id", "content", "created_at").dropDuplicates(["_id"])
    cols = [utc_day(F.col("created_at")).alias("day")] if by_day else []
    return pair_counts(docs.select(*cols, clean_text("content").alias("text")), "text", by=tuple(keys))


def start_pair_counts(
    comments: DataFrame,
    out_dir: str,
    checkpoint: str,
    by_day: bool = False,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the running pair count; each batch's updated counts go to
    ``<out_dir>/updates/batch_id=<id>``.  ``state_partitions`` fixes the
    number of state partitions of a new checkpoint (default: the session's
    shuffle partitions)."""
    updates = pair_count_updates(comments, by_day)
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer({"updates": lambda b: b}, out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with shuffle_partitions(comments.sparkSession, state_partitions):
        return writer.start()


def _keys(by_day: bool) -> tuple[list[str], str]:
    keys = (["day"] if by_day else []) + ["src", "dst"]
    schema = ("day date, " if by_day else "") + "src string, dst string, weight bigint"
    return keys, schema


def _newest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    try:
        snaps = spark.read.parquet(f"{out_dir}/snapshots")
    except AnalysisException:
        # Nothing has been compacted yet.
        return None
    return snaps.agg(F.max("upto")).first()[0]


def _counts(spark: SparkSession, out_dir: str, by_day: bool, last: int | None = None) -> DataFrame:
    """Counts as of batch ``last`` (all batches when None): the newest
    snapshot, if any, with the later batches applied on top."""
    keys, schema = _keys(by_day)
    updates = read_batches(spark, out_dir, "updates", schema)
    if last is not None:
        updates = updates.filter(F.col("batch_id") <= last)
    upto = _newest_snapshot(spark, out_dir)
    if upto is not None:
        snapshot = spark.read.schema(schema).parquet(f"{out_dir}/snapshots/upto={upto}")
        updates = snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(
            updates.filter(F.col("batch_id") > upto)
        )
    return latest_per_key(updates, keys, ["weight"])


def read_pair_counts(spark: SparkSession, out_dir: str, by_day: bool = False) -> DataFrame:
    """Current counts: ``[day,] src, dst, weight``.

    Starts from the newest snapshot written by :func:`compact_pair_counts`
    (if any) and applies only the batches after it.
    """
    return _counts(spark, out_dir, by_day)


def compact_pair_counts(spark: SparkSession, out_dir: str, by_day: bool = False) -> int | None:
    """Fold every batch written so far into one snapshot table,
    ``<out_dir>/snapshots/upto=<last batch id>``, so later reads start from
    it instead of re-reading all batch folders.  Safe while the stream runs:
    batches after the snapshot are applied on top when reading.  Returns the
    last batch id folded in (None when nothing has been written).
    """
    _, schema = _keys(by_day)
    last = read_batches(spark, out_dir, "updates", schema).agg(F.max("batch_id")).first()[0]
    if last is None or last == _newest_snapshot(spark, out_dir):
        return last
    _counts(spark, out_dir, by_day, last).write.mode("errorifexists").parquet(f"{out_dir}/snapshots/upto={last}")
    return last
