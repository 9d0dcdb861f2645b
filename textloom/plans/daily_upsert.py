"""Maintain a stored character-pair count table by merging daily batches.

The store is a folder holding

* ``deltas/b<N>/day=<day>/``: the pair counts that a day added (``src, dst,
  weight``), a small file set for each day,
* ``snapshots/b<N>/``: the whole table ``src, dst, weight, first_day,
  last_day`` with all deltas up to batch ``N`` folded in, and
* ``days/`` and ``folds/``: one Parquet row for each merged day with its batch,
  and one for each finished snapshot.

Merging a day writes only what the day adds, so its cost doesn't grow with the
table.  The table is the last snapshot plus the deltas after it, and once
enough days have gathered they are folded into a new snapshot.  Days are
recorded after their deltas are written.  A day that is recorded is skipped, so
re-running it changes nothing, and what a crash leaves behind is overwritten by
the next run.  The store takes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import clean_text, shifted, utc_day
from textloom.operators.text import distinct_documents, with_chars
from textloom.plans.common import output_dir
from textloom.sources.tables import empty_table, read_table

_EDGE_SCHEMA = "src string, dst string, weight bigint, first_day date, last_day date"
_DELTA_SCHEMA = "src string, dst string, weight bigint, day date"
_DAY_SCHEMA = "day date, batch bigint"
#: Days whose deltas are read beside the snapshot before they are folded into it.
FOLD_DAYS = 30


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # Nothing has been recorded in this store yet.
        return empty_table(spark, schema)


def merged_days(spark: SparkSession, store: str) -> DataFrame:
    """``day, batch``: the days merged so far, each with the batch that wrote its delta."""
    return _log(spark, f"{store}/days", _DAY_SCHEMA)


def _folded(spark: SparkSession, store: str) -> int:
    """The last batch that is part of a snapshot, 0 without one."""
    return _log(spark, f"{store}/folds", "batch bigint").agg(F.max("batch")).first()[0] or 0


def _later_batches(spark: SparkSession, store: str, folded: int) -> list[int]:
    later = merged_days(spark, store).filter(F.col("batch") > folded).select("batch").distinct()
    return sorted(r["batch"] for r in later.collect())


def day_deltas(spark: SparkSession, store: str, batches: list[int]) -> DataFrame:
    """``src, dst, weight, day``: what the days of these batches added."""
    if not batches:
        return empty_table(spark, _DELTA_SCHEMA)
    parts = [spark.read.schema(_DELTA_SCHEMA).parquet(f"{store}/deltas/b{b:08d}") for b in batches]
    return reduce(DataFrame.unionByName, parts)


def current_edges(spark: SparkSession, store: str) -> DataFrame:
    """The pair table with every merged day (empty at first)."""
    folded = _folded(spark, store)
    table = spark.read.schema(_EDGE_SCHEMA).parquet(f"{store}/snapshots/b{folded:08d}") if folded else empty_table(spark, _EDGE_SCHEMA)
    batches = _later_batches(spark, store, folded)
    if not batches:
        return table
    added = day_deltas(spark, store, batches).select("src", "dst", "weight", F.col("day").alias("first_day"), F.col("day").alias("last_day"))
    return table.unionByName(added).groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def fold(spark: SparkSession, store: str) -> None:
    """Fold all deltas into a new snapshot."""
    batches = _later_batches(spark, store, _folded(spark, store))
    if batches:
        current_edges(spark, store).write.mode("overwrite").parquet(f"{store}/snapshots/b{batches[-1]:08d}")
        spark.range(1).select(F.lit(batches[-1]).cast("bigint").alias("batch")).write.mode("append").parquet(f"{store}/folds")


def daily_pair_counts(comments: DataFrame) -> DataFrame:
    """``day, src, dst, weight``: the pairs of each day's comments, from one
    explode and one aggregate over all days."""
    docs = distinct_documents(comments.select("_id", "content", "loaded_at")).select(
        utc_day(F.col("loaded_at")).alias("day"), clean_text("content").alias("text")
    )
    pairs = with_chars(docs, "text", ("day",)).select("day", F.explode(shifted(F.col("_chars"), 2)).alias("p"))
    return pairs.groupBy("day", F.col("p.c0").alias("src"), F.col("p.c1").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def batch_pair_counts(comments: DataFrame) -> DataFrame:
    """``src, dst, weight, first_day, last_day``: what a batch of comments adds to the pair table."""
    return daily_pair_counts(comments).groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def merge_batch(spark: SparkSession, store: str, comments: DataFrame, days: list[dt.date]) -> bool:
    """Merge the comments loaded on ``days`` (UTC) into the store, each day as
    a delta of its own.

    Days already merged are left out; returns False when nothing was left to
    merge.
    """
    done = {r["day"]: r["batch"] for r in merged_days(spark, store).collect()}
    todo = sorted(set(days) - set(done))
    if not todo:
        return False
    batch = max(done.values(), default=0) + 1
    # Ranges of the stored column, which the scan can skip row groups by.
    starts = [dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in todo]
    on = [(F.col("loaded_at") >= s) & (F.col("loaded_at") < s + dt.timedelta(days=1)) for s in starts]
    between = (F.col("loaded_at") >= starts[0]) & (F.col("loaded_at") < starts[-1] + dt.timedelta(days=1))
    gaps = (todo[-1] - todo[0]).days + 1 != len(todo)
    added = daily_pair_counts(comments.filter(reduce(or_, on) if gaps else between))
    # Few files for a small day, several for a large one.
    added.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{store}/deltas/b{batch:08d}")
    listed = F.explode(F.array(*[F.lit(d) for d in todo])).alias("day")
    spark.range(1).select(listed, F.lit(batch).cast("bigint").alias("batch")).write.mode("append").parquet(f"{store}/days")
    return True


def pending_days(comments: DataFrame) -> list[dt.date]:
    """Distinct UTC days of ``loaded_at`` in the input, ascending."""
    rows = comments.select(utc_day(F.col("loaded_at")).alias("day")).distinct().orderBy("day").collect()
    return [r["day"] for r in rows]


def edge_counts_daily_upsert(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    days_per_batch: int = 0,
) -> DataFrame:
    """Merge every day of newly loaded comments into the pair table at
    ``store`` and return the final table ``src, dst, weight, first_day,
    last_day``.

    Days are merged in ascending order.  One job writes the deltas of all
    pending days, or of ``days_per_batch`` at a time; the table is the same.
    """
    store = store or f"{output_dir(spark, 'edge_counts_daily_upsert', None)}/store"
    comments = read_table(spark, tables_dir, "comments")
    days = pending_days(comments)
    step = days_per_batch or max(len(days), 1)
    for i in range(0, len(days), step):
        merge_batch(spark, store, comments, days[i : i + step])
        waiting = merged_days(spark, store).filter(F.col("batch") > _folded(spark, store)).count()
        if waiting >= FOLD_DAYS:
            fold(spark, store)
    return current_edges(spark, store)
