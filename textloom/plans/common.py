"""Helpers shared by the jobs."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.text import distinct_documents
from textloom.sources.tables import read_table
from textloom.sources.workspace import new_output_dir

log = logging.getLogger("textloom")

#: Comments that one task takes apart: their pairs fit its memory many times over.
COMMENTS_PER_TASK = 100_000


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, job)


def write_quarantine(quarantine: DataFrame, out: str) -> str:
    """Write rejected records next to the job's other outputs."""
    path = f"{out}/quarantine"
    quarantine.write.mode("errorifexists").parquet(path)
    return path


def write_report(spark: SparkSession, out: str, report: dict) -> None:
    """Record a job's summary figures as one JSON line and log them."""
    log.info("report %s", report)
    line = json.dumps(report, sort_keys=True)
    spark.range(1).select(F.lit(line).alias("value")).write.mode("errorifexists").text(f"{out}/report")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps reuse the stored
    rows instead of recomputing the plan, and the lineage is cut."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_comments(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Comments with one row per ``_id`` and only the columns asked for.

    Selecting before de-duplicating keeps the shuffle to those columns.  Rows
    are dealt by ``_id`` over as many tasks as their number asks for: what a job
    makes of a text, such as its character pairs, is many times larger than the
    text, and small shuffled texts would otherwise be merged into few tasks.
    """
    comments = read_table(spark, tables_dir, "comments")
    wanted = ["_id", *[c for c in cols if c != "_id"]]
    tasks = max(spark.sparkContext.defaultParallelism, -(-comments.count() // COMMENTS_PER_TASK))
    return distinct_documents(comments.select(*wanted).repartition(tasks, "_id"), "_id")
