"""Plain text files: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    with_source: bool = False,
    cache: bool = False,
) -> DataFrame:
    """Read every text file under ``path`` (recursively) as rows of ``value``.

    Lines are split on line feeds only, so a stray carriage return stays part
    of its line and empty lines are kept.  With ``with_source`` the file each
    line came from is added as ``source_file``.  ``partitions`` spreads a few
    large files over more tasks before any heavy per-line work; ``cache``
    keeps the lines for reuse by several actions.
    """
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
    )
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    if partitions:
        df = df.repartition(partitions)
    if cache:
        df = df.cache()
    return df


def write_text_lines(
    df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists"
) -> None:
    """Write one text line per row.

    The default mode refuses an existing target path, like a Hadoop text
    export; pass ``mode="append"`` to add files to an existing folder.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def pack_lines(lines: DataFrame, path: str) -> None:
    """Write ``value, source_file`` rows as a few Parquet files, one for each
    partition of ``lines``, in place of a text file for each source file.
    Every line is kept as it is, whatever its length and characters."""
    lines.select("value", "source_file").write.mode("errorifexists").parquet(path)
