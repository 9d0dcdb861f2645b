"""Streaming readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def text_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, source_from_folder: bool = False, packed: bool = False
) -> DataFrame:
    """Stream the lines of text files landing under ``path``: ``value,
    source_file``.  Lines split on line feeds only, so a stray carriage
    return stays in its line.

    ``source_file`` is the path of the file a line came from, or, with
    ``source_from_folder``, the name recorded in the ``source_file=<name>``
    folder the file landed in (for files re-landed from another system).

    With ``packed``, files written by :func:`~textloom.sources.text_files.pack_lines`
    are read, which keep the name of each line's file.  Thousands of small files
    should land so: every file of its own costs a listing and an opening in
    each batch, however short it is.
    """
    reader = spark.readStream.format("parquet") if packed else spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if packed or source_from_folder:
        return reader.schema("value string, source_file string").load(path).select("value", "source_file")
    return reader.load(path).select("value", F.col("_metadata.file_path").alias("source_file"))
