"""Explicit schemas of the comment-mining tables and a typed reader.

Nothing is inferred: every table is read with the schema below, so a column
that changes type upstream fails the scan instead of silently changing the
meaning of a query.  Only the columns a query selects are read from Parquet
(Catalyst prunes the rest and pushes filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # One row per delivered comment; re-deliveries repeat an earlier row.
    "comments": _schema(
        ("_id", StringType()),
        ("article_id", LongType()),
        ("user_id", LongType()),
        ("content", StringType()),
        ("created_at", TimestampType()),
        ("loaded_at", TimestampType()),
    ),
    # Character-graph edge records as a document store returns them.
    "char_graph": _schema(
        ("_id", StringType()),
        ("from", StringType()),
        ("to", StringType()),
        ("count", LongType()),
    ),
    # Edge records with both characters' frequencies; numbers are text.
    "edge_info": _schema(
        ("_id", StringType()),
        ("seq", LongType()),
        ("from", StringType()),
        ("to", StringType()),
        ("count", StringType()),
        ("fromCount", StringType()),
        ("toCount", StringType()),
    ),
    # Digit-encoded feature vector per comment-like document.
    "coordinates": _schema(("_id", StringType()), ("coordinate", StringType())),
    # Lines of cluster-membership text files with the file they came from.
    "member_lines": _schema(("value", StringType()), ("source_file", StringType())),
    # Property graph of commenters and staff.
    "people": _schema(("id", LongType()), ("name", StringType()), ("position", StringType())),
    "relationships": _schema(("src", LongType()), ("dst", LongType()), ("relation", StringType())),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_collection(
    spark: SparkSession, source: str, schema: StructType | str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read every document of a collection with an explicit schema.

    ``fmt`` is any Spark source (``parquet``, ``json`` for exported document
    dumps, or a document-store connector's format with its ``options``);
    nothing is inferred, so a document whose fields do not fit reads as
    nulls that the validating operators then quarantine.
    """
    return spark.read.format(fmt).schema(schema).options(**options).load(source)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """An empty DataFrame with ``schema`` (a ``StructType`` or a simple DDL
    string such as ``"a string, b bigint"``), built without any Python-side
    data."""
    if isinstance(schema, StructType):
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return spark.range(0).selectExpr(*[f"CAST(NULL AS {t}) AS `{n}`" for n, t in fields])
