"""Word splitting and stored intermediate tables, shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.plans.common import materialize
from textloom.sources.workspace import new_output_dir

#: White space between words.
WHITE_SPACE = " \t\n\x0b\f\r"
#: All ASCII characters but letters and digits, for a regular expression's [...].
PUNCTUATION = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """What stands between white space, in order; a null or empty text has none."""
    plain = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE[1:]:
        plain = F.replace(plain, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and other characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{PUNCTUATION}]+"), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indexes(count: Column) -> Column:
    """0 to count - 1, and nothing for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that a
    lost executor costs a re-read instead of the whole plan again."""
    return materialize(df, new_output_dir(df.sparkSession, job))


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
