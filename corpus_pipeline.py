"""From raw documents to token counts for training a language model.

Each stage takes the session, the documents that the one before it kept, and
the folder of tables, and returns the documents that it keeps.  The last one
returns their tokens instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.llm import bpe, decontaminate, simhash, suffix_dedup, toxicity
from textloom.llm.common import read, stored
from textloom.llm.queries import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that read like those labelled toxic."""
    return toxicity.without_toxic(docs, read(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first of each group of near copies."""
    return simhash.first_of_each_group(docs, shingle=3, radius=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves passages that documents share in the first that has them."""
    return suffix_dedup.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontaminate.without_benchmark_passages(docs, read(spark, tables_dir, "benchmark"))


def count_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the text they decode to."""
    return bpe.encoding_digests(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("tokens", count_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
