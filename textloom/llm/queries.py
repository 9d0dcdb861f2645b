"""The operators applied to whole tables, with the settings used in production.

Each takes the session and a folder of Parquet tables and returns a result
with one row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import bpe, decontaminate, html_extract, license_scan, nearest, simhash, suffix_dedup, text_outliers, toxicity, url_filter
from textloom.llm.common import read
from textloom.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def tokenizer_file() -> str:
    """The vocabulary for token counts, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.benchmark_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is fit to keep."""
    return text_outliers.judge_text_quality(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents share long passages with others."""
    return suffix_dedup.shared_passages(read(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.score_toxicity(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by what it is an alias of."""
    pages = read(spark, tables_dir, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.page_links(pages))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    groups = simhash.simhash_groups(read(spark, tables_dir, "documents"), shingle=3, radius=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return bpe.encoding_digests(read(spark, tables_dir, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract_main_text(read(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
