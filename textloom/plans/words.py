"""Jobs that find words in comments: segmentation, new words, keywords, and
the prediction of the next character.

Comments are read once per ``_id`` and cleaned as in :mod:`textloom.plans.comments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import clean_text, utc_day
from textloom.operators import words as W
from textloom.operators.classify import keyed_split
from textloom.operators.text import next_characters, successor_counts
from textloom.plans.common import distinct_comments, materialize, output_dir, write_report
from textloom.sources.tables import read_table

#: Characters that one task cuts into words: it sorts a row for each that stays with the one before.
CHARACTERS_PER_TASK = 1_000_000


def comment_segmentation(
    spark: SparkSession, tables_dir: str, min_count: int = 10, min_lift: int = 10, out_dir: str | None = None
) -> DataFrame:
    """``_id, words``: every comment cut into words, without a dictionary.

    Neighbours stay together if they do so more than ``min_count`` times in
    all comments and more than ``min_lift`` times as often as by chance.  Words
    joined without a separator give the cleaned comment again.
    """
    out = output_dir(spark, "comment_segmentation", out_dir)
    # Dealt by id, so that copies meet.
    comments = read_table(spark, tables_dir, "comments").select("_id", "content").repartition("_id").distinct()
    docs = materialize(comments.select("_id", clean_text("content").alias("text")), f"{out}/texts")
    successors = materialize(successor_counts(docs, "text"), f"{out}/successors")
    bonds = materialize(W.bound_pairs(successors, min_count, min_lift), f"{out}/bonds")
    characters = successors.agg(F.sum("weight")).first()[0] or 0
    return W.segment(docs, bonds, max(spark.sparkContext.defaultParallelism, -(-characters // CHARACTERS_PER_TASK)))


def word_discovery(
    spark: SparkSession,
    tables_dir: str,
    min_count: int = 10,
    min_cohesion: float = 2.0,
    min_freedom: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """``word, freq, cohesion, freedom``: the words of two to four characters
    that commenters use, new ones included."""
    out = output_dir(spark, "word_discovery", out_dir)
    docs = distinct_comments(spark, tables_dir, "content").select(clean_text("content").alias("text"))
    texts = materialize(docs.filter("text != ''"), f"{out}/texts")
    successors = materialize(successor_counts(texts, "text"), f"{out}/successors")
    return W.discover_words(
        texts,
        successors,
        lambda df, name: materialize(df, f"{out}/{name}"),
        min_count=min_count,
        min_cohesion=min_cohesion,
        min_freedom=min_freedom,
    )


def next_character_prediction(
    spark: SparkSession, tables_dir: str, seed: int = 42, weights: tuple[float, float] = (0.7, 0.3), out_dir: str | None = None
) -> DataFrame:
    """``src, prediction, probability, tested, correct``: which character most
    often follows each one in the training comments, and how often that is
    right in the others.

    The share of right predictions over all test pairs is reported; a first
    character without a prediction counts as wrong there.
    """
    out = output_dir(spark, "next_character_prediction", out_dir)
    docs = keyed_split(distinct_comments(spark, tables_dir, "content"), "_id", seed, weights)
    texts = docs.select("split", clean_text("content").alias("text"))
    learned = materialize(next_characters(texts, "text"), f"{out}/learned")
    tested, correct = learned.agg(F.sum("tested"), F.sum("correct")).first()
    write_report(spark, out, {"test_pairs": tested or 0, "correct": correct or 0, "accuracy": correct / tested if tested else None})
    return learned.filter(F.col("prediction").isNotNull())


def article_keywords(spark: SparkSession, tables_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """``article_id, rank, word, n, df, score``: the ``n`` two-character words
    most typical of each article's comments compared with other articles."""
    out = output_dir(spark, "article_keywords", out_dir)
    docs = distinct_comments(spark, tables_dir, "article_id", "content").select("article_id", clean_text("content").alias("text"))
    counts = W.words_of_texts(docs, ("article_id",)).groupBy("article_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return W.typical_words(materialize(counts, f"{out}/counts"), "article_id", n)


def trending_words(spark: SparkSession, tables_dir: str, n: int = 10, weeks: int = 4, out_dir: str | None = None) -> DataFrame:
    """``week, rank, word, n, before, score``: what commenters newly talk about,
    as the ``n`` two-character words of each week (from Monday, in UTC) whose
    use rose most against the ``weeks`` weeks before."""
    out = output_dir(spark, "trending_words", out_dir)
    day = utc_day("created_at")
    monday = F.date_sub(day, F.weekday(day)).alias("week")
    docs = distinct_comments(spark, tables_dir, "created_at", "content").select(monday, clean_text("content").alias("text"))
    # The row with a null word counts the texts that have any.
    words = W.word_sets(docs, ("week",)).filter(F.size("words") > 0)
    counted = words.select("week", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    counts = materialize(counted.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")), f"{out}/counts")
    totals = counts.filter("word IS NULL").select("week", F.col("n").alias("total"))
    return W.rising_words(counts.filter("word IS NOT NULL"), totals, n=n, weeks=weeks)
