"""Naive Bayes over the adjacent character pairs of texts.

The vocabulary grows with the texts, so the model is a table with one row per
pair, and texts are scored by looking their pairs up in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions import shifted
from textloom.operators.lookup import lookup
from textloom.operators.text import with_chars


def pair_label_counts(docs: DataFrame, text_col: str = "text", label: str = "label") -> DataFrame:
    """``src, dst, n0, n1``: occurrences of each pair in texts of either label."""
    pairs = with_chars(docs, text_col, (label,)).select(label, F.inline(shifted(F.col("_chars"), 2))).toDF(label, "src", "dst")
    return pairs.groupBy("src", "dst").agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))


def pair_log_odds(
    docs: DataFrame, counts: DataFrame, texts_by_label: tuple[int, int], smoothing: float = 1.0, id_col: str = "_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, log_odds`` of label 0 against label 1 for every text.

    ``counts`` is the stored table of :func:`pair_label_counts` and
    ``texts_by_label`` the number of texts of each label it was learned from.
    Pairs that it lacks say nothing; a text without known pairs gets the odds
    of the labels themselves.
    """
    s = float(smoothing)
    kinds, all0, all1 = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n0"), F.lit(0)), F.coalesce(F.sum("n1"), F.lit(0))).first()
    share = lambda n, of: (F.col(n) + s) / (F.lit(float(of)) + kinds * s)
    odds = counts.select("src", "dst", F.log(share("n0", all0) / share("n1", all1)).alias("odds"))
    dealt = docs.select(id_col, text_col).repartition(id_col)
    pairs = with_chars(dealt, text_col, (id_col,)).select(id_col, F.inline(shifted(F.col("_chars"), 2))).toDF(id_col, "src", "dst")
    told = pairs.join(lookup(odds, kinds), ["src", "dst"]).groupBy(id_col).agg(F.sum("odds").alias("told"))
    prior = F.log(F.lit((texts_by_label[0] + s) / (texts_by_label[1] + s)))
    return dealt.select(id_col).join(told, id_col, "left").select(id_col, (prior + F.coalesce("told", F.lit(0.0))).alias("log_odds"))
