"""Jobs over the accounts that write comments, and over what their copies tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import clean_text
from textloom.operators.classify import confusion_summary, keyed_split
from textloom.operators.components import connected_groups
from textloom.operators.copies import copies_by_author, repeated_by_author, shared_texts
from textloom.operators.lookup import lookup
from textloom.operators.pair_bayes import pair_label_counts, pair_log_odds
from textloom.plans.common import distinct_comments, materialize, output_dir, write_report
from textloom.sources.tables import read_table


def spam_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, comments, copies, surplus_pairs``: how many comments of each
    user repeat the user's own text exactly, which shows the spam accounts
    whose copies inflate pair counts."""
    comments = read_table(spark, tables_dir, "comments").select("_id", "user_id", clean_text("content").alias("text"))
    return copies_by_author(comments)


def account_copy_rings(spark: SparkSession, tables_dir: str, min_size: int = 10, out_dir: str | None = None) -> DataFrame:
    """``user_id, ring, accounts, shared_texts``: accounts that post the same
    texts, directly or through other accounts.

    ``ring`` is the smallest account of the group, ``accounts`` its size, and
    ``shared_texts`` the number of texts of at least ``min_size`` characters
    that the account has in common with another one.  Each text links its
    accounts to the smallest of them, so a text that everybody posts adds one
    link per account.
    """
    out = output_dir(spark, "account_copy_rings", out_dir)
    # Re-delivered comments add no new pair of account and text.
    comments = read_table(spark, tables_dir, "comments").select("user_id", clean_text("content").alias("text"))
    shared = materialize(shared_texts(comments, min_size=min_size), f"{out}/shared")
    rings = connected_groups(shared.select("user_id", "least"), lambda df, name: materialize(df, f"{out}/{name}"))
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    texts = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_texts"))
    return (
        rings.join(sizes, "root").withColumnRenamed("node", "user_id").join(texts, "user_id")
        .select("user_id", F.col("root").alias("ring"), "accounts", "shared_texts")
    )


def spam_text_classifier(
    spark: SparkSession, tables_dir: str, min_size: int = 10, seed: int = 42, weights: tuple[float, float] = (0.7, 0.3), out_dir: str | None = None
) -> DataFrame:
    """``_id, label, log_odds, prediction`` for the test comments: whether a
    comment reads like the texts that accounts post repeatedly.

    Label 0 marks texts of at least ``min_size`` characters that their author
    posted more than once.  Character pairs of the training comments are the
    features; right and wrong predictions per label are reported.
    """
    out = output_dir(spark, "spam_text_classifier", out_dir)
    comments = distinct_comments(spark, tables_dir, "user_id", "content").select("_id", "user_id", clean_text("content").alias("text"))
    texts = materialize(comments.filter("text IS NOT NULL"), f"{out}/texts")
    repeated = materialize(repeated_by_author(texts, min_size=min_size), f"{out}/repeated").withColumn("label", F.lit(0))
    marked = texts.withColumn("digest", F.sha2("text", 256)).join(lookup(repeated), ["user_id", "digest"], "left")
    labelled = keyed_split(marked.select("_id", "text", F.coalesce("label", F.lit(1)).alias("label")), "_id", seed, weights)
    labelled = materialize(labelled, f"{out}/labelled")
    train, test = labelled.filter("split = 'train'"), labelled.filter("split = 'test'")
    learned = materialize(pair_label_counts(train), f"{out}/learned")
    by_label = train.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    odds = pair_log_odds(test, learned, tuple(by_label))
    prediction = F.when(F.col("log_odds") >= 0, 0).otherwise(1)
    scored = materialize(test.select("_id", "label").join(odds, "_id").withColumn("prediction", prediction), f"{out}/scored")
    write_report(spark, out, confusion_summary(scored).first().asDict())
    return scored
