"""Texts that authors post again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copies_by_author(comments: DataFrame, author: str = "user_id", key: str = "_id", text_col: str = "text") -> DataFrame:
    """``author, comments, copies, surplus_pairs`` for every author.

    A comment is a copy if another one of its author has the same text, code
    point for code point; a null text never is one.  ``surplus_pairs`` counts
    the adjacent character pairs that the repeats add to pair counts.  Rows
    with one key are one comment; those without an author are left out.

    Texts are replaced by digests before anything is shuffled, and counted by
    author and digest first, so an account that owns most rows is spread like
    any other.
    """
    digests = comments.filter(F.col(author).isNotNull()).select(
        key, author, F.sha2(text_col, 256).alias("digest"), F.length(text_col).cast("bigint").alias("size")
    )
    texts = digests.distinct().groupBy(author, "digest", "size").agg(F.count(F.lit(1)).alias("n"))
    copied = F.col("digest").isNotNull() & (F.col("n") > 1)
    return texts.groupBy(author).agg(
        F.sum("n").alias("comments"),
        F.sum(F.when(copied, F.col("n")).otherwise(0)).alias("copies"),
        F.sum(F.when(copied, (F.col("n") - 1) * F.greatest(F.col("size") - 1, F.lit(0))).otherwise(0)).alias("surplus_pairs"),
    )


def shared_texts(comments: DataFrame, author: str = "user_id", text_col: str = "text", min_size: int = 10) -> DataFrame:
    """``author, digest, least``: each text of at least ``min_size`` characters once for
    every author who posted it, if there are two or more; ``least`` is
    the smallest of them.

    Repeats by one author are dropped before authors are counted, so what is
    shuffled grows with the different texts of the authors.
    """
    long = comments.filter(F.col(author).isNotNull() & (F.length(text_col) >= min_size))
    posted = long.select(author, F.sha2(text_col, 256).alias("digest")).distinct()
    least, most = F.min(author), F.max(author)
    several = posted.groupBy("digest").agg(least.alias("least"), most.alias("most")).filter("least < most")
    return posted.join(several.select("digest", "least"), "digest")


def repeated_by_author(comments: DataFrame, author: str = "user_id", text_col: str = "text", min_size: int = 10) -> DataFrame:
    """``author, digest`` of the texts of at least ``min_size`` characters that
    their author posted more than once; ``comments`` has each comment once."""
    long = comments.filter(F.col(author).isNotNull() & (F.length(text_col) >= min_size))
    texts = long.groupBy(author, F.sha2(text_col, 256).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return texts.filter("n > 1").select(author, "digest")
