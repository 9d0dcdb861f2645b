"""Measures of what a text is made of and how common that is elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.operators.lookup import heaviest, lookup
from textloom.operators.text import char_windows, with_chars
from textloom.operators.words import Store, character_totals, is_han

#: In the order of :func:`text_measures`.
MEASURES = ["size", "variety", "han", "latin", "top", "copies", "common_chars", "common_pairs"]


def _runs(chars: Column) -> Column:
    """``kinds, top`` of an array: its different elements, and how often the
    most frequent of them occurs."""
    start = F.struct(F.lit(None).cast("string").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("kinds"), F.lit(0).alias("top"))

    def step(a: Column, c: Column) -> Column:
        same = a["last"].eqNullSafe(c)
        run = F.when(same, a["run"] + 1).otherwise(1)
        kinds = F.when(same, a["kinds"]).otherwise(a["kinds"] + 1)
        return F.struct(c.alias("last"), run.alias("run"), kinds.alias("kinds"), F.greatest(a["top"], run).alias("top"))

    return F.aggregate(F.sort_array(chars), start, step)


def text_measures(docs: DataFrame, successors: DataFrame, store: Store, id_col: str = "_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and MEASURES for every text that is not empty.

    These are its length; its different characters, Chinese characters, ASCII
    letters and digits, and most frequent character, each as a share of the
    length; the number of texts equal to it; and how often its characters, and
    its adjacent pairs, occur in all texts, on average.

    ``docs`` has one row for each id, and ``successors`` are its stored
    successor counts.  No text is shuffled: characters and pairs are looked up
    where they are and summed there, and texts are compared by digest.
    """
    texts = docs.filter(F.col(text_col) != "")
    freq, _ = character_totals(successors, store)
    known = lookup(freq.toDF("c0", "freq"))
    pairs = successors.filter(F.col("dst").isNotNull()).toDF("c0", "c1", "weight")
    common, rare = heaviest(pairs, "weight", pairs.count())
    runs = with_chars(texts, text_col, (id_col,)).select(id_col, "_chars", _runs(F.col("_chars")).alias("_runs"))
    places = runs.select(id_col, "_chars", "_runs.kinds", "_runs.top", F.posexplode_outer("_chars").alias("_pos", "c0"))
    places = places.select(id_col, "kinds", "top", "c0", F.get("_chars", F.col("_pos") + 1).alias("c1"))
    latin = F.col("c0").between("0", "9") | F.col("c0").between("A", "Z") | F.col("c0").between("a", "z")
    every = places.join(known, "c0").join(common, ["c0", "c1"], "left").groupBy(id_col).agg(
        F.count(F.lit(1)).alias("size"),
        F.max("kinds").alias("kinds"),
        F.count_if(is_han(F.col("c0"))).alias("n_han"),
        F.count_if(latin).alias("n_latin"),
        F.max("top").alias("n_top"),
        F.sum("freq").alias("char_freqs"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("pair_freqs"),
    )
    if rare is not None:
        missed = char_windows(texts, text_col, 2, (id_col,)).filter("c1 IS NOT NULL").join(common, ["c0", "c1"], "left_anti")
        others = missed.join(rare, ["c0", "c1"]).groupBy(id_col).agg(F.sum("weight").alias("rare_freqs"))
        every = every.join(others, id_col, "left").withColumn("pair_freqs", F.col("pair_freqs") + F.coalesce("rare_freqs", F.lit(0)))
    # Half of a SHA-256, as bytes, still tells all texts apart.
    digests = texts.select(id_col, F.substring(F.unhex(F.sha2(text_col, 256)), 1, 16).alias("digest"))
    equal = store(digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"), "equal-texts")
    copies = digests.join(lookup(equal), "digest").select(id_col, "copies")
    every = every.join(copies, id_col, "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return every.select(
        id_col,
        F.col("size").cast("double").alias("size"),
        *[(F.col(c) / F.col("size")).alias(m) for c, m in (("kinds", "variety"), ("n_han", "han"), ("n_latin", "latin"), ("n_top", "top"))],
        F.col("copies").cast("double").alias("copies"),
        (F.col("char_freqs") / F.col("size")).alias("common_chars"),
        F.when(F.col("size") > 1, F.col("pair_freqs") / (F.col("size") - 1)).otherwise(0.0).alias("common_pairs"),
    )
