"""Words of unspaced text, found by how characters stand together.

Nothing here needs a dictionary: characters that meet more often than chance
belong together, and a string is a word if it holds together and appears in
varied surroundings.  Each pass explodes the texts straight into a partial
aggregate or a lookup, and strings that are too rare are dropped before longer
ones are counted, so what crosses the network is bounded by the frequent
strings and not by the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions import shifted
from textloom.operators.lookup import lookup
from textloom.operators.text import with_chars

#: The first and last of the common Chinese characters.
HAN = ("一", "鿿")
Store = Callable[[DataFrame, str], DataFrame]


def is_han(*characters: Column) -> Column:
    """Whether all characters are common Chinese ones."""
    every = F.lit(True)
    for c in characters:
        every = every & c.between(*HAN)
    return every


def character_totals(successors: DataFrame, store: Store | None = None) -> tuple[DataFrame, int]:
    """``token, freq`` from :func:`~textloom.operators.text.successor_counts`,
    and the number of all characters.

    With ``store`` the frequencies are kept, so that the much longer
    ``successors`` are read once, however often the frequencies are used.
    """
    freq = successors.groupBy(F.col("src").alias("token")).agg(F.sum("weight").alias("freq"))
    if store is None:
        return freq, successors.agg(F.sum("weight")).first()[0] or 0
    freq = store(freq, "characters")
    return freq, freq.agg(F.sum("freq")).first()[0] or 0


def bound_pairs(successors: DataFrame, min_count: int = 10, min_lift: int = 10) -> DataFrame:
    """``src, dst`` of the neighbours that belong to one word: seen together
    more than ``min_count`` times, and more than ``min_lift`` times as often as
    characters that meet by chance."""
    freq, total = character_totals(successors)

    def whole(c: Column | str) -> Column:
        # Products of counts pass the range of a bigint.
        return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")

    met = (
        successors.filter(F.col("dst").isNotNull() & (F.col("weight") > min_count))
        .join(freq.toDF("src", "src_freq"), "src")
        .join(freq.toDF("dst", "dst_freq"), "dst")
    )
    by_chance = whole(F.col("src_freq") * min_lift) * whole("dst_freq")
    return met.filter(whole("weight") * whole(F.lit(total)) > by_chance).select("src", "dst")


def segment(docs: DataFrame, bonds: DataFrame, tasks: int, id_col: str = "_id", text_col: str = "text") -> DataFrame:
    """``id_col, words``: each text cut between all neighbours that are not in
    ``bonds``, in text order.

    The texts are dealt over ``tasks`` tasks, as each gathers the places of all
    its bound pairs.  They are gathered by a number for each text, whose id and
    characters go along with its first pair only; the pieces are then taken from
    the characters by where they start.  ``docs`` should be a stored table.  A
    null text has null words, an empty one none.
    """
    dealt = docs.select(F.monotonically_increasing_id().alias("_doc"), id_col, text_col).repartition(tasks, "_doc")
    # The outer explode keeps texts without a pair.
    pairs = with_chars(dealt, text_col, ("_doc", id_col, text_col)).select("_doc", id_col, text_col, F.posexplode_outer(shifted(F.col("_chars"), 2)).alias("pos", "p"))
    whole = F.when(F.coalesce("pos", F.lit(0)) == 0, F.struct(id_col, text_col)).alias("_whole")
    met = pairs.select("_doc", whole, "pos", F.col("p.c0").alias("src"), F.col("p.c1").alias("dst"))
    met = met.join(lookup(bonds.withColumn("_bound", F.lit(True))), ["src", "dst"], "left")
    # The second character of a bound pair, counted from 1, starts no piece.
    places = met.select("_doc", "_whole", F.when(F.col("_bound"), F.col("pos") + 2).alias("_place")).filter("_place IS NOT NULL OR _whole IS NOT NULL")
    joined = places.groupBy("_doc").agg(F.first("_whole", ignorenulls=True).alias("_whole"), F.collect_list("_place").alias("_joined"))
    both = with_chars(joined.select("_whole.*", "_joined"), text_col, (id_col, "_joined"))
    size = F.size("_chars")
    every = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    starts = both.select(id_col, "_chars", F.array_except(every, "_joined").alias("_starts"))

    def piece(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("_starts", k + 1), size + 1)
        return F.array_join(F.slice("_chars", start, end - start), "")

    return starts.select(id_col, F.when(F.col("_chars").isNotNull(), F.transform("_starts", piece)).alias("words"))


def _longer_strings(texts: DataFrame, text_col: str, size: int, parts: DataFrame, min_count: int) -> DataFrame:
    """``word, freq`` of the strings of ``size`` Chinese characters with more
    than ``min_count`` occurrences.  Only those whose both parts of one
    character less are in ``parts`` can have as many, and only they are counted."""
    runs = with_chars(texts, text_col).select(F.inline(shifted(F.col("_chars"), size)))
    c = [F.col(f"c{k}") for k in range(size)]
    strings = runs.filter(is_han(*c)).select(F.concat(*c[:-1]).alias("head"), F.concat(*c[1:]).alias("tail"), c[-1].alias("last"))
    known = lookup(parts.select("word"))
    likely = strings.join(known.toDF("head"), "head", "left_semi").join(known.toDF("tail"), "tail", "left_semi")
    return likely.groupBy(F.concat("head", "last").alias("word")).agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") > min_count)


def cohesion(words: DataFrame, freqs: DataFrame, total: int) -> DataFrame:
    """``word, freq, cohesion``: the logarithm of how much more often a word
    occurs than its two parts would meet by chance, at the split where this is
    least.  ``freqs`` has ``word, freq`` for all parts."""
    split = words.select("word", "freq", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("k"))
    parts = split.select("word", "freq", F.substring("word", F.lit(1), F.col("k")).alias("a"), F.substring("word", F.col("k") + 1, F.length("word")).alias("b"))
    both = parts.join(freqs.toDF("a", "freq_a"), "a").join(freqs.toDF("b", "freq_b"), "b")
    tie = F.log(F.col("freq") * F.lit(float(total)) / (F.col("freq_a").cast("double") * F.col("freq_b")))
    return both.groupBy("word", "freq").agg(F.min(tie).alias("cohesion"))


def freedom(texts: DataFrame, words: DataFrame, text_col: str = "text", sizes: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    """``word, freedom``: the entropy of the characters before or after a word,
    whichever is less.  The edge of a text counts as one more character."""
    least, most = min(sizes), max(sizes)
    edge = F.lit(None).cast("string")
    # One window for words of all sizes; the last ones need room after the text.
    padded = with_chars(texts, text_col).select(F.concat(F.array(edge), "_chars", F.array_repeat(edge, most - least + 1)).alias("_chars"))
    runs = padded.select(F.inline(shifted(F.col("_chars"), most + 2)))
    c = [F.col(f"c{k}") for k in range(most + 2)]

    def string(n: int) -> Column:
        word = F.when(is_han(*c[least + 1 : n + 1]), F.concat(*c[1 : n + 1]))
        return F.struct(word.alias("word"), c[0].alias("before"), c[n + 1].alias("after"))

    seen = runs.filter(is_han(*c[1 : least + 1])).select(F.inline(F.array(*[string(n) for n in sizes])))
    known = lookup(words.select("word"))
    met = seen.join(known, "word", "left_semi")
    sides = met.select("word", F.posexplode(F.array("before", "after")).alias("side", "c"))
    one = sides.groupBy("word", "side", "c").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # -sum(p ln p) of the shares p = n / N is ln N - sum(n ln n) / N.
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    return one.groupBy("word", "side").agg(entropy.alias("h")).groupBy("word").agg(F.min("h").alias("freedom"))


def discover_words(
    texts: DataFrame,
    successors: DataFrame,
    store: Store,
    text_col: str = "text",
    max_size: int = 4,
    min_count: int = 10,
    min_cohesion: float = 2.0,
    min_freedom: float = 1.0,
) -> DataFrame:
    """``word, freq, cohesion, freedom`` of the strings of 2 to ``max_size``
    Chinese characters that occur more than ``min_count`` times, hold together
    and appear in varied surroundings.

    ``successors`` are the successor counts of ``texts``; ``store`` writes a
    table and reads it back, as each length is needed for the next.
    """
    freq, total = character_totals(successors, store)
    singles = freq.filter((F.col("freq") > min_count) & is_han(F.col("token"))).select(F.col("token").alias("word"), "freq")
    pairs = successors.filter((F.col("weight") > min_count) & is_han(F.col("src"), F.col("dst")))
    found = [singles, store(pairs.select(F.concat("src", "dst").alias("word"), F.col("weight").alias("freq")), "strings-2")]
    for size in range(3, max_size + 1):
        found.append(store(_longer_strings(texts, text_col, size, found[-1], min_count), f"strings-{size}"))
    words = found[1]
    for longer in found[2:]:
        words = words.unionByName(longer)
    tied = store(cohesion(words, singles.unionByName(words), total).filter(F.col("cohesion") >= min_cohesion), "tied-strings")
    free = freedom(texts, tied, text_col, tuple(range(2, max_size + 1))).filter(F.col("freedom") >= min_freedom)
    return tied.join(free, "word").select("word", "freq", "cohesion", "freedom")


def word_sets(docs: DataFrame, keep: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``keep..., words``: the different two-character Chinese words of each text."""
    pairs = F.filter(shifted(F.col("_chars"), 2), lambda p: is_han(p["c0"], p["c1"]))
    words = F.array_distinct(F.transform(pairs, lambda p: F.concat(p["c0"], p["c1"])))
    return with_chars(docs, text_col, keep).select(*keep, words.alias("words"))


def words_of_texts(docs: DataFrame, keep: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``keep..., word``: one row for each word of :func:`word_sets`."""
    return word_sets(docs, keep, text_col).select(*keep, F.explode("words").alias("word"))


def top_words(scored: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest ``score``, ties to the
    smaller word, numbered by ``rank``.  Every task drops what is not among its
    own ``n`` before rows of a group meet, so a large group stays spread."""
    order = Window.partitionBy(group).orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def typical_words(counts: DataFrame, group: str, n: int = 10, min_texts: int = 2) -> DataFrame:
    """``group, rank, word, n, df, score``: the ``n`` words most typical of
    each group compared with the others.

    ``counts`` has ``group, word, n``, the texts of a group that contain the
    word, and is read several times, so it should be stored.  ``df`` is the
    number of groups with the word, and ``score`` is n * ln(groups / df).
    """
    groups = counts.select(group).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("n") * F.log(F.lit(float(groups)) / F.col("df")), 6)
    scored = counts.filter(F.col("n") >= min_texts).join(spread, "word").withColumn("score", score)
    return top_words(scored, group, n).select(group, "rank", "word", "n", "df", "score")


def rising_words(counts: DataFrame, totals: DataFrame, week: str = "week", n: int = 10, weeks: int = 4) -> DataFrame:
    """``week, rank, word, n, before, score``: the ``n`` words of each week whose
    use rose most against the ``weeks`` weeks before.

    ``counts`` has ``week, word, n``, the texts of a week that contain the word,
    and ``totals`` has ``week, total``, those with any word.  ``score`` is n
    times the logarithm of how much larger the word's share has become; only
    words above 0 are shown, and no week that follows ``weeks`` silent ones.
    """

    def with_past(table: DataFrame, key: list[str], now: str, past: str) -> DataFrame:
        # A week's count is also part of the past of the weeks that follow.
        later = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("_k")
        dealt = table.select(F.col(week), *key, now, later)
        both = dealt.groupBy(F.date_add(week, F.col("_k") * 7).alias(week), *key)
        return both.agg(
            F.sum(F.when(F.col("_k") == 0, F.col(now)).otherwise(0)).alias(now), F.sum(F.when(F.col("_k") > 0, F.col(now)).otherwise(0)).alias(past)
        ).filter(F.col(now) > 0)

    sizes = with_past(totals, [], "total", "before_total").filter("before_total > 0")
    used = with_past(counts, ["word"], "n", "before").join(F.broadcast(sizes), week)
    growth = (F.col("n") / F.col("total")) / ((F.col("before") + 1) / (F.col("before_total") + 1))
    scored = used.withColumn("score", F.round(F.col("n") * F.log(growth), 6)).filter("score > 0")
    return top_words(scored, week, n).select(week, "rank", "word", "n", "before", "score")
