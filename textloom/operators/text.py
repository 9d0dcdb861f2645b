"""Text operators: cleaning, character pairs, n-grams and word graphs.

All of them work row by row on a character array built once per document
(``split(text, '')``), explode the pairs or grams and aggregate with Spark's
partial-then-final hash aggregate, so a document never leaves its task and
only small per-key counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions import clean_text, code_points, grams, shifted, word_from_id, word_id


def with_chars(docs: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``_chars``, the code points of ``text_col``.

    The split runs once per document in its own projection; every later
    expression refers to the array, so nothing re-splits the text per pair.
    """
    return docs.select(*keep, code_points(text_col).alias("_chars"))


def _chars() -> Column:
    return F.col("_chars")


def char_windows(docs: DataFrame, text_col: str, width: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and ``c0 .. c{width-1}``: a row for each character with
    the ones that follow it, null past the end of the text.

    Neighbours are picked from the character array by their place, so no array
    of windows is built for a text.  The outer explode gives an empty text a
    row of nulls, which is dropped here.
    """
    # An inner explode would let the optimizer split each text once more, to test whether it is empty.
    places = with_chars(docs, text_col, keep).select(*keep, "_chars", F.posexplode_outer("_chars").alias("_pos", "c0"))
    later = [F.get("_chars", F.col("_pos") + k).alias(f"c{k}") for k in range(1, width)]
    return places.filter("c0 IS NOT NULL").select(*keep, "c0", *later)


def distinct_documents(df: DataFrame, key: str = "_id", identical_copies: bool = True) -> DataFrame:
    """One row per key.

    Re-delivered rows are identical copies, so with ``identical_copies``
    distinct rows are distinct keys, and ``distinct()`` runs as a hash
    aggregate (map-side partial, then final) with no sort.  Otherwise the
    first row seen per key is kept (``dropDuplicates``), which needs a sort
    aggregate for string columns.
    """
    return df.distinct() if identical_copies else df.dropDuplicates([key])


def clean_documents(
    docs: DataFrame, text_col: str = "content", out_col: str = "text", keep: tuple[str, ...] = ("_id",)
) -> DataFrame:
    """Delete line feeds, carriage returns, colons and backslashes."""
    return docs.select(*keep, clean_text(text_col).alias(out_col))


def char_pairs(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("_id",)) -> DataFrame:
    """One row per adjacent character pair: ``keep`` columns, pos, src, dst.

    ``pos`` is the 0-based code-point index of the first character.  A text
    of ``n`` characters gives ``max(n - 1, 0)`` rows; null gives none.
    """
    pairs = shifted(_chars(), 2)
    return with_chars(docs, text_col, keep).select(*keep, F.posexplode(pairs).alias("pos", "p")).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("p.c0").alias("src"), F.col("p.c1").alias("dst")
    )


def pair_counts(
    docs: DataFrame, text_col: str = "text", by: tuple[str, ...] = ()
) -> DataFrame:
    """Occurrences of each ordered adjacent pair, optionally per ``by`` key.

    Columns: ``by..., src, dst, weight``.  The explode is followed directly by
    the partial aggregate, so each task ships one row per distinct pair.
    """
    return (
        char_windows(docs, text_col, 2, by)
        .filter("c1 IS NOT NULL")
        .groupBy(*by, F.col("c0").alias("src"), F.col("c1").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def char_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each character: ``token, freq``."""
    return (
        with_chars(docs, text_col).select(F.explode(_chars()).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def ngram_counts(docs: DataFrame, text_col: str = "content", sizes: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Occurrences of every overlapping run of ``n`` characters: ``gram, n, freq``."""
    all_grams = F.concat(*[grams(_chars(), n) for n in sizes]) if len(sizes) > 1 else grams(_chars(), sizes[0])
    return (
        with_chars(docs, text_col)
        .select(F.explode(all_grams).alias("gram"))
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("freq"))
        .select("gram", F.length("gram").cast("int").alias("n"), "freq")
    )


def lattice_edges(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Bigram/trigram lattice: each bigram to the trigram ending at the same
    position, each trigram to the bigram ending one later.

    For ``abcd``: ``bc→abc``, ``abc→cd``, ``cd→bcd``.  Columns ``src, dst,
    weight`` (occurrences).

    The three or four characters that a link spans determine it, so these short
    strings are counted and each different one is made a link afterwards.
    """
    spans = F.array(F.concat("c0", "c1", "c2"), F.concat("c0", "c1", "c2", "c3"))
    counts = (
        char_windows(docs, text_col, 4)
        .filter("c2 IS NOT NULL")
        .select(F.explode(spans).alias("span"))
        .filter("span IS NOT NULL")
        .groupBy("span")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    start, is_tri = F.substring("span", 1, 3), F.length("span") == 3
    return counts.select(
        F.when(is_tri, F.substring("span", 2, 2)).otherwise(start).alias("src"),
        F.when(is_tri, start).otherwise(F.substring("span", 3, 2)).alias("dst"),
        "weight",
    )


def word_transitions(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Overlapping two-character word steps: one row per position with
    ``a, b, c`` meaning word ``ab`` is followed by word ``bc``."""
    return char_windows(docs, text_col, 3).filter("c2 IS NOT NULL").toDF("a", "b", "c")


def bigram_edge_ids(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Word graph keyed by reversible ids: ``src, dst, weight``."""
    steps = word_transitions(docs, text_col)
    return steps.groupBy(
        word_id(F.col("a"), F.col("b")).alias("src"), word_id(F.col("b"), F.col("c")).alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))


def word_vertices(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Vertices of the overlapping-word graph with their frequency.

    A word is a vertex when it starts or ends an edge, that is when it occurs
    in a text of at least three characters; its ``freq`` counts occurrences in
    every text, two-character ones included.  One aggregation computes both.
    Columns ``id, word, freq``.
    """
    words = (
        with_chars(docs, text_col)
        .select("_chars", (F.size(_chars()) >= 3).alias("in_edge"))
        .select(F.explode(shifted(_chars(), 2)).alias("w"), "in_edge")
    )
    return (
        words.groupBy(F.concat(F.col("w.c0"), F.col("w.c1")).alias("word"))
        .agg(
            F.count(F.lit(1)).alias("freq"),
            F.max("in_edge").alias("is_vertex"),
            F.first(word_id(F.col("w.c0"), F.col("w.c1"))).alias("id"),
        )
        .filter("is_vertex")
        .select("id", "word", "freq")
    )


def word_edges(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Distinct word-graph edges as ids with their words: ``src, dst,
    src_word, dst_word`` (an id determines its word, so distinct rows are
    distinct id pairs)."""
    steps = word_transitions(docs, text_col)
    ids = steps.select(word_id(F.col("a"), F.col("b")).alias("src"), word_id(F.col("b"), F.col("c")).alias("dst")).distinct()
    return ids.select("src", "dst", word_from_id(F.col("src")).alias("src_word"), word_from_id(F.col("dst")).alias("dst_word"))


def lines_containing(lines: DataFrame, needle: str = "a", col: str = "value") -> DataFrame:
    """Number of lines containing ``needle`` literally: one row ``n_lines``."""
    cond: Column = F.col(col).contains(needle) if needle else F.col(col).isNotNull()
    return lines.agg(F.count_if(cond).alias("n_lines"))


def successor_counts(docs: DataFrame, text_col: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each character with the character that follows it.

    Columns ``by..., src, dst, weight``; ``dst`` is null for the last
    character of a text.  Rows with a non-null ``dst`` are the pair counts;
    summing ``weight`` by ``src`` gives the character counts.  Both tables
    therefore come from one explode and one shuffle of the documents.
    """
    return (
        char_windows(docs, text_col, 2, by)
        .groupBy(*by, F.col("c0").alias("src"), F.col("c1").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def top_pairs(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` heaviest pairs, heaviest first (ties by ``src, dst``)."""
    return pairs.orderBy(F.col("weight").desc(), "src", "dst").limit(n)


def distinct_chars_per_group(docs: DataFrame, key: str, text_col: str = "content") -> DataFrame:
    """Number of different characters per ``key``.

    Counted exactly: each task first drops repeats, so a key holding a large
    share of the rows sends its alphabet and not its texts.  A group whose
    texts are all null or empty gets 0.
    """
    return (
        with_chars(docs, text_col, (key,))
        .select(key, F.explode_outer(_chars()).alias("c"))
        .distinct()
        .groupBy(key)
        .agg(F.count("c").alias("distinct_chars"))
    )


def word_labels(vertices: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``word``, recovered from each reversible word id (the inverse of
    the ids in :func:`bigram_edge_ids`)."""
    return vertices.withColumn("word", word_from_id(F.col(id_col)))


def next_characters(docs: DataFrame, text_col: str = "text", split: str = "split") -> DataFrame:
    """What follows each character, learned from texts whose ``split`` is
    ``train`` and tried on the others.

    Columns ``src, prediction, probability, tested, correct``: the character
    that follows ``src`` most often in training pairs (ties to the smallest),
    the share of them it has, the test pairs that start with ``src``, and those
    that end as predicted.  The first three but ``src`` are null where no
    training pair starts with ``src``.  Both sets are counted in one pass.
    """
    pairs = with_chars(docs, text_col, (split,)).select(split, F.explode(shifted(_chars(), 2)).alias("p"))
    train = F.col(split) == "train"
    counts = pairs.groupBy(F.col("p.c0").alias("src"), F.col("p.c1").alias("dst")).agg(
        F.count_if(train).alias("trained"), F.count_if(~train).alias("tested")
    )
    best = F.min(F.struct((-F.col("trained")).alias("order"), "dst", "tested"))
    by_src = counts.groupBy("src").agg(best.alias("best"), F.sum("trained").alias("trained"), F.sum("tested").alias("tested"))
    learned = F.col("trained") > 0
    return by_src.select(
        "src",
        F.when(learned, F.col("best.dst")).alias("prediction"),
        F.when(learned, -F.col("best.order") / F.col("trained")).alias("probability"),
        "tested",
        F.when(learned, F.col("best.tested")).otherwise(0).alias("correct"),
    )
