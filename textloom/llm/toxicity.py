"""Toxicity by two language models, of toxic and of ordinary texts.

Both are Kneser-Ney models over the characters of words, so that they know an
insult in forms that they have not seen.  The longest n-grams are counted by
the texts they are in, shorter ones by how many characters they follow, which
tells what is likely in new surroundings.  Contexts of one character and less
are counted over both classes together: what is rare in one class falls back on
what is usual in any text, and isn't taken for a sign of the other class.

Counts, the likelihoods of n-grams and those of words are tables that grow with
the texts, and each is joined with the next.  Insults are few among a text's
words.  Therefore the likelihoods are compared word by word.  Forms of one
expression in a text count together, by what they begin with, and the most
telling expression counts for the text, less what a text of its length reaches
by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import plain_words, stored
from textloom.operators.lookup import lookup

#: Characters that a model looks at: one, and those before it.
ORDER = 5
#: Up to this order, the two classes share their counts.
SHARED = 2
DISCOUNT = 0.75
#: Likelihood of any character where nothing is known.
UNKNOWN = 1e-3
#: Letters that the forms of one expression begin with.
STEM = 5
#: Log-likelihood ratio that makes a word telling.
TELLING = 1.0
#: Log-likelihood ratio that a text reaches by chance for each e-fold of its
#: distinct words (and ten more, as short texts vary), what it must exceed that
#: by for a score of one half, and the slope there.
BY_CHANCE, HALF, SLOPE = 3.0, -0.3, 0.5
#: Up to so many n-grams, some dozen MB, are sent to every executor as arrays,
#: which is many times faster; more are joined, with the same results.
SENT_NGRAMS = 2_000_000
#: A word's end, and what stands before its start.
EDGE = "\x00"
CLASSES = ("ordinary", "toxic")


def _windows(word: Column | str) -> Column:
    """The last ORDER characters up to each one of a word, and up to its end."""
    padded = F.concat(F.lit(EDGE * (ORDER - 1)), word, F.lit(EDGE))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def _less_last(gram: Column | str) -> Column:
    return F.substring(gram, F.lit(1), F.length(gram) - 1)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(gram, ordinary, toxic) for the n-grams of one to ORDER characters in
    the words of ``texts`` (words array<string>, toxic 0 or 1).

    The longest count in how many texts of a class their words are; others, how
    many different characters they follow there.
    """
    words = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    sums = [F.sum(c).alias(c) for c in CLASSES]
    longest = stored(words.select(F.explode(_windows("word")).alias("gram"), *CLASSES).groupBy("gram").agg(*sums), "ngrams")
    found, longer = longest, longest
    for n in range(ORDER - 1, 0, -1):
        seen = longer.select(F.substring("gram", 2, n).alias("gram"), *[(F.col(c) > 0).cast("bigint").alias(c) for c in CLASSES])
        longer = seen.groupBy("gram").agg(*sums)
        found = found.unionByName(longer)
    both = F.col("ordinary") + F.col("toxic")
    return found.select("gram", *[F.when(F.length("gram") <= SHARED, both).otherwise(F.col(c)).alias(c) for c in CLASSES])


def _key(codes: np.ndarray, first: int, last: int) -> np.ndarray:
    """A hash of the characters from the ``first`` to the ``last`` but one, counted from the end of each row."""
    key = np.full(len(codes), last, np.uint64)
    for k in range(first, last):
        key = (key ^ codes[:, ORDER - 1 - k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class SentNgrams:
    """The counts of all n-grams as sorted arrays, for each length those of
    n-grams and of their contexts (total and number of different ones)."""

    def __init__(self, ngrams: pa.Table):
        grams = ngrams["gram"].to_pylist()
        codes = _codes("".join(g.rjust(ORDER) for g in grams)).reshape(-1, ORDER)
        counts = np.column_stack([ngrams[c].to_numpy() for c in CLASSES]).astype(float)
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        self.tables = []
        for n in range(1, ORDER + 1):
            some, own = codes[sizes == n], counts[sizes == n]
            keys = _key(some, 0, n)
            order = np.argsort(keys)
            contexts, which = np.unique(_key(some, 1, n), return_inverse=True)
            sums = np.zeros((len(contexts), 4))
            np.add.at(sums, which, np.column_stack([own, own > 0]))
            self.tables.append((keys[order], own[order], contexts, sums))

    @staticmethod
    def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The values of the ``wanted`` keys, 0 where there is none."""
        if not len(keys):
            return np.zeros((len(wanted), values.shape[1]))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return values[at] * (keys[at] == wanted)[:, None]

    def ratios(self, words: list[str]) -> np.ndarray:
        pad = EDGE * (ORDER - 1)
        codes = _codes("".join([pad + w + EDGE for w in words]))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words)), sizes)
        starts = np.arange(len(owner)) + owner * (ORDER - 1)
        windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[starts]
        p = np.full((len(owner), 2), UNKNOWN)
        for n, (keys, counts, contexts, sums) in enumerate(self.tables, 1):
            own = self._found(keys, counts, _key(windows, 0, n))
            known = self._found(contexts, sums, _key(windows, 1, n))
            total, kinds = known[:, :2], known[:, 2:]
            seen = np.maximum(total, 1)
            p = np.where(total > 0, np.maximum(own - DISCOUNT, 0) / seen + DISCOUNT * kinds / seen * p, p)
        return np.bincount(owner, np.log(p[:, 1] / p[:, 0]), len(words))


def word_ratios(words: DataFrame, ngrams: DataFrame) -> DataFrame:
    """(word, ratio) for different ``words``: the log of how much likelier the
    word is in toxic texts.  ``ngrams`` should be stored."""
    if ngrams.count() > SENT_NGRAMS:
        return joined_ratios(words, ngrams)
    model = words.sparkSession.sparkContext.broadcast(SentNgrams(ngrams.toArrow()))

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = model.value.ratios(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found)], ["word", "ratio"])

    return words.select("word").mapInArrow(ratios, "word string, ratio double")


def joined_ratios(words: DataFrame, ngrams: DataFrame) -> DataFrame:
    """What :func:`word_ratios` gives, for n-grams in any number.

    Each character is looked up with ever more of those before it.  Tables for
    one length that are small enough travel to the words, which then stay where
    they are until each is summed up.
    """
    rows = words.select("word", F.explode(_windows("word")).alias("window"), *[F.lit(UNKNOWN).alias(f"p_{c}") for c in CLASSES])
    sizes = dict(ngrams.groupBy(F.length("gram")).count().collect())
    for n in range(1, ORDER + 1):
        grams = ngrams.filter(F.length("gram") == n)
        contexts = grams.groupBy(_less_last("gram").alias("context")).agg(
            *[F.sum(c).alias(f"{c}_total") for c in CLASSES], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES]
        )
        keyed = rows.withColumn("gram", F.substring("window", ORDER + 1 - n, n)).withColumn("context", _less_last("gram"))
        known = keyed.join(lookup(contexts, sizes.get(n, 0)), "context", "left").join(lookup(grams, sizes.get(n, 0)), "gram", "left")

        def likelihood(kind: str) -> Column:
            total = F.col(f"{kind}_total")
            own = F.greatest(F.coalesce(kind, F.lit(0)) - DISCOUNT, F.lit(0.0)) / total
            shorter = F.when(total > 0, DISCOUNT * F.col(f"{kind}_kinds") / total).otherwise(1.0)
            return F.when(total > 0, own).otherwise(0.0) + shorter * F.col(f"p_{kind}")

        rows = known.select("word", "window", *[likelihood(c).alias(f"p_{c}") for c in CLASSES])
    return rows.groupBy("word").agg(F.sum(F.log(F.col("p_toxic") / F.col("p_ordinary"))).alias("ratio"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``.

    ``labels`` (doc_id, toxic 0 or 1) says which documents to learn from; rows
    with a null are no labels.  A text without a telling word, or without any,
    scores 0.  Repeated rows are each returned, and rows without
    an id are scored like others.
    """
    own = F.col(id_col).cast("bigint").alias("doc_id")
    listed = docs.select(own, F.xxhash64(text_col).alias("digest"), F.array_distinct(plain_words(F.lower(F.col(text_col)))).alias("words"))
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic").dropna().distinct()
    ngrams = stored(count_ngrams(listed.join(lookup(known), "doc_id").select("toxic", "words")), "ngrams")
    vocabulary = stored(listed.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    telling = lookup(stored(word_ratios(vocabulary, ngrams).filter(F.col("ratio") > TELLING), "telling-words"))

    said = listed.select("doc_id", "digest", F.size("words").alias("n"), F.explode("words").alias("word")).join(telling, "word")
    text = ("doc_id", "digest", "n")
    once = said.groupBy(*text, "word").agg(F.max("ratio").alias("ratio"))  # whatever the number of equal rows
    expressions = once.groupBy(*text, F.substring("word", 1, STEM)).agg(F.sum("ratio").alias("ratio"))
    best = expressions.groupBy(F.col("doc_id").alias("of"), F.col("digest").alias("text"), "n").agg(F.max("ratio").alias("best"))
    over = F.col("best") - BY_CHANCE * F.log(F.col("n") + 10) - HALF
    scored = best.select("of", "text", (1 / (1 + F.exp(-SLOPE * over))).alias("score"))
    rows = docs.select(own, F.xxhash64(text_col).alias("digest"))
    both = rows.join(scored, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("text")), "left")
    return both.select("doc_id", F.coalesce("score", F.lit(0.0)).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more."""
    scores = score_toxicity(docs, labels, id_col, text_col)
    toxic = scores.filter(F.col("score") >= limit).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(toxic, id_col, "left_anti").select(*docs.columns)
