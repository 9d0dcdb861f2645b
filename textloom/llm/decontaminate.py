"""Benchmark passages in documents, found even where words were replaced.

A seed looks at a run of words through a fixed mask and hashes only the words
that the mask keeps, so that two runs that differ in the others hash alike.
Seeds of all benchmark items are joined with those of all documents.  Around
each hit the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import indexes, plain_words, stored

#: Seeds of benchmark items are first looked up by their hash modulo this,
#: which bounds what is sent to every executor to a few dozen MB.
SLOTS = 1 << 21


def _hashed_words(text: Column) -> Column:
    return F.transform(plain_words(F.lower(text)), lambda w: F.xxhash64(w))


def masks(size: int, share: float) -> list[tuple[int, ...]]:
    """Kept positions of masks that find every passage of ``size`` words of
    which ``share`` are the same, whichever the others are.

    Cut the passage into two blocks more than words may differ: two blocks
    stay whole, and a mask for each distance between them finds these.
    """
    differing = size - max(1, math.ceil(share * size - 1e-9))
    if not differing:
        return [tuple(range(size))]
    block = size // (differing + 2)
    if not block:  # a single word is enough
        return [(0,)]
    return [(*range(block), *range(k * block, (k + 1) * block)) for k in range(1, differing + 2)]


def _seeds(texts: DataFrame, kept: dict[tuple[int, ...], list[int]], window: int | None = None) -> DataFrame:
    """``texts`` (with h, the hashes of a text's words) once for every place
    ``at`` and mask, with the ``seed`` there.  Seeds that reach beyond the end
    are left out and, with a ``window``, masks for passages of other sizes."""
    placed = texts.withColumn("at", F.explode(indexes(F.size("h") - min(max(m) for m in kept))))
    h, at = F.col("h"), F.col("at")
    seeds = []
    for n, (mask, sizes) in enumerate(kept.items()):
        fits = at + max(mask) < F.size("h")
        if window:
            fits = fits & F.least(F.size("h"), F.lit(window)).isin(sizes)
        seeds.append(F.when(fits, F.xxhash64(F.lit(n), *[F.get(h, at + k) for k in mask])))
    return placed.withColumn("seed", F.explode(F.array(*seeds))).filter("seed is not null")


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, n_same, n_item_words): documents that hold a passage
    of a benchmark item (item_id, text), and how many of the item's words
    stand there in place.

    A passage is ``window`` words in a row, or the whole item if it is
    shorter, of which ``share`` or more are the same.  Case and punctuation
    make no difference.  Items without words match nothing, as do null texts.
    """
    items = benchmark.select("item_id", _hashed_words(F.col("text")).alias("h")).filter(F.size("h") > 0)
    items = stored(items, "benchmark-items")
    kept: dict[tuple[int, ...], list[int]] = {}
    for (size,) in items.select(F.least(F.size("h"), F.lit(window))).distinct().collect() or [(window,)]:
        for mask in masks(size, share):
            kept.setdefault(mask, []).append(size)
    known = _seeds(items, kept, window).select("seed", "item_id", F.col("at").alias("item_at"), F.col("h").alias("item"))
    slot = F.pmod("seed", F.lit(SLOTS)).alias("slot")
    slots = known.select(slot).distinct()
    words = docs.select(F.col(id_col).alias("doc_id"), _hashed_words(F.col(text_col)).alias("h"))
    near = _seeds(words, kept).withColumn("slot", F.pmod("seed", F.lit(SLOTS))).join(F.broadcast(slots), "slot", "left_semi")
    # The longest item says how much of a document can matter around a hit.
    reach = items.agg(F.max(F.size("h"))).first()[0] or 0
    start = F.greatest(F.col("at") - reach, F.lit(0))
    near = near.select("doc_id", "seed", "at", start.alias("start"), F.slice("h", start + 1, F.lit(2 * reach)).alias("around"))
    # Where the item's first word would stand; hits that agree in it are one.
    hits = near.join(known, "seed").withColumn("first", F.col("at") - F.col("item_at"))
    hits = hits.dropDuplicates(["doc_id", "item_id", "first"])
    offset = F.col("first") - F.col("start")
    same = F.transform("item", lambda x, k: F.when(offset + k < 0, 0).otherwise((F.get("around", F.greatest(offset + k, F.lit(0))) == x).cast("int")))
    aligned = hits.select("doc_id", "item_id", F.transform(same, lambda x: F.coalesce(x, F.lit(0))).alias("same"))
    size = F.least(F.lit(window), F.size("same"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, x: s + x)
    passage = F.exists(indexes(F.size("same") - size + 1), lambda i: total(F.slice("same", i + 1, size)) >= share * size - 1e-9)
    found = aligned.filter(passage).groupBy("doc_id", "item_id")
    return found.agg(F.max(total(F.col("same"))).alias("n_same"), F.max(F.size("same")).alias("n_item_words"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    held = benchmark_overlaps(docs, benchmark, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(held, id_col, "left_anti").select(*docs.columns)
