"""Passages that documents share, found as equal runs of words.

Every run of ``PASSAGE`` words is hashed.  For each, the smallest document id
that has it is looked up, so a word counts as repeated only where it stands in
a run that a document with a smaller id has as a whole.  Runs meet by the
smallest hash of a shorter run within them, which neighbours mostly have in
common.  Shorter runs that a single document has are left out first, and with
them most passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import stored

#: Words of a shared passage, at least.
PASSAGE = 50
#: Words of the shorter runs, and how many of them a passage holds.
RUN = 12
SPREAD = PASSAGE - RUN + 1
WHITE = r"[ \t-\r]+"
WORD = re.compile(r"[^ \t-\r]+")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's begin and end."""
    lists = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), WHITE)
    flat, starts = lists.values, lists.offsets.to_numpy()
    codes = flat.dictionary_encode()
    hashed = pd.util.hash_array(codes.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(full)])
    return hashed[codes.indices.to_numpy()][full], kept[starts]


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of RUN words, from those of the words."""
    out = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for k in range(RUN):
        out = (out ^ words[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _least(runs: np.ndarray) -> np.ndarray:
    """The smallest of each SPREAD neighbours."""
    # From windows of doubling length.
    width, least = 1, runs
    while 2 * width <= SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    size = len(runs) - SPREAD + 1
    return np.minimum(least[:size], least[SPREAD - width :][:size])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all runs of PASSAGE words: a row for neighbours with the
    same smallest shorter run, with the place of the first."""
    for whole in batches:
        for part in (whole.slice(k, 200) for k in range(0, len(whole), 200)):
            words, starts = _word_hashes(part.column("text"))
            if len(words) < PASSAGE:
                continue
            runs = run_hashes(words)
            least = _least(runs)
            # Shorter runs that together cover all words of a passage.
            hashes = np.zeros(len(least), np.uint64)
            for k in (*range(0, SPREAD - 1, RUN), SPREAD - 1):
                hashes = (hashes ^ runs[k : k + len(least)]) * np.uint64(0x9E3779B97F4A7C15)
                hashes ^= hashes >> np.uint64(29)
            text = np.repeat(np.arange(len(part)), np.diff(starts))
            at = np.flatnonzero(text[: len(least)] == text[PASSAGE - 1 :])
            if not len(at):
                continue
            text, least = text[at], least[at]
            first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (least[1:] != least[:-1])]))
            ends = pa.array(np.append(first, len(at)), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(hashes[at].view(np.int64)))
            own = [part.column(c).take(pa.array(text[first])) for c in ("doc_id", "digest")]
            columns = [*own, pa.array(at[first] - starts[text[first]]), pa.array(least[first].view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "first", "run", "passages"])


def _merged(places: str) -> Column:
    """Spans of the passages at these sorted places, with those that touch made one."""
    begins = F.filter(places, lambda x, k: (k == 0) | (x - F.get(places, k - 1) > PASSAGE))
    lasts = F.filter(places, lambda x, k: (k == F.size(places) - 1) | (F.get(places, k + 1) - x > PASSAGE))
    return F.zip_with(begins, lasts, lambda a, b: F.struct(a.alias("first"), (b + PASSAGE).alias("end")))


def _passages_met(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, digest, shared, repeated): what :func:`shared_passages` finds,
    with a digest that tells the texts of rows with one id apart."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    passages = texts.filter("doc_id is not null").mapInArrow(_passages, "doc_id bigint, digest bigint, first bigint, run bigint, passages array<bigint>")

    # Aggregates instead of windows: a passage that most documents have is
    # folded in every task first, and its rows stay spread over the join's tasks.
    def met(rows: DataFrame, *keys: str) -> DataFrame:
        """Keys that several documents have, with the smallest id of these."""
        ends = rows.groupBy(*keys).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
        return ends.filter("owner != other").drop("other")

    runs = stored(met(passages, "run").select("run"), "shared-runs")
    near = stored(passages.join(runs, "run", "left_semi"), "passages")
    single = near.select("doc_id", "digest", "run", "first", F.posexplode("passages").alias("k", "passage"))
    single = single.select("doc_id", "digest", "run", (F.col("first") + F.col("k")).alias("at"), "passage")
    # Stored, so that the join deals both sides out anew and can split a common passage.
    owners = stored(met(single, "run", "passage"), "passage-owners")
    found = single.join(owners, ["run", "passage"])
    places = found.groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_set("at")).alias("s"), F.sort_array(F.collect_set(F.when(F.col("doc_id") != F.col("owner"), F.col("at")))).alias("r")
    )
    return places.select("doc_id", "digest", _merged("s").alias("shared"), _merged("r").alias("repeated"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, shared, repeated) for each document that has a passage of at
    least PASSAGE words in common with another.

    ``shared`` holds the places of all such passages, as the numbers of their
    first word and of the word after the last.  ``repeated`` holds those that
    a document with a smaller id has too, as far as it has them.  Words are
    what stands between white space.  Texts without words share nothing, nor
    does a row without an id.  Rows that share an id are one document, so they
    share nothing with each other; each of their different texts has a row.
    """
    return _passages_met(docs, id_col, text_col).drop("digest")


def cut_words(text: str | None, spans) -> str | None:
    """``text`` without the words in ``spans``; all else stays as it is."""
    if spans is None or not len(spans):
        return text
    bounds = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for span in spans:
        out.append(text[at : bounds[span["first"]][0]])
        at = bounds[span["end"]][0] if span["end"] < len(bounds) else len(text)
    return "".join(out) + text[at:]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every shared passage left only in the document with the
    smallest id that has it.  A document of which nothing is left has an empty
    text; no row is dropped, and other columns are kept as they are.  Rows that
    share an id are one document: each of its texts is cut where another
    document with a smaller id has the passage."""
    repeated = _passages_met(docs, id_col, text_col).filter(F.size("repeated") > 0).select("doc_id", "digest", "repeated")
    # All columns of a row travel as one, so that none can clash with the keys.
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("digest"))
    both = packed.join(repeated, ["doc_id", "digest"], "left")
    # Only texts that change leave the JVM.
    cut = F.udf(cut_words, "string", useArrow=True)(F.col("row").getField(text_col), "repeated")
    columns = [(cut if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns]
    return both.filter("repeated is null").select("row.*").unionByName(both.filter("repeated is not null").select(*columns))
