"""Stretches of words that repeat with a fixed period, as stuck loops of a
generator or a template filled in again and again.

Each text gets a dictionary of basic factors: a name for the ``2^k`` words at
every place, equal where the words are, made from two names of half the
length.  In a stretch with period ``q`` that holds three periods or more, some
factor of at least half of ``q`` words stands once in every period, so the gap
to its next place is ``q`` and at most twice its length.  Chains of equal gaps
therefore propose the period of every run.  Each proposal is extended as far
as its period holds, and proposals that end up as the same stretch are one
run, whose period is the smallest.  Places whose factor stands only once in
its text are left out of the longer factors, so ordinary prose is done after a
few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: A place of a run has this many equal neighbours one period on, on one side
#: at least: a run of period q has max(24 - q, 2 * q) >= 16 such places.
NEIGHBOURS = 8
#: Texts handled at once, for bounded memory.
PIECE_ROWS = 200
WHITE = r"[ \t-\r]+"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def proposed_periods(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, periods) that hold at least one for every run.

    ``words`` has a number for each word of all texts, ``text`` the text that
    it is in, ascending.
    """
    size, length = len(words), 1
    places, found = np.arange(size), []
    key = text * (int(words.max(initial=0)) + 1) + words
    while len(places):
        order = np.argsort(key, kind="stable")
        at, key = places[order], key[order]
        same = key[1:] == key[:-1]
        gap = np.where(same, np.diff(at), 0)
        near = (gap > (length if length > 1 else 0)) & (gap <= 2 * length)
        near[1:] &= gap[1:] != gap[:-1]  # the first of a chain speaks for it
        found.append((at[:-1][near], gap[near]))
        again = np.append(same, False) | np.append(False, same)
        name = np.full(size, -1)
        name[at[again]] = np.cumsum(np.append(True, ~same))[again]
        places = np.flatnonzero(name[: max(0, size - length)] >= 0)
        places = places[(name[places + length] >= 0) & (text[places] == text[places + length])]
        key = name[places] * (size + 1) + name[places + length]
        length *= 2
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2
    return joined[0], joined[1]


def _hopeful(words: np.ndarray, text: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The proposals with enough equal neighbours for a run, one for each
    period and row of neighbouring places."""
    kept = np.zeros(len(at), bool)
    for side in (range(NEIGHBOURS), range(-1, -NEIGHBOURS - 1, -1)):
        equal = np.ones(len(at), bool)
        for k in side:
            within = (at + k >= 0) & (at + k + period < len(words))
            a, b = np.where(within, at + k, 0), np.where(within, at + k + period, 0)
            equal &= within & (words[a] == words[b]) & (text[a] == text[at]) & (text[b] == text[at])
        kept |= equal
    at, period = at[kept], period[kept]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    alone = np.append(True, (period[1:] != period[:-1]) | (at[1:] - at[:-1] > 1))[: len(at)]
    return at[alone], period[alone]


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    at, step = 0, 64
    while at < len(a):
        if len(differ := np.flatnonzero(a[at : at + step] != b[at : at + step])):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(a)


def find_runs(words: np.ndarray, starts: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For each text its runs as (start, length, period), by start and period.

    ``words`` has a number for each word of all texts, ``starts`` where each
    text begins, and the end.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    runs: dict[tuple[int, int, int], int] = {}
    reached = (0, 0)  # period and end of the last stretch: later places in it say the same
    for p, q in zip(*(x.tolist() for x in _hopeful(words, text, *proposed_periods(words, text))), strict=True):
        if reached[0] == q and p < reached[1]:
            continue
        k = int(text[p])
        low, high = int(starts[k]), int(starts[k + 1])
        right = _equal_words(words[p : high - q], words[p + q : high])
        left = _equal_words(words[low:p][::-1], words[low + q : p + q][::-1])
        reached = (q, p + right)
        if left + right + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
            stretch = (k, p - left - low, left + right + q)
            runs[stretch] = min(q, runs.get(stretch, q))
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(starts) - 1)]
    for (k, start, length), q in sorted(runs.items(), key=lambda r: (r[0][:2], r[1])):
        out[k].append((start, length, q))
    return out


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for part in (whole.slice(k, PIECE_ROWS) for k in range(0, len(whole), PIECE_ROWS)):
            lists = pc.split_pattern_regex(pc.fill_null(part.column("text"), "").cast(pa.large_string()), WHITE)
            offsets = lists.offsets.to_numpy()
            flat = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
            full = pc.not_equal(flat, "")
            flat = flat.filter(full)
            starts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[offsets - offsets[0]]
            runs = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), starts)
            kept = np.ones(len(flat), bool)
            for begin, found in zip(starts.tolist(), runs):
                for start, length, period in found:
                    kept[begin + start + period : begin + start + length] = False
            ends = np.concatenate([[0], np.cumsum(kept)])[starts]
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(kept)))
            texts = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
            named = [[{"start": s, "length": n, "period": q} for s, n, q in found] for found in runs]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(named, RUNS), texts], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    A run is a stretch of at least LEAST_WORDS words and LEAST_PERIODS periods
    in which words one period apart are equal, and that no neighbouring word
    extends.  ``runs`` has the number of its first word, its length and its
    smallest period, by start, then period.  ``collapsed`` is the text with
    only the first period of every run, its words joined by one space.  Words
    are what stands between white space.  A null or empty text has no runs and
    collapses to an empty one.  Repeated rows are each returned, as are rows
    without an id; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_collapsed, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def _strongest(runs: Column) -> Column:
    """The run with the most periods, the first of equal ones; compared as
    whole numbers, since a quotient is not exact."""
    return F.reduce(
        F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: how many runs it has, the one with the most
    periods, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, id_col, text_col).withColumn("best", _strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
