"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from textloom.llm.periodic_runs import collapse_runs, find_runs, run_digests


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, from the stretches in which words q apart are equal."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_texts() -> list[list[str]]:
    """Made-up texts: few different words, loops of loops, and plain ones."""
    rng = random.Random(6)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 400, (["a", "a", "b"] * 9 + ["c"]) * 4]
    for n in range(150):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 90))]
        for _ in range(rng.randint(0, 3)):
            piece = words[rng.randrange(len(words)) :][: rng.randint(1, 40)]
            words = words[: rng.randrange(len(words) + 1)] + piece * rng.randint(2, 9) + words[: rng.randint(0, 30)]
        texts.append(words)
    return texts


def test_runs_are_those_of_a_full_search():
    texts = made_texts()
    numbers = np.array([ord(w) for t in texts for w in t], np.int64)
    starts = np.cumsum([0, *map(len, texts)])
    expected = [all_runs(t) for t in texts]
    assert find_runs(numbers, starts) == expected and sum(map(len, expected)) > 100


def test_only_the_first_period_stays(spark):
    texts = [" ".join(t) for t in made_texts()]
    rows = [*enumerate(texts), (None, "x  y"), (900, None), (900, None), (901, " \n\t")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = all_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert found[None].collapsed == "x y" and found[900].collapsed == found[901].collapsed == ""
    assert collapse_runs(docs).count() == len(rows) and collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in run_digests(docs).collect():
        runs = all_runs(texts[r.doc_id])
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
