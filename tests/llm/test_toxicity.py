"""N-gram counts and likelihoods against plain Python, and both ways to look them up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from textloom.llm import toxicity as T


def texts(rng):
    """Made-up words of many characters, some in toxic texts only."""
    letters = [chr(c) for c in (*range(97, 123), *range(0x4E00, 0x4E40), 0x1F600)]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(400)]
    return [(rng.sample(words, 12), rng.randrange(2)) for _ in range(150)]


def plain_model(rows):
    """{gram: [ordinary, toxic]} with continuation counts below the longest."""
    counts = defaultdict(lambda: [0, 0])
    for words, toxic in rows:
        for w in words:
            padded = "\0" * 4 + w + "\0"
            for i in range(len(w) + 1):
                counts[padded[i : i + 5]][toxic] += 1
    model, longer = dict(counts), dict(counts)
    for _ in range(4):
        shorter = defaultdict(lambda: [0, 0])
        for gram, seen in longer.items():
            for c in (0, 1):
                shorter[gram[1:]][c] += seen[c] > 0
        model |= shorter
        longer = dict(shorter)
    return {g: [sum(c)] * 2 if len(g) <= 2 else list(c) for g, c in model.items()}


def plain_ratio(model, followers, word):
    total, padded = 0.0, "\0" * 4 + word + "\0"
    for i in range(len(word) + 1):
        p = [1e-3, 1e-3]
        for n in range(1, 6):
            gram = padded[i + 5 - n : i + 5]
            for c in (0, 1):
                seen = [f[c] for f in followers[gram[:-1], n]]
                if sum(seen):
                    p[c] = (max(model.get(gram, (0, 0))[c] - 0.75, 0) + 0.75 * sum(s > 0 for s in seen) * p[c]) / sum(seen)
        total += math.log(p[1] / p[0])
    return total


def test_counts_and_likelihoods(spark):
    rng = random.Random(12)
    rows = texts(rng)
    ngrams = T.count_ngrams(spark.createDataFrame(rows, "words array<string>, toxic int")).persist()
    model = plain_model(rows)
    assert {r.gram: [r.ordinary, r.toxic] for r in ngrams.collect()} == model
    followers = defaultdict(list)
    for gram, counts in model.items():
        followers[gram[:-1], len(gram)].append(counts)
    words = sorted({w for ws, _ in rows for w in ws} | {w[::-1] for w in rows[0][0]} | {"new", "新"})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for way in (T.word_ratios, T.joined_ratios):
        found = dict(way(table, ngrams).collect())
        assert Counter(found) and set(found) == set(words)
        for w in words:
            assert found[w] == pytest.approx(plain_ratio(model, followers, w), abs=1e-9)
