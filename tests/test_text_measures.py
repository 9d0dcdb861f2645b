"""Measures of texts, with few and with many different pairs."""

from __future__ import annotations

from collections import Counter

import pytest

from textloom.operators import lookup
from textloom.operators.text import successor_counts
from textloom.operators.text_measures import MEASURES, text_measures
from textloom.plans.common import materialize

# Made-up comments: copies, a single character, an emoji outside the first plane, none and empty.
TEXTS = ["abab", "abab", "a", "你好你 a1", "ab😀😀", "zyxw", "", None]


def _expected() -> dict[str, tuple]:
    texts = [t for t in TEXTS if t]
    chars = Counter(c for t in texts for c in t)
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    out = {}
    for i, t in enumerate(TEXTS):
        if t:
            n, own = len(t), Counter(t)
            han = sum("一" <= c <= "鿿" for c in t)
            latin = sum(c.isascii() and c.isalnum() for c in t)
            met = sum(pairs[p] for p in zip(t, t[1:])) / (n - 1) if n > 1 else 0.0
            shares = [len(own) / n, han / n, latin / n, max(own.values()) / n]
            out[str(i)] = (float(n), *shares, float(TEXTS.count(t)), sum(chars[c] for c in t) / n, met)
    return out


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 5])
def test_text_measures_shuffle_no_text(spark, scratch, monkeypatch, capsys, broadcast_rows):
    # With room for five rows, the rarer pairs are looked up by a join of their own.
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "_id string, text string")
    docs = materialize(docs, f"{scratch}/texts")
    successors = materialize(successor_counts(docs), f"{scratch}/successors")
    measured = text_measures(docs, successors, lambda df, name: materialize(df, f"{scratch}/{name}"))
    assert {r["_id"]: tuple(r[m] for m in MEASURES) for r in measured.collect()} == _expected()
    measured.explain()
    assert "REPARTITION" not in capsys.readouterr().out
