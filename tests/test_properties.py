"""Property tests: random texts against a plain-Python model."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from textloom.operators import text as T

# Made-up texts mixing Latin, CJK, emoji, white space and the deleted characters.
ALPHABET = st.sampled_from(list("ab你好:\\\r\n \t😀,：") + ["A"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=8)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _clean(t: str) -> str:
    return "".join(ch for ch in t if ch not in "\n\r:\\")


def _frame(spark, texts, partitions):
    rows = [(f"id{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "_id string, content string").repartition(partitions)


@SETTINGS
@given(texts=TEXTS, partitions=st.integers(1, 5))
def test_pair_counts_match_a_python_model(spark, texts, partitions):
    docs = T.clean_documents(_frame(spark, texts, partitions))
    got = {(r["src"], r["dst"]): r["weight"] for r in T.pair_counts(docs).collect()}
    expected = Counter()
    for t in texts:
        if t is not None:
            c = _clean(t)
            expected.update(zip(c, c[1:]))
    assert got == dict(expected)
    assert sum(got.values()) == sum(max(len(_clean(t)) - 1, 0) for t in texts if t is not None)


@SETTINGS
@given(texts=TEXTS)
def test_ngram_counts_match_a_python_model(spark, texts):
    got = {r["gram"]: r["freq"] for r in T.ngram_counts(_frame(spark, texts, 2), "content").collect()}
    expected = Counter()
    for t in texts:
        if t is not None:
            expected.update(t[i : i + 2] for i in range(len(t) - 1))
            expected.update(t[i : i + 3] for i in range(len(t) - 2))
    assert got == dict(expected)

