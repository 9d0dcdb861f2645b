"""Words of unspaced text: the surroundings that they appear in, and texts cut into them."""

from __future__ import annotations

from collections import Counter
from math import log

import pytest

from textloom.operators.words import freedom, segment
from textloom.plans.common import materialize

# Made-up comments: copies, an overlap, a text that is a word, an emoji outside the first plane, none and empty.
TEXTS = ["你好你好吗", "你好你好吗", "我你好", "你好", "a你好😀", "他们你好你好你好", "ab", "好", "", None]
WORDS = ["你好", "好你", "好你好", "你好你好", "们你", "ab", "吗吗"]


def _expected() -> dict[str, float]:
    out = {}
    for w in WORDS[:5]:
        sides: tuple[Counter, Counter] = Counter(), Counter()
        for t in filter(None, TEXTS):
            for i in range(len(t) - len(w) + 1):
                if t[i : i + len(w)] == w:
                    sides[0][t[i - 1] if i else None] += 1
                    sides[1][t[i + len(w)] if i + len(w) < len(t) else None] += 1
        out[w] = min(-sum(n / s.total() * log(n / s.total()) for n in s.values()) for s in sides)
    return out


def test_freedom_reads_texts_once(spark, scratch, capsys):
    texts = materialize(spark.createDataFrame([(t,) for t in TEXTS], "text string"), f"{scratch}/texts")
    free = freedom(texts, spark.createDataFrame([(w,) for w in WORDS], "word string"))
    assert {r["word"]: r["freedom"] for r in free.collect()} == pytest.approx(_expected(), abs=1e-12)
    capsys.readouterr()
    free.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan parquet") == 1


def test_segment_gathers_places_in_as_many_tasks_as_asked(spark, scratch, capsys):
    # An id that comes with two texts, and none, keep their rows.
    rows = [*((str(i), t) for i, t in enumerate(TEXTS)), ("0", "吗你好"), (None, "你好"), (None, None)]
    docs = materialize(spark.createDataFrame(rows, "_id string, text string"), f"{scratch}/texts")
    bonds = materialize(spark.createDataFrame([("你", "好"), ("好", "吗")], "src string, dst string"), f"{scratch}/bonds")
    cut = segment(docs, bonds, 5)

    def words(text: str | None) -> list[str] | None:
        marked = "".join(a + ("" if a + b in ("你好", "好吗") else "|") for a, b in zip(text or "", (text or "")[1:] + " "))
        return None if text is None else marked.removesuffix("|").split("|") if text else []

    got = [(r["_id"], r["words"]) for r in cut.collect()]
    assert sorted(got, key=str) == sorted(((i, words(t)) for i, t in rows), key=str)
    capsys.readouterr()
    cut.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1 and ", 5), REPARTITION_BY_NUM" in plan
