"""Text statistics against plain Python, and outliers of small groups."""

from __future__ import annotations

import random
import re

from textloom.llm import text_outliers

DOCS = "doc_id bigint, text string, lang string, source string, far string"


def counts(text):
    """The statistics of one text, run by run and line by line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {r for r in runs if runs.count(r) > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python(spark):
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a b c", "a a a a", "x y 😀 #\n\nx y 😀 #\r\n"]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "#", "é"]) for _ in range(rng.randint(1, 400))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None, None, "") for i, t in enumerate(texts)], DOCS)
    got = text_outliers.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: counts(t) for i, t in enumerate(texts)}


def test_junk_of_small_groups_is_judged_by_wider_ones(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(60, 300)))
    junk = lambda: " ".join("#%$|" + w for w in prose().split())
    rows = [(i, prose(), "en", "large", "") for i in range(200)]
    # A small source of a large language, a small language, and neither known.
    rows += [(300, prose(), "en", "small", ""), (301, junk(), "en", "small", ""), (302, prose(), "fr", "small", ""), (303, junk(), "fr", "small", "")]
    rows += [(304, prose(), None, None, ""), (305, junk(), None, None, ""), (305, junk(), None, None, "")]
    found = text_outliers.judge_text_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {301, 303, 305}
