"""Rows with repeated ids and columns with unlucky names, in the operators
that hand documents on, and the whole pipeline on a small table."""

from __future__ import annotations

import os
import random

import pytest

from textloom.llm import simhash, suffix_dedup

ODD_NAMES = "doc_id bigint, text string, repeated string, row_key bigint, digest string, `row` int, component string"


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, f"r{i}", i, "d", 7, None) for i, t in rows], ODD_NAMES)


def test_different_texts_with_one_id_all_stay(spark):
    rng = random.Random(3)
    a, b, c = (prose(rng, 90) for _ in range(3))
    docs = table(spark, [(1, a), (1, b), (2, c), (2, c), (3, b), (None, a), (4, None), (4, "")])
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "", r.repeated, r.row_key, r.digest, r["row"]) for r in kept.collect())
    assert [f[:2] for f in found] == sorted([(0, a), (1, a), (1, b), (2, c), (4, "")])
    assert all(f[2:] == (f"r{f[0] or None}", f[0] or None, "d", 7) for f in found)


def test_passages_are_cut_from_each_text_of_an_id(spark):
    rng = random.Random(5)
    shared, own, other = prose(rng, 60), prose(rng, 80), prose(rng, 70)
    docs = table(spark, [(1, shared), (2, f"{own} {shared}"), (2, f"{shared} {other}"), (2, own), (2, None), (None, shared)])
    cut = suffix_dedup.without_repeats(docs)
    assert cut.columns == docs.columns
    texts = sorted((r.doc_id or 0, (r.text or "").strip(), r.repeated) for r in cut.collect())
    assert texts == sorted([(0, shared, "rNone"), (1, shared, "r1"), (2, own, "r2"), (2, other, "r2"), (2, own, "r2"), (2, "", "r2")])


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary files")
def test_pipeline_keeps_clean_documents_once(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(9)  # made-up insults: forms of "zworg"
    clean = [prose(rng, 120) for _ in range(60)]
    toxic = [f"{prose(rng, 60)} zworgka zworgmi zworgka" for _ in range(60)]
    leaked, passage = prose(rng, 30), prose(rng, 70)
    texts = [*clean, *toxic, clean[0], f"{prose(rng, 50)} {leaked} {prose(rng, 50)}", f"{prose(rng, 90)} {passage}", f"{passage} {prose(rng, 90)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 60)) for i in range(0, 120, 2)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(60), 122, 123}
    assert found[123] < 0.8 * found[122]
