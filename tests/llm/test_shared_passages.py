"""Shared passages and groups of near copies against brute force."""

from __future__ import annotations

import random

from textloom.llm import simhash, suffix_dedup
from textloom.llm.suffix_dedup import PASSAGE


def covered(docs: dict[int, list[str]], i: int, earlier: bool) -> set[int]:
    """Places of document i's words in passages that another document has."""
    others = {tuple(w[k : k + PASSAGE]) for j, w in docs.items() if (j < i if earlier else j != i) for k in range(len(w) - PASSAGE + 1)}
    words = docs[i]
    return {k + d for k in range(len(words) - PASSAGE + 1) if tuple(words[k : k + PASSAGE]) in others for d in range(PASSAGE)}


def places(spans) -> set[int]:
    return {k for s in spans for k in range(s["first"], s["end"])}


def test_shared_passages_match_brute_force(spark):
    """Made-up texts, cut from a few long ones: one passage is in most of them."""
    rng = random.Random(21)
    sources = [[f"w{rng.randrange(300)}" for _ in range(260)] for _ in range(3)]
    common = [f"c{rng.randrange(50)}" for _ in range(64)]
    docs = {}
    for i in range(90):
        words = []
        for _ in range(3):
            start = rng.randrange(200)
            words += rng.choice(sources)[start : start + rng.randrange(20, 110)] + [f"own{i}"]
        docs[i] = words + (common[rng.randrange(8) :] if i % 3 else [])
    docs[90] = ["la"] * 200
    docs[91] = ["la"] * 49
    docs[92] = ["la"] * 70
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id bigint, text string")
    found = {r.doc_id: r for r in suffix_dedup.shared_passages(table).collect()}
    for i in docs:
        shared, repeated = (places(found[i][c]) if i in found else set() for c in ("shared", "repeated"))
        assert shared == covered(docs, i, earlier=False)
        assert repeated == covered(docs, i, earlier=True)


def test_fingerprints_in_one_cell_are_linked_across_tiles(spark):
    """All fingerprints have one bit set in each quarter, so they share a cell.
    Two groups differ in eight bits; within each, chains of links reach all."""
    low = {1 << a | 1 << (16 + b) | 1 << 32 | 1 << 48 for a in range(8) for b in range(8)}
    high = {p << 8 for p in low}
    table = spark.createDataFrame([(p,) for p in low | high], "fp bigint")
    root = {p: p for p in low | high}

    def find(x):
        return x if root[x] == x else find(root[x])

    for u, v in simhash.fingerprint_links(table, 2, tile_rows=8).collect():
        root[find(u)] = find(v)
    assert len({find(p) for p in low}) == len({find(p) for p in high}) == 1
    assert len({find(p) for p in root}) == 2
