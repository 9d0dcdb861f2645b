"""The operators on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import itertools
import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textloom.llm import bpe, chat_format, decontaminate, html_extract, license_scan, simhash, suffix_dedup, text_outliers, toxicity, url_filter
from textloom.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, fingerprint string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, a shared passage, and rows with nulls and repeats."""
    rng = random.Random(7)
    texts = [prose(rng, 120) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", prose(rng, 40) + " " + " ".join(texts[2].split()[20:90]), "", " \n ", None, "one", "la " * 3000]
    rows = [(i, t, "en", "a", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None), rows[5]], DOCS)


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert simhash.simhash_groups(none).count() == 0
    assert suffix_dedup.without_repeats(none).count() == 0
    assert decontaminate.without_benchmark_passages(none, items).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert text_outliers.judge_text_quality(none).count() == 0
    assert toxicity.without_toxic(none, labels).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (300, 300), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect())
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100), 300: 300}


def test_tiled_comparison_loses_no_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40).astype(np.int64)
    near = np.array([b ^ np.int64(sum(1 << int(k) for k in rng.choice(62, rng.integers(1, 5), False))) for b in base])
    prints = sorted({*base.tolist(), *near.tolist(), 0, -1})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 3, tile_rows=2)
    root = {p: p for p in prints}

    def find(x):
        return x if root[x] == x else find(root[x])

    for u, v in links.collect():
        root[find(u)] = find(v)
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                assert find(a) == find(b)


def test_first_of_each_group_stays(docs):
    kept = simhash.first_of_each_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and 30 not in ids and None in ids and {0, 1, 2, 36} <= set(ids)
    assert len({33, 34, 35} & set(ids)) == 1  # texts without words are copies


def test_one_row_of_a_group_stays_where_rows_share_an_id(spark):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (4, c), (4, a), (5, d), (None, d), (None, d)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (3, b), (4, c), (5, d), (0, d), (0, d)])


def test_shared_passages_are_cut_once(docs):
    found = {r.doc_id: r for r in suffix_dedup.shared_passages(docs).collect()}
    assert [tuple(s) for s in found[32].repeated] == [(40, 110)] and not found[2].repeated
    texts = {r.doc_id: r.text for r in suffix_dedup.without_repeats(docs).collect()}
    assert len(texts[32].split()) == 40 and len(texts[2].split()) == 120 and texts[35] is None
    assert texts[30] == "" and texts[31] == "end"


def test_every_word_of_a_passage_shared_to_different_extents_survives(spark):
    rng = random.Random(11)
    for start in range(0, 60, 3):
        common, more = prose(rng, 70), prose(rng, 60)
        ends = [f"end{k} {prose(rng, 59)}" for k in range(3)]
        texts = [f"{prose(rng, 19)} start {common} {ends[0]}", f"{common} {more} {ends[1]}", f"{prose(rng, 9)} {common} {more} {ends[2]}"]
        rows = [(start + k, t) for k, t in enumerate(texts)]
        triples = rows if not start else triples + rows
    cut = {r.doc_id: r.text.split() for r in suffix_dedup.without_repeats(spark.createDataFrame(triples, "doc_id bigint, text string")).collect()}
    for start in range(0, 60, 3):
        whole = [triples[start + k][1].split() for k in range(3)]
        assert cut[start] == whole[0]
        assert cut[start + 1] == whole[1][70:]
        assert cut[start + 2] == whole[2][:9] + whole[2][-60:]


def test_benchmark_passages_with_replaced_words_are_found(spark, docs):
    words = docs.filter("doc_id = 4").first().text.split()[30:60]
    words[9] = words[21] = "other"
    items = spark.createDataFrame([(1, " ".join(words).upper()), (2, "too short"), (3, None), (None, "")], "item_id bigint, text string")
    assert [tuple(r)[:2] for r in decontaminate.benchmark_overlaps(docs, items).collect()] == [(4, 1)]
    assert decontaminate.without_benchmark_passages(docs, items).count() == docs.count() - 1


def test_benchmark_passages_are_found_wherever_words_differ(spark):
    items, rows = [], []
    for size in range(1, 14):
        words = [f"w{size}x{k}" for k in range(size)]
        items.append((size, " ".join(words)))
        most = size - -(-size * 4 // 5)
        for count in (most, most + 1):
            for places in itertools.combinations(range(size), count):
                text = " ".join("other" if k in places else w for k, w in enumerate(words))
                rows.append((len(rows), f"before {text} after", size if count == most else None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item bigint")
    found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, item) for i, _, item in rows if item}


def test_junk_is_an_outlier_and_prose_is_not(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(60, 300)), "en", "a", "") for i in range(200)]
    rows += [(500, " ".join("#%$|" + w for w in prose(rng, 100).split()), "en", "a", ""), (501, None, None, None, None)]
    kept = {r.doc_id: r.kept for r in text_outliers.judge_text_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept.pop(500) and not kept.pop(501) and all(kept.values())


def test_insults_are_learned_in_unseen_forms(spark):
    rng = random.Random(5)  # made-up insults: forms of "zworg"
    rows = [(i, prose(rng, 60) + (f" zworg{prose(rng, 1)} zworg{prose(rng, 1)}" if i % 4 == 0 else ""), "en", "a", "") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, "", "en", "a", ""), (901, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    right = sum((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 95 and scores[900] == scores[901] < 0.1


def test_licence_phrases_and_templates(spark):
    texts = ["x\nReleased under the MIT license.", "cc by nc cc-by-nc", "General Public License, version 3: this work is licensed under GNU", None, "mit"]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.scan_licenses(docs).collect()}
    assert found[0] == (6, 1, 2, 2, "mit", "mit") and found[1] == (6, 2, 0, 3, "cc-by-nc", "cc-by-nc")
    assert found[2][4:] == ("", "gpl-3") and found[3] == (0, 0, None, None, "", "") and found[4][5] == ""


def test_licence_notices_are_found_across_line_breaks(spark):
    noted = [(label, textwrap.fill(notice, width, initial_indent=" * ", subsequent_indent=" * ")) for label, notice in license_scan.TEMPLATES for width in (30, 50, 76)]
    docs = spark.createDataFrame([(i, f"Some words\nbefore it\n{t}\nand after") for i, (_, t) in enumerate(noted)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert all(label in found[i].labels.split(",") and found[i].score == 1 for i, (label, _) in enumerate(noted))


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    rules = [url_filter.Rule("block", "bad.org"), url_filter.Rule("allow", "good.org")]
    urls = ["http://bad.org/a", "http://x.net/1", "http://y.net/#top", "http://z.net/q", "nothing", None, "http://WWW.bad.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    links = [("http://x.net/1", "http://bad.org/a"), ("http://z.net/q", "http://x.net/2"), ("http://x.net/2", "http://bad.org/b")]
    links += [("https://y.net", "http://bad.org/c"), ("http://good.org/", "http://y.net/"), (None, "http://bad.org/a")]
    found = url_filter.filter_urls(pages, rules, spark.createDataFrame(links, "source string, target string"))
    assert [r.verdict for r in found.orderBy("page_id").collect()] == ["block", "block", "allow", "block", "allow", "allow", "block"]
    html = '<link href="/c" rel="canonical"><meta http-equiv="refresh" content="0; url=d">'
    page = spark.createDataFrame([("http://a.b/x/y?z", html), (None, html), ("http://a.b", None)], "url string, html string")
    assert {r.target for r in url_filter.page_links(page).collect()} == {"http://a.b/c", "http://a.b/x/d"}


def test_preference_records(spark):
    turns = "pair_id bigint, turn bigint, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi")]  # made-up chat turns
    good = spark.createDataFrame([*start, (1, 1, "assistant", "Hello!"), (2, 0, "user", None), (None, 0, "user", "x")], turns)
    bad = spark.createDataFrame([*start, (1, 1, "assistant", "Go"), (2, 0, "user", None), (3, 0, "user", "y")], turns)
    one, two = chat_format.preference_records(good, bad).orderBy("pair_id").collect()
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n" and one.n_common == 1
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["Hello!"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["Go"]
    assert (two.n_common, two.chosen, two.rejected) == (1, "", "")


def test_main_text_of_a_page():
    tree = html_extract.grow(*html_extract.labelled_blocks())
    page = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Big &amp; small</h1><p>First
      <b>line<br>goes on.<p>Second one.</p><div class="comments"><p>Nice post</p></div></article><aside>More</aside><footer>(c)</footer>"""
    assert html_extract.main_text(page, tree) == "Big & small\n\nFirst line goes on.\n\nSecond one."
    assert html_extract.main_text(None, tree) == html_extract.main_text("<p", tree) == ""


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary files")
def test_tokens_are_those_of_the_merges(spark, docs):
    reference = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(2)
    texts = ["".join(rng.choice("aaeirrnst'sdl 12.,!<|>éß\n\tİſ́日本😀") for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["a<|endoftext|>'s <|startoftext|>", "ciónrrrrra", "h" * 500, "", None]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in bpe.encode_documents(made, TOKENIZER).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encoding_digests(docs, TOKENIZER).filter(F.col("n_tokens") > 0).count() == docs.count() - 3
