"""Character pairs, n-grams, lattices and word graphs on small texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from textloom.operators import text as T

DOCS = ["abab", "aaa", "a:b\\c\r\nd", "ab", "cd", "你好啊", "a😀b", "a,", "x", "::", "", None]


def _docs(spark, texts):
    rows = [(f"id{i:02d}", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "_id string, content string")
    return T.clean_documents(df)


def _as_dict(rows, key_len=2):
    return {tuple(r[:key_len]): r[key_len] for r in rows}


def test_pair_counts_match_hand_counts(spark):
    got = _as_dict(T.pair_counts(_docs(spark, DOCS), "text").collect())
    expected = {
        ("a", "b"): 4,  # twice in abab, once each in a:b\c and ab
        ("b", "a"): 1,
        ("a", "a"): 2,
        ("b", "c"): 1,
        ("c", "d"): 2,
        ("你", "好"): 1,
        ("好", "啊"): 1,
        ("a", "😀"): 1,
        ("😀", "b"): 1,
        ("a", ","): 1,
    }
    assert got == expected
    # Law: weights sum to the total of max(n - 1, 0) over cleaned texts.
    cleaned = [t.replace("\n", "").replace("\r", "").replace(":", "").replace("\\", "") for t in DOCS if t is not None]
    assert sum(got.values()) == sum(max(len(t) - 1, 0) for t in cleaned)


def test_char_pairs_positions(spark):
    rows = T.char_pairs(_docs(spark, ["a😀b", "x", None]), "text").collect()
    assert [(r["_id"], r["pos"], r["src"], r["dst"]) for r in sorted(rows, key=lambda r: r["pos"])] == [
        ("id00", 0, "a", "😀"),
        ("id00", 1, "😀", "b"),
    ]


def test_successor_counts_give_pairs_and_frequencies(spark):
    docs = _docs(spark, DOCS)
    succ = T.successor_counts(docs, "text")
    pairs = _as_dict(succ.filter(F.col("dst").isNotNull()).select("src", "dst", "weight").collect())
    assert pairs == _as_dict(T.pair_counts(docs, "text").collect())
    freq = {r[0]: r[1] for r in succ.groupBy("src").agg(F.sum("weight")).collect()}
    assert freq == {r[0]: r[1] for r in T.char_counts(docs, "text").collect()}


def test_ngram_counts(spark):
    df = spark.createDataFrame([("1", "abcd"), ("2", "aaaa"), ("3", "ab"), ("4", None)], "_id string, content string")
    got = {r["gram"]: (r["n"], r["freq"]) for r in T.ngram_counts(df, "content").collect()}
    assert got == {
        "ab": (2, 2), "bc": (2, 1), "cd": (2, 1), "abc": (3, 1), "bcd": (3, 1),
        "aa": (2, 3), "aaa": (3, 2),
    }


def test_lattice_edges(spark):
    df = spark.createDataFrame([("1", "abcd"), ("2", "aaaa"), ("3", "ab")], "_id string, content string")
    got = _as_dict(T.lattice_edges(df, "content").collect())
    assert got == {("bc", "abc"): 1, ("abc", "cd"): 1, ("cd", "bcd"): 1, ("aa", "aaa"): 2, ("aaa", "aa"): 1}


def test_word_vertices_and_edges(spark):
    df = spark.createDataFrame([("1", "你好啊"), ("2", "你好"), ("3", "ab")], "_id string, content string")
    verts = {r["word"]: (r["id"], r["freq"]) for r in T.word_vertices(df, "content").collect()}
    # "ab" only occurs in a two-character text, so it starts or ends no edge.
    assert verts == {"你好": (2032022909, 2), "好啊": (2290921834, 1)}
    edges = T.bigram_edge_ids(df, "content").collect()
    assert [(r["src"], r["dst"], r["weight"]) for r in edges] == [(2032022909, 2290921834, 1)]


def test_lines_containing(spark):
    lines = spark.createDataFrame([("banana",), ("Apple",), ("",), ("cat",)], "value string")
    assert T.lines_containing(lines, "a").first()["n_lines"] == 2
    assert T.lines_containing(lines, "").first()["n_lines"] == 4


def test_distinct_chars_per_group_is_close(spark):
    rows = [(1, "abcabc"), (1, "xyz"), (2, None), (3, "".join(chr(0x4E00 + i) for i in range(3000)))]
    df = spark.createDataFrame(rows, "article_id long, content string")
    got = {r[0]: r[1] for r in T.distinct_chars_per_group(df, "article_id").collect()}
    assert got[1] == 6 and got[2] == 0
    assert abs(got[3] - 3000) <= 0.05 * 3000


def test_word_labels_invert_ids(spark):
    df = spark.createDataFrame([("1", "你好啊a😀")], "_id string, content string")
    edges = T.bigram_edge_ids(df, "content")
    ids = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    words = sorted(r["word"] for r in T.word_labels(ids).collect())
    assert words == sorted(["你好", "好啊", "啊a", "a😀"])


def test_lattice_and_word_edges_are_counted_by_short_keys(spark):
    df = spark.createDataFrame([("1", "abcd")], "_id string, content string")
    plan = lambda made: made._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan(T.lattice_edges(df, "content"))
    keys = next(line for line in plan(T.word_edges(df, "content")).splitlines() if "Aggregate [" in line).split("], [")[0]
    assert "word" not in keys and "concat" not in keys


def test_many_comments_are_taken_apart_by_many_tasks(spark, scratch, monkeypatch):
    from textloom.plans import common

    monkeypatch.setattr(common, "COMMENTS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("cast(id % 900 as string) AS _id", "'ab' AS content")
    rows.write.parquet(f"{scratch}/comments.parquet")
    docs = common.distinct_comments(spark, scratch, "content")
    assert docs.rdd.getNumPartitions() == 100
    assert docs.count() == 900
