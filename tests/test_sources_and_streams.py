"""Text files, membership files and the streaming jobs with restarts."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from textloom.operators import text as T
from textloom.sources.text_files import pack_lines
from textloom.streaming.assign import read_assignments, start_assign
from textloom.streaming.members import read_member_quarantine, read_members, start_member_import
from textloom.streaming.pair_counts import read_pair_counts, start_pair_counts
from textloom.streaming.sources import table_stream, text_line_stream


def _comment(i, content, day=1):
    ts = dt.datetime(2026, 3, day, 12, 0, 0)
    return (f"{i:024x}", 1, None, content, ts, ts)


def _land(spark, rows, path):
    spark.createDataFrame(
        rows, "_id string, article_id long, user_id long, content string, created_at timestamp, loaded_at timestamp"
    ).coalesce(1).write.parquet(path)


def test_pair_count_stream_survives_restart_and_redelivery(spark, scratch):
    # Made-up comments; the third batch re-delivers comment 1.
    batches = [
        [_comment(1, "abab"), _comment(2, "a:b")],
        [_comment(3, "你好啊", 2), _comment(4, None)],
        [_comment(1, "abab"), _comment(5, "ba", 2)],
    ]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(batches):
        _land(spark, rows, f"{scratch}/landing/b{i}")
        # Each run stops at the end of the available input: a restart.
        start_pair_counts(table_stream(spark, "comments", f"{scratch}/landing/*", 1), out, ckpt).awaitTermination()
    got = {(r["src"], r["dst"]): r["weight"] for r in read_pair_counts(spark, out).collect()}
    every = [r for b in batches for r in b]
    docs = T.clean_documents(T.distinct_documents(spark.createDataFrame(
        every, "_id string, article_id long, user_id long, content string, created_at timestamp, loaded_at timestamp")))
    assert got == {(r["src"], r["dst"]): r["weight"] for r in T.pair_counts(docs).collect()}
    assert got[("a", "b")] == 3


def test_daily_pair_count_stream(spark, scratch):
    rows = [_comment(1, "ab", 1), _comment(2, "ab", 2), _comment(3, "ab", 2)]
    _land(spark, rows, f"{scratch}/landing/b0")
    start_pair_counts(
        table_stream(spark, "comments", f"{scratch}/landing/*"), f"{scratch}/out", f"{scratch}/ckpt", by_day=True
    ).awaitTermination()
    got = {(r["day"].day, r["src"], r["dst"]): r["weight"] for r in read_pair_counts(spark, f"{scratch}/out", True).collect()}
    assert got == {(1, "a", "b"): 1, (2, "a", "b"): 2}


def test_member_import_stream_processes_each_file_once(spark, scratch):
    land = f"{scratch}/landing"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame([("(0,[(a,1), (b,2)])",), ("junk",)], "value string").write.text(f"{land}/f1")
    start_member_import(text_line_stream(spark, f"{land}/*"), out, ckpt).awaitTermination()
    spark.createDataFrame([("(3,[(c,3)]),\r",)], "value string").write.text(f"{land}/f2")
    start_member_import(text_line_stream(spark, f"{land}/*"), out, ckpt).awaitTermination()
    start_member_import(text_line_stream(spark, f"{land}/*"), out, ckpt).awaitTermination()
    got = sorted((r["cluster"], r["id"]) for r in read_members(spark, out).collect())
    assert got == [(0, "a"), (0, "b"), (3, "c")]
    assert [r["value"] for r in read_member_quarantine(spark, out).collect()] == ["junk"]


def test_member_import_takes_many_small_files_packed(spark, scratch):
    # Made-up membership files of one line each, every tenth malformed and one over 20 MB long.
    land, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    names = [f"run-{i:03d}/part é=1" for i in range(200)]
    rows = [("broken\tline\r" if i % 10 == 0 else f"({i},[(a{i},1)]),\r", name) for i, name in enumerate(names)]
    rows.append((f"(7,[({'x' * 21_000_000},1)])", "long"))
    for part in (rows[:80], rows[80:]):
        pack_lines(spark.createDataFrame(part, "value string, source_file string").repartition(2, "source_file"), f"{land}/{len(part)}")
        start_member_import(text_line_stream(spark, f"{land}/*", 1, packed=True), out, ckpt).awaitTermination()
    assert len(glob.glob(f"{land}/*/*.parquet")) == 4
    got = sorted((r["source_file"], r["cluster"], len(r["id"])) for r in read_members(spark, out).collect())
    assert got == [("long", 7, 21_000_000)] + [(n, i, len(f"a{i}")) for i, n in enumerate(names) if i % 10]
    bad = sorted((r["source_file"], r["value"]) for r in read_member_quarantine(spark, out).collect())
    assert bad == [(n, "broken\tline\r") for n in names[::10]]


def test_assign_stream_handles_each_id_once(spark, scratch):
    land = f"{scratch}/landing"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    schema = "_id string, coordinate string"
    spark.createDataFrame([("a", "00"), ("b", "99"), ("x", "9")], schema).coalesce(1).write.parquet(f"{land}/b0")
    centres = [[0.0, 0.0], [9.0, 9.0]]
    start_assign(table_stream(spark, "coordinates", f"{land}/*"), centres, out, ckpt, dims=2).awaitTermination()
    spark.createDataFrame([("a", "00"), ("c", "18")], schema).coalesce(1).write.parquet(f"{land}/b1")
    start_assign(table_stream(spark, "coordinates", f"{land}/*"), centres, out, ckpt, dims=2).awaitTermination()
    got = sorted((r["_id"], r["cluster"], round(r["distance"], 6)) for r in read_assignments(spark, out).collect())
    assert got == [("a", 0, 0.0), ("b", 1, 0.0), ("c", 0, round(65 ** 0.5, 6))]


def test_read_collection_with_explicit_schema(spark, scratch):
    from textloom.sources.tables import SCHEMAS, read_collection

    # Made-up edge documents exported as JSON lines; one count is text.
    spark.createDataFrame(
        [('{"_id": "1", "from": "a", "to": "b", "count": 3}',), ('{"_id": "2", "from": "b", "to": "c", "count": "x"}',)],
        "value string",
    ).write.text(f"{scratch}/docs")
    got = {r["_id"]: r["count"] for r in read_collection(spark, f"{scratch}/docs", SCHEMAS["char_graph"], "json").collect()}
    assert got == {"1": 3, "2": None}


def test_days_are_utc_whatever_the_session_time_zone(spark, scratch):
    from textloom.plans.daily_upsert import batch_pair_counts

    late = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [("0" * 24, 1, None, "ab", late, late)]
    df = spark.createDataFrame(
        rows, "_id string, article_id long, user_id long, content string, created_at timestamp, loaded_at timestamp"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = batch_pair_counts(df).first()
            assert (r["first_day"], r["last_day"]) == (dt.date(2026, 3, 1), dt.date(2026, 3, 1)), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_compacted_pair_counts_read_the_same(spark, scratch):
    from textloom.streaming.pair_counts import compact_pair_counts

    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    batches = [[_comment(1, "abab")], [_comment(2, "ba")], [_comment(3, "abc")]]
    for i, rows in enumerate(batches[:2]):
        _land(spark, rows, f"{scratch}/landing/b{i}")
        start_pair_counts(table_stream(spark, "comments", f"{scratch}/landing/*", 1), out, ckpt).awaitTermination()
    before = sorted(tuple(r) for r in read_pair_counts(spark, out).collect())
    last = compact_pair_counts(spark, out)
    assert last is not None and compact_pair_counts(spark, out) == last
    assert sorted(tuple(r) for r in read_pair_counts(spark, out).collect()) == before
    _land(spark, batches[2], f"{scratch}/landing/b2")
    start_pair_counts(table_stream(spark, "comments", f"{scratch}/landing/*", 1), out, ckpt).awaitTermination()
    got = {(r["src"], r["dst"]): r["weight"] for r in read_pair_counts(spark, out).collect()}
    assert got == {("a", "b"): 3, ("b", "a"): 2, ("b", "c"): 1}
