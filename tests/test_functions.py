"""Column expressions: cleaning, code points, numeric text, word ids."""

from __future__ import annotations

from textloom.functions import (
    clean_text,
    code_points,
    digit_vector,
    first_char,
    is_blank,
    is_digit_string,
    parse_count,
)


def test_clean_text_deletes_only_breaks_colons_backslashes(spark):
    df = spark.createDataFrame([("a:b\\c\r\nd",), ("x\tY：😀",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["abcd", "x\tY：😀", "", None]
    twice = [r[0] for r in df.select(clean_text(clean_text("s"))).collect()]
    assert twice == got


def test_code_points_split_by_code_point(spark):
    df = spark.createDataFrame([("a😀b",), ("",), (None,), ("你好",)], "s string")
    got = [r[0] for r in df.select(code_points("s")).collect()]
    assert got == [["a", "😀", "b"], [], None, ["你", "好"]]
    firsts = [r[0] for r in df.select(first_char("s")).collect()]
    assert firsts == ["a", "", None, "你"]


def test_parse_count_accepts_only_plain_non_negative_integers(spark):
    # Made-up count texts, most of them deliberately malformed.
    values = [" 12 ", "007", "12.0", "-3", "１２", "n/a", "NaN", "", None, "9223372036854775807",
              "9223372036854775808", "00000000000000000000042", "1 2"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_count("s")).collect()]
    assert got == [12, 7, None, None, None, None, None, None, None, 9223372036854775807, None, 42, None]


def test_digit_strings_and_vectors(spark):
    df = spark.createDataFrame([("0912",), ("091",), ("09a2",), ("０912",), (" 912",), (None,)], "s string")
    ok = [r[0] for r in df.select(is_digit_string("s", 4)).collect()]
    assert ok == [True, False, False, False, False, False]
    vec = df.filter(is_digit_string("s", 4)).select(digit_vector("s", 4)).first()[0]
    assert vec == [0.0, 9.0, 1.0, 2.0]


def test_blank_detection(spark):
    df = spark.createDataFrame([("",), (" \t\r\n",), ("　 ",), ("a",), (" a ",)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, True, False, False]
