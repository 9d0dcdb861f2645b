"""Text expressions.

A character is one Unicode code point throughout: Spark's ``split(s, '')``
and ``substring`` both work on code points, so an emoji outside the Basic
Multilingual Plane is a single character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by the comment cleaner: line feed, carriage return,
# ASCII colon and backslash.  Everything else (case, spaces, tabs, the
# full-width colon, emoji) is kept.
CLEANED_CHARACTERS = "\n\r:\\"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Delete line feeds, carriage returns, colons and backslashes.

    Null stays null and cleaning is idempotent.  ``translate`` with an empty
    replacement deletes the matched characters in one pass over the string.
    """
    return F.translate(_col(text), CLEANED_CHARACTERS, "")


def code_points(text: Column | str) -> Column:
    """The characters of ``text`` as an array of one-code-point strings.

    ``split(s, '')`` returns ``[""]`` for the empty string, so empty text is
    mapped to an empty array explicitly; null stays null.
    """
    t = _col(text)
    return F.when(F.length(t) > 0, F.split(t, "", -1)).when(
        t.isNotNull(), F.array().cast("array<string>")
    )


def first_char(text: Column | str) -> Column:
    """The first code point of ``text`` (empty string for empty text)."""
    return F.substring(_col(text), 1, 1)


def code_point(ch: Column | str) -> Column:
    """The Unicode code point of the first character, as a bigint."""
    return F.ascii(_col(ch)).cast("long")


def shifted(chars: Column, width: int) -> Column:
    """Zip ``width`` shifted copies of a character array.

    Element ``i`` of the result is a struct with fields ``c0 .. c{width-1}``
    holding characters ``i .. i+width-1``.  Arrays shorter than ``width``
    give an empty array.
    """
    n = F.size(chars) - (width - 1)
    parts = []
    for k in range(width):
        parts.append(
            F.when(n > 0, F.slice(chars, k + 1, F.greatest(n, F.lit(0)))).otherwise(
                F.array().cast("array<string>")
            ).alias(f"c{k}")
        )
    return F.arrays_zip(*parts)


def grams(chars: Column, width: int) -> Column:
    """All overlapping runs of ``width`` characters, as strings."""
    return F.transform(
        shifted(chars, width),
        lambda s: F.concat(*[s[f"c{k}"] for k in range(width)]),
    )


def is_blank(text: Column | str) -> Column:
    """True when text is empty or consists only of white space.

    White space follows Java's ``\\s`` with Unicode character classes, which
    covers spaces, tabs, CR, LF and the other Unicode separators.
    """
    return _col(text).rlike(r"(?U)^\s*\z")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
