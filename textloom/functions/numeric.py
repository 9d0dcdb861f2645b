"""Numeric text: counts written as text and digit-encoded vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest run of decimal digits that can hold a value up to 2^63 - 1.
_MAX_BIGINT_DIGITS = 19


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text: Column | str) -> Column:
    """Parse a non-negative count stored as text; null when it does not fit.

    Valid text is, after trimming spaces, one or more ASCII digits whose value
    fits in a bigint.  Signs, decimals ("12.0"), full-width digits, words,
    empty text and null all give null.  Leading zeros are allowed.
    """
    t = F.trim(_col(text))
    digits_only = t.rlike(r"^[0-9]+\z")
    # Strip leading zeros before the length check so "000…0123" still fits.
    significant = F.regexp_replace(t, r"^0+(?=[0-9])", "")
    fits = F.length(significant) <= _MAX_BIGINT_DIGITS
    return F.when(digits_only & fits, significant.try_cast("long"))


def is_digit_string(text: Column | str, dims: int) -> Column:
    """True when text is exactly ``dims`` ASCII digits (null is false)."""
    return F.coalesce(_col(text).rlike(rf"^[0-9]{{{dims}}}\z"), F.lit(False))


def digit_vector(text: Column | str, dims: int) -> Column:
    """One double per character: the value of each ASCII digit.

    ``'0912'`` gives ``[0.0, 9.0, 1.0, 2.0]``.  The expression is a fixed-size
    ``array(...)`` of substrings, so it stays inside whole-stage codegen; the
    caller validates the text with :func:`is_digit_string` first.
    """
    t = _col(text)
    return F.array(
        *[(F.ascii(F.substring(t, i + 1, 1)) - 48).cast("double") for i in range(dims)]
    )
