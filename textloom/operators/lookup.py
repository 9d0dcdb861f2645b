"""Tables that rows are looked up in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that every executor can hold: under 100 MB.
BROADCAST_ROWS = 1_000_000


def lookup(table: DataFrame, rows: int | None = None) -> DataFrame:
    """``table``, marked to be sent to every executor if it has at most
    BROADCAST_ROWS rows; a longer one is joined by shuffling both sides.

    Counting reads the table, so it should be a stored one; pass ``rows``
    where the number is known.
    """
    count = table.count() if rows is None else rows
    return F.broadcast(table) if count <= BROADCAST_ROWS else table


def heaviest(table: DataFrame, weight: str, rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The part of ``table`` that is looked up most, marked to be sent to every
    executor, and the rest: ``None`` if all of its ``rows`` can be sent.

    ``weight`` says how often a row is looked up.  Only lookups that miss the
    first part need shuffling for the second.
    """
    if rows <= BROADCAST_ROWS:
        return F.broadcast(table), None
    least = table.agg(F.percentile_approx(weight, 1 - BROADCAST_ROWS / rows)).first()[0]
    return F.broadcast(table.filter(F.col(weight) > least)), table.filter(F.col(weight) <= least)
