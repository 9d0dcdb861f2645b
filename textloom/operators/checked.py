"""Result of a validating operator: the usable rows and the quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Checked(NamedTuple):
    """``rows`` passed validation; ``quarantine`` holds the rejected records
    with their key and a reason, so nothing disappears silently."""

    rows: DataFrame
    quarantine: DataFrame
