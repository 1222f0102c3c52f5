"""Numeric expressions of the counting and report stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Casting text to DOUBLE also takes Java's suffixes, as in "5d".
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_count(c: Column) -> Column:
    """Count from loosely typed text: integers as is, decimals truncated toward
    zero, anything else (null, ``n/a``, ``5d``) 0."""
    return F.coalesce(
        c.try_cast("long"),
        c.try_cast("decimal(38,10)").try_cast("long"),
        F.when(c.rlike(_NUMBER), c.try_cast("double")).try_cast("long"),
        F.lit(0).cast("long"),
    )


def null_as_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def share(n: Column, total: Column) -> Column:
    """``n / total`` as a double; 0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(n.cast("double") / total.cast("double"))


def intensity(s: Column) -> Column:
    """Map opacity growing with the leader's share: 0.35 .. 0.90."""
    return F.lit(0.35) + F.lit(0.55) * s


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators, e.g. ``228,000``."""
    return F.format_number(n, 0)
