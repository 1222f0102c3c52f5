"""Date and time expressions. Every instant is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants with a "Z" or numeric offset, optional seconds and 1-9 digit
# fraction: 2026-03-15T07:03:20.704698Z, 2026-03-15T08:03+01:00, ...:58+0100, ...:58+01
ISO_INSTANT_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XX",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]X",
)

# The last millisecond of the year 9999; larger numbers are no epoch milliseconds.
LAST_MILLISECOND = 253_402_300_799_999

MINUTE_MS = 60_000


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant with zone designator -> TIMESTAMP, else NULL.

    Local times without an offset and other layouts (``15/03/2026 ...``) are
    not instants and give NULL rather than a guess.
    """
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in ISO_INSTANT_PATTERNS])


def event_instant(event_time: Column, fallback: Column) -> Column:
    """Event time of a vote: parsed ``event_time``, else ``fallback``."""
    return F.coalesce(parse_instant(event_time), fallback)


def parse_bucket(text: Column) -> Column:
    """Serving ``minute_bucket`` text -> TIMESTAMP.

    Digits only are epoch milliseconds; otherwise an ISO-8601 instant; any
    other text (``""``, ``None``, ``1773558180000.0``) gives NULL, and so do
    digits beyond the year 9999.
    """
    number = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
    millis = F.timestamp_millis(F.when(number <= LAST_MILLISECOND, number))
    return F.coalesce(millis, parse_instant(text))


def iso_utc(ts: Column) -> Column:
    """``2026-03-15T07:03:20.704698Z`` rendering of a timestamp (session in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def minute_label(ts: Column) -> Column:
    """``HH:mm UTC`` axis label of the minute series."""
    return F.date_format(ts, "HH:mm 'UTC'")
