"""Time and date conversions.

All conversions work on epoch values and are independent of the session
time zone; free-text dates are parsed with an explicit list of patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_seconds(t: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(_col(t) / 1000))


def epoch_to_millis(t: Column | str) -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds."""
    return F.timestamp_millis(_col(t))


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds (floored)."""
    return F.floor(F.unix_micros(_col(ts)) / 1000).cast("bigint")


# Accepted free-text date forms, as Spark datetime patterns. Month names are
# matched after lower-casing and capitalising, so full and three-letter names
# work in any case; one- or two-digit days and months are accepted.
DATE_PATTERNS = [
    "MMMM d yyyy",
    "MMM d yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
]


def normalize_date(text: Column | str) -> Column:
    """Free text such as ``january 1 2023`` or ``01/05/2024`` to a date; null if not a real date.

    Leading and trailing spaces are ignored and month names are case-insensitive.
    Impossible dates (``february 30 2024``) give null.
    """
    t = F.initcap(F.lower(F.trim(_col(text))))
    # Spark resolves patterns strictly, so 30 February fails instead of rolling over.
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(p))) for p in DATE_PATTERNS])


def iso_date_text(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")
