"""Time expressions that do not depend on the session time zone.

Feeds carry instants.  Reports group them by UTC day, hour or minute, which is
computed here from microseconds since the epoch so that a session set to
another zone still buckets by UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# ISO-8601 local date-time with optional fraction (up to microseconds) and an
# optional offset: 2026-03-12T10:00:00, 2026-03-12T10:00:00.123456,
# 2026-03-12T10:00:00+01:00, 2026-03-12T10:00:00Z.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_timestamp(text: Column, time_zone: str = "UTC") -> Column:
    """Parse ISO-8601 date-time text into a TIMESTAMP; anything else is NULL.

    Text without an offset is read in ``time_zone``.  Impossible dates and times
    (30 February, hour 24) are NULL rather than errors.
    """
    zone_suffix = "Z" if time_zone.upper() in ("UTC", "Z", "GMT") else time_zone
    valid = text.rlike(ISO_DATETIME_PATTERN)
    zoned = F.when(text.rlike(ISO_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit(zone_suffix)))
    return F.when(valid, zoned.try_cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def utc_truncate(ts: Column, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide bucket holding an instant (a BIGINT)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND))
