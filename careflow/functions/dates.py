"""Strict parsing of dates and times that arrive as text, and timestamp helpers.

Staging feeds send ``dd/MM/yyyy`` dates and ``HH:mm:ss`` times, but also
``2025-01-31``, ``1/2/2025``, ``31/02/2025``, ``8h30`` or ``25:61:00``.
Only the exact two-digit layouts naming a real date or time are accepted;
anything else parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.functions.text import col

DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_RE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def ts(value: str) -> Column:
    """A timestamp literal without time zone, e.g. ``ts('2025-10-01 00:00:00')``."""
    return F.lit(value).cast("timestamp_ntz")


def _int(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_date(c: Column | str, trim: bool = True) -> Column:
    """``dd/MM/yyyy`` text to a midnight timestamp, NULL unless a real date."""
    c = F.trim(col(c)) if trim else col(c)
    return F.when(c.rlike(DATE_RE),
                  F.try_make_timestamp_ntz(_int(c, 7, 4), _int(c, 4, 2), _int(c, 1, 2),
                                           F.lit(0), F.lit(0), F.lit(0)))


def time_seconds(c: Column | str, trim: bool = True) -> Column:
    """``HH:mm:ss`` text to seconds after midnight, NULL unless a real time of day."""
    c = F.trim(col(c)) if trim else col(c)
    h, m, s = _int(c, 1, 2), _int(c, 4, 2), _int(c, 7, 2)
    return F.when(c.rlike(TIME_RE) & (h < 24) & (m < 60) & (s < 60), h * 3600 + m * 60 + s)


def parse_date_time(date_text: Column | str, time_text: Column | str) -> Column:
    """Combine a ``dd/MM/yyyy`` date and an ``HH:mm:ss`` time; NULL if either fails."""
    return F.timestamp_add("SECOND", time_seconds(time_text), parse_date(date_text))


def parse_datetime(c: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text to a timestamp, NULL unless real."""
    c = F.trim(col(c))
    return F.when(c.rlike(DATETIME_RE),
                  parse_date_time(F.substring(c, 1, 10), F.substring(c, 12, 8)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (may be negative)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def epoch_seconds_to_ts(c: Column) -> Column:
    """Seconds after 1970-01-01 00:00:00 as a timestamp without time-zone shift."""
    bounded = F.when(F.abs(c) < F.lit(9_223_372_036_854), c)  # what a timestamp in microseconds can hold
    return F.timestamp_add("SECOND", bounded, ts("1970-01-01 00:00:00"))
