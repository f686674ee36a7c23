"""Event-time parsing and bucketing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time shape: a date, optionally followed by T or one space and a time
# (HH:MM, HH:MM:SS or HH:MM:SS.f with 1-6 fraction digits) with an optional Z or +HH:MM / -HH:MM.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
# The same shape for the strict datetime parser once the separator is a space.
PARSE_FORMAT = "yyyy-MM-dd[ HH:mm[:ss[.SSSSSS]][XXX]]"


def parse_event_ts(text: Column) -> Column:
    """Parse a sender's ISO-8601 string into a UTC timestamp; null when unparsable.

    One regular-expression check guards the shape, then a single strict parse
    rejects impossible dates and times (Feb 30, hour 24, second 60, offsets
    beyond 18 hours). A string without zone is read as UTC (the session zone),
    a date alone as midnight UTC, and an offset is subtracted. Junk, epoch
    digits and day-first dates give null; the expression never raises.
    """
    spaced = F.when(F.length(text) > 10, F.overlay(text, F.lit(" "), 11, 1)).otherwise(text)
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(spaced, F.lit(PARSE_FORMAT)))


def hour_bucket(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp; null stays null."""
    return F.date_trunc("hour", ts)
