"""Parsing of the date and time stamps found in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.text import col_of

# Open end of a validity interval.
END_OF_TIME = "9999-12-31"


def end_of_time() -> Column:
    return F.lit(END_OF_TIME).cast("date")


def _int(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_stamp(c: Column | str) -> Column:
    """Parse a ``yyyyMMdd-HHmmss`` stamp (hours 00-23) into a zone-less timestamp; NULL if invalid.

    Built from its parts with ``try_make_timestamp_ntz``, so no session time zone is involved."""
    c = col_of(c)
    parsed = F.try_make_timestamp_ntz(_int(c, 1, 4), _int(c, 5, 2), _int(c, 7, 2), _int(c, 10, 2), _int(c, 12, 2),
                                      _int(c, 14, 2))
    return F.when(c.rlike("^[0-9]{8}-[0-9]{6}$"), parsed)


def parse_ymd(c: Column | str) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date; NULL when blank or invalid."""
    c = F.trim(col_of(c))
    parsed = F.to_date(F.try_make_timestamp_ntz(_int(c, 1, 4), _int(c, 5, 2), _int(c, 7, 2), F.lit(0), F.lit(0),
                                                F.lit(0)))
    return F.when(c.rlike("^[0-9]{8}$"), parsed)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps, no time-zone shifts)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def quarter_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "quarter")
