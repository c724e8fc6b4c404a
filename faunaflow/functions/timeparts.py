"""Timestamps of ISO 8601 text with an offset, and local calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faunaflow import spec


def instant(iso_text: Column) -> Column:
    """The instant denoted by ISO 8601 local time with a numeric offset; NULL if unparseable."""
    return F.try_to_timestamp(iso_text)


def local_time(ts: Column, tz: str = spec.DEFAULT_TZ) -> Column:
    """Wall-clock time of an instant in a time zone, whatever the session zone.

    Casting to timestamp_ntz renders the instant in the session zone; converting
    from the session zone to ``tz`` then gives the wall clock in ``tz``.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def local_year(ts: Column, tz: str = spec.DEFAULT_TZ) -> Column:
    """Calendar year of an instant in a time zone."""
    return F.year(local_time(ts, tz)).cast("int")


def local_date(ts: Column, tz: str = spec.DEFAULT_TZ) -> Column:
    """Calendar date of an instant in a time zone."""
    return F.to_date(local_time(ts, tz))
