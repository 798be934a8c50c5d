"""Time columns from epoch seconds, independent of the session time zone.

Arithmetic on the epoch value keeps every result in UTC whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convlens.schema import SLOT_SECONDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_of(ts: str | Column, seconds: int = SLOT_SECONDS) -> Column:
    """Index of the fixed-width time bucket holding `ts`: floor(ts / seconds)."""
    return F.floor(_col(ts) / F.lit(seconds)).cast("bigint")


def hour_of(ts: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    return (F.pmod(_col(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(86400)).cast("int"))


def day_of_month(ts: str | Column) -> Column:
    """UTC day of month, 1-31."""
    return F.dayofmonth(utc_date(ts))


def half_of_day(ts: str | Column) -> Column:
    """'am' before 12:00 UTC, else 'pm'."""
    return F.when(hour_of(ts) < 12, F.lit("am")).otherwise(F.lit("pm"))


def utc_datetime_text(ts: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of the UTC wall clock."""
    local = F.timestamp_add("SECOND", _col(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")
