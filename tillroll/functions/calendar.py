"""Calendar fields of UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, as a ``DateType`` (NULL stays NULL)."""
    days = F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts)).cast("int")


def month_start(ts: Column) -> Column:
    """Midnight UTC of the first day of the timestamp's month, as a timestamp."""
    day = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def utc_weekday_name(ts: Column) -> Column:
    """English day name with a capital first letter, e.g. ``'Monday'``."""
    return F.date_format(utc_date(ts), "EEEE")


def days_between(start_ts: Column, end_ts: Column) -> Column:
    """Calendar days from the UTC date of ``start_ts`` to that of ``end_ts``."""
    return F.datediff(utc_date(end_ts), utc_date(start_ts)).cast("int")


def year_month_label(year: Column, month: Column) -> Column:
    """Zero-padded ``'yyyy-MM'`` label; NULL when year or month is NULL."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "yyyy-MM")
