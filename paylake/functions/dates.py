"""Calendar helpers over zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def calendar_date(ts) -> Column:
    """The calendar date of a timestamp as stored (no zone shift)."""
    return F.to_date(_c(ts))


def date_key(d) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def whole_seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds: floor of each time's seconds, then subtract.

    Computed from calendar fields of the zone-free values, so the session
    time zone (and its daylight-saving shifts) never enters. NULL when
    either side is NULL.
    """
    start, end = _c(start), _c(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return (days * 86400 + _second_of_day(end) - _second_of_day(start)).cast("long")


def month_name(d) -> Column:
    """English month name of a date."""
    return F.date_format(_c(d), "MMMM")


def day_name(d) -> Column:
    """English weekday name of a date."""
    return F.date_format(_c(d), "EEEE")


def is_weekend(d) -> Column:
    """True on Saturday or Sunday."""
    return F.dayofweek(_c(d)).isin(1, 7)
