"""Calendar columns. All of them assume the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """``event_date``, ``event_hour`` (0-23) and ``is_weekend`` of a timestamp."""
    t = _col(ts)
    return {
        "event_date": F.to_date(t),
        "event_hour": F.hour(t),
        "is_weekend": F.dayofweek(t).isin(1, 7),
    }


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def days_since(ts: Column | str, as_of: Column | str) -> Column:
    """Whole calendar days from the date of ``ts`` to ``as_of``."""
    return F.datediff(F.to_date(_col(as_of)), F.to_date(_col(ts)))


def date_key(ts: Column | str) -> Column:
    """The date as an integer ``yyyymmdd``."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(d)) + 5) % 7 + 1).cast("int")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months between two month starts."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def as_date(value) -> Column:
    """A literal or column as a date."""
    if isinstance(value, Column):
        return F.to_date(value)
    return F.to_date(F.lit(str(value)))


def as_timestamp(value) -> Column:
    """A literal (ISO text, UTC) or column as a timestamp."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))
