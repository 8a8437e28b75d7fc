"""Date and time expressions and literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def days_between(start: Column, end: Column) -> Column:
    """Calendar-day boundaries crossed from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def yyyymmdd(d: Column) -> Column:
    """Integer calendar key such as 20240131."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def exact_time(t: Column | str, separator: str = "T") -> Column:
    """A ``timestamp_ntz`` as text with six decimals: its wall-clock time, whatever the session's time zone."""
    text = (F.col(t) if isinstance(t, str) else t).cast("string")
    time = F.substring_index(text, " ", -1)
    return F.concat(F.substring_index(text, " ", 1), F.lit(separator),
                    F.rpad(F.when(F.contains(time, F.lit(".")), time).otherwise(F.concat(time, F.lit("."))), 15, "0"))
