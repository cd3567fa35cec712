"""Calendar column expressions used by the calendar and the daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week_start(d: Column) -> Column:
    """The Sunday on or before `d` (`dayofweek` counts Sunday as 1)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def monday_week_start(d: Column) -> Column:
    """The Monday on or before `d`."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def midnight_lit(value: dt.date) -> Column:
    """`value` at 00:00 as a timestamp without time zone."""
    return F.lit(dt.datetime.combine(value, dt.time())).cast("timestamp_ntz")
