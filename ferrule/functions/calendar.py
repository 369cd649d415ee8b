"""Calendar attributes in the conventions of the reporting layer.

Weekdays are numbered Sunday = 1 ... Saturday = 7.  Week numbers start on
Sunday and the week holding 1 January is week 1.  Ages in hours count the
minute boundaries crossed between two instants, divided by 60.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_number(d: Column) -> Column:
    return F.dayofweek(d)


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def sunday_week_of_year(d: Column) -> Column:
    """Week of year with weeks starting on Sunday; 1 January is in week 1."""
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(d) - 1 + F.dayofweek(jan1) - 1) / 7) + 1).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def monday_on_or_before(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("MINUTE", start), F.date_trunc("MINUTE", end))


def hours_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed / 60 as an exact decimal, for rounding by the caller."""
    return minutes_crossed(start, end).cast("decimal(20,0)") / F.lit(60).cast("decimal(2,0)")


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")
