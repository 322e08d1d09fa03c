"""Calendar parts.

Weeks are ISO weeks (Monday first) paired with the ISO year, so the week that
straddles 1 January stays one week.  Weekday numbers run Monday = 0 ..
Sunday = 6; names are English.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.clean import col_

# English weekday names, Monday first; the index is the weekday number.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def iso_week(d) -> Column:
    return F.weekofyear(col_(d))


def iso_year(d) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), col_(d)).cast("int")


def weekday(d) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(col_(d))


def weekday_name(d) -> Column:
    return F.date_format(col_(d), "EEEE")


def month_name(d) -> Column:
    return F.date_format(col_(d), "MMMM")


def week_start(d) -> Column:
    """The Monday of the ISO week of ``d``."""
    return F.date_sub(col_(d).cast("date"), weekday(d))


def iso_week_date(year, week, wday) -> Column:
    """Date of weekday ``wday`` (Monday = 0) in ISO week ``week`` of ISO year ``year``.

    4 January always lies in ISO week 1, so week 1 starts on the Monday of the
    week holding 4 January.
    """
    jan4 = F.make_date(col_(year), F.lit(1), F.lit(4))
    monday1 = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(monday1, (col_(week) - 1) * 7 + col_(wday))


def month_label(d) -> Column:
    return F.date_format(col_(d), "yyyy-MM")


def day_label(d) -> Column:
    return F.date_format(col_(d), "yyyy-MM-dd")


def iso_week_label(d) -> Column:
    """'yyyy-Www', ISO year and two-digit ISO week."""
    return F.concat(iso_year(d).cast("string"), F.lit("-W"), F.lpad(iso_week(d).cast("string"), 2, "0"))


def in_iso_weeks(d, year: int, first_week: int, last_week: int) -> Column:
    """True for dates (or timestamps) in ISO weeks first..last of ISO year ``year``.

    Written as a plain range from the Monday of the first week to the end of
    the last week's Sunday, so the filter reaches the Parquet scan and prunes
    row groups and partitions; a test on the week number of the column
    could not be pushed down.
    """
    lo = dt.date.fromisocalendar(year, first_week, 1)
    end = dt.date.fromisocalendar(year, last_week, 7) + dt.timedelta(days=1)
    c = col_(d)
    return (c >= F.lit(lo)) & (c < F.lit(end))


def date_range_rows(start, end) -> Column:
    """One element per day from ``start`` to ``end`` inclusive (explode it)."""
    return F.explode(F.sequence(col_(start), col_(end), F.expr("INTERVAL 1 DAY")))
