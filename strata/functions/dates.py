"""Date parsing and calendar arithmetic as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnLike, _col


def parse_iso_date(c: ColumnLike) -> Column:
    """Year-month-day text to a date; one- or two-digit month and day accepted.

    NULL, blank, '0000-00-00' and anything that is not a real calendar date
    give NULL instead of failing the job.
    """
    return F.try_to_date(_col(c).cast("string"), "yyyy-M-d")


def parse_int_date(c: ColumnLike) -> Column:
    """A yyyyMMdd integer to a date.

    NULL when the value is NULL, not positive, not exactly eight digits, or not
    a real calendar date. No range bounds are applied.
    """
    n = _col(c).cast("int")
    # Eight digits and positive means 10000000..99999999; split arithmetically
    # (no string round trip) and let the null-on-invalid constructor reject
    # impossible calendar dates such as day 32 or 30 February.
    year = (n / 10000).cast("int")
    month = F.pmod((n / 100).cast("int"), F.lit(100))
    day = F.pmod(n, F.lit(100))
    zero = F.lit(0)
    return F.when(
        (n >= 10000000) & (n <= 99999999),
        F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date"),
    )


def _month_index(d: Column) -> Column:
    # Months and days packed so that completed months are a floor division by 32.
    return (F.year(d).cast("bigint") * 12 + F.month(d)) * 32 + F.dayofmonth(d)


def whole_months(start: ColumnLike, end: ColumnLike) -> Column:
    """Completed calendar months from ``start`` to ``end`` (Jan 31 to Feb 29 is 0).

    Negative when ``end`` precedes ``start``; NULL when either is NULL.
    """
    diff = _month_index(_col(end)) - _month_index(_col(start))
    return F.floor(diff / F.lit(32)).cast("bigint")


def whole_years(start: ColumnLike, end: ColumnLike) -> Column:
    """Completed years from ``start`` to ``end``: completed months divided by 12, floored."""
    return F.floor(whole_months(start, end) / F.lit(12)).cast("bigint")


def month_label(d: ColumnLike) -> Column:
    """First day of the date's month as 'yyyy-MM-01' text."""
    return F.date_format(_col(d), "yyyy-MM-01")


def null_after(c: ColumnLike, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; earlier dates, however old, pass."""
    col = _col(c)
    return F.when(col <= F.lit(as_of), col)


def plausible_int_date(c: ColumnLike, low: int = 19000101, high: int = 20500101) -> Column:
    """True when a raw integer date looks like a plausible yyyyMMdd value.

    Checks sign, eight characters of decimal text and the inclusive bounds; it
    does not check that the day exists.
    """
    n = _col(c)
    return (n > 0) & (F.length(n.cast("string")) == 8) & (n <= high) & (n >= low)
