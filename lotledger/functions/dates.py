"""Helpers for date ids and calendar dates.

A valid date id is ``DT`` followed by a five-digit day number. The fixed width makes lexicographic
order match chronological order, which the watermark relies on.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ID_PATTERN = "DT[0-9]{5}"
DAY_NUMBERS = range(100_000)
FIRST_YEAR, LAST_YEAR = 2000, 2099


def is_valid_date_id(col_name: str = "date_id") -> Column:
    """Check that the id is ``DT`` followed by exactly five ASCII digits. False for null."""
    return F.col(col_name).isNotNull() & F.col(col_name).rlike(
        rf"\A{DATE_ID_PATTERN}\z"
    )


def parse_date_id(col_name: str = "date_id") -> Column:
    """Extract the day number from a valid date id."""
    return F.substring(col_name, 3, 5).try_cast("int")


def format_date_id(day: Column) -> Column:
    """Format a day number as a date id."""
    return F.concat(F.lit("DT"), F.lpad(day.cast("string"), 5, "0"))


def first_date_id_after(watermark: str | None) -> str | None:
    """Return the smallest valid id above ``watermark`` (any string), or None if none exists."""
    format_id = "DT{:05d}".format
    day = bisect_right(DAY_NUMBERS, watermark or "", key=format_id)
    return format_id(day) if day in DAY_NUMBERS else None


def has_plausible_year() -> Column:
    """Check that ``sale_year`` is between 2000 and 2099."""
    return F.col("sale_year").between(FIRST_YEAR, LAST_YEAR)


def has_valid_month() -> Column:
    """Check that ``sale_month`` is between 1 and 12."""
    return F.col("sale_month").between(1, 12)


def has_valid_date() -> Column:
    """Check that the sale's day, month and year form a valid date in 2000-2099. Never null."""
    month = F.col("sale_month")
    # From 2000 to 2099 every fourth year is a leap year.
    feb_days = F.when(F.col("sale_year") % 4 == 0, 29).otherwise(28)
    last_day = (
        F.when(month == 2, feb_days).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    )
    is_valid = (
        has_plausible_year()
        & has_valid_month()
        & F.col("sale_day").between(1, last_day)
    )
    return is_valid.eqNullSafe(True)


def sale_date() -> Column:
    """Build a date from the sale's day, month and year; null if invalid or outside 2000-2099."""
    return F.make_date(
        "sale_year", "sale_month", F.when(has_valid_date(), F.col("sale_day"))
    )


def month_number() -> Column:
    """Return the months since January of year 0, for computing calendar month differences."""
    return F.col("sale_year") * 12 + F.col("sale_month") - 1


def year_of(month: Column) -> Column:
    """Extract the year from a :func:`month_number` value."""
    return F.floor(month / 12).cast("int")


def month_of(month: Column) -> Column:
    """Extract the calendar month (1-12) from a :func:`month_number` value."""
    return (month % 12 + 1).cast("int")
