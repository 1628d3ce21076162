"""Convert calendar months between ``YYYY-MM`` strings, first-of-month dates and sequential month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])"


def is_month(text: Column) -> Column:
    """Return true if the entire string is a valid ``YYYY-MM`` month."""
    return text.rlike(rf"\A{MONTH_PATTERN}\z")


def month_to_date(text: Column) -> Column:
    """Return the first day of a ``YYYY-MM`` month, or null for invalid input."""
    return F.when(is_month(text), text.try_cast("date"))


def format_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def next_month(text: Column) -> Column:
    """Return the following month as ``YYYY-MM``, or null for invalid input."""
    return format_month(F.add_months(month_to_date(text), 1))


def month_number(date: Column) -> Column:
    """Return the months since January of year 0, so that subtraction gives a difference in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_number(number: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.make_date(
        F.floor(number / 12).cast("int"), F.pmod(number, 12) + 1, F.lit(1)
    )


def file_period(file_name: Column) -> Column:
    """Extract the period from the first seven characters of a file name. It may not be a valid month."""
    return F.substring(file_name, 1, 7)
