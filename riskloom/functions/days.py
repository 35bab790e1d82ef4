"""Helpers for Julian day numbers, the loan book's date format. Integer values correspond to noon."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import number

EPOCH_JULIAN_DAY = 2440587.5
_MICROSECONDS_PER_DAY = 86_400_000_000


def julian_to_timestamp(name: str) -> Column:
    """Convert a Julian day column to ``TIMESTAMP_NTZ``, rounded to the nearest microsecond.

    Whole days and the time of day are scaled separately because a double lacks the precision for both.
    """
    days = number(name) - EPOCH_JULIAN_DAY
    whole_days = F.floor(days)
    time_of_day = F.floor((days - whole_days) * _MICROSECONDS_PER_DAY + 0.5)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add(
        "MICROSECOND", whole_days * _MICROSECONDS_PER_DAY + time_of_day, epoch
    )


def julian_midnight(day: date) -> float:
    """Return the Julian day number at the start of a calendar day."""
    return EPOCH_JULIAN_DAY + (day - date(1970, 1, 1)).days


def is_before_day(name: str, day: date) -> Column:
    """Match values strictly before ``day``. Compares the raw column to allow predicate pushdown."""
    return F.col(name) < julian_midnight(day)


def is_on_day(name: str, day: date) -> Column:
    """Match values at any time on ``day``. NaN sorts above all numbers, so it never matches."""
    start = julian_midnight(day)
    return (F.col(name) >= start) & (F.col(name) < start + 1)


def missing_last_sort_key(name: str) -> Column:
    """Return an ascending sort key that puts null and NaN days last."""
    return F.coalesce(number(name), F.lit(float("inf")))
