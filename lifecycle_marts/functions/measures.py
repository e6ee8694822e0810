"""Flags, null-safe ratios and time-zone independent dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def flag(col: Column, value) -> Column:
    """True exactly when ``col`` equals ``value``; false (never null) otherwise."""
    return col.eqNullSafe(F.lit(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_index(day: Column) -> Column:
    """Months since year 0: ``year * 12 + month``, so differences count calendar months."""
    return F.year(day) * 12 + F.month(day)
