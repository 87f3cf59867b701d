"""Helpers for user-entered text, numbers and time-zone-independent timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit of ``unix_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text such as a name or city. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, for example after an outer join or a sum over no rows."""
    return F.coalesce(value, F.lit(0))


def rounded_sort_key(column_name: str, decimals: int = 8) -> Column:
    """Return a sort key rounded to ignore floating-point differences due to summation order."""
    return F.floor(F.col(column_name) * 10**decimals + 0.5)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def deterministic_rand(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1). Unlike ``rand``, it is stable on task retry."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)
