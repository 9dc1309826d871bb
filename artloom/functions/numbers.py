"""Numeric expressions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage (0-100) of ``total``, or null if ``total`` is zero."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
