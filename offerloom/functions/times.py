"""Timestamp arithmetic in UTC microseconds, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def period_index(timestamp_col: str, period_micros: int) -> Column:
    """Return the index, counted from the Unix epoch, of the fixed-length period that contains the timestamp."""
    return expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {period_micros})) DIV {period_micros}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp_col, MICROS_PER_DAY))


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp to `TIMESTAMP_NTZ` in UTC, for databases that do not store a time zone."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp_col}), TIMESTAMP_NTZ '1970-01-01')"
    )
