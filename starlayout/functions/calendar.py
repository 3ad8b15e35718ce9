"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Timestamps are instants; these expressions work on their microseconds since
the Unix epoch, so a day, hour or week always means the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 (UTC) of a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_hour_number(ts: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 (UTC) of a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0 to 23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """ISO day of week in UTC: 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    days = utc_day_number(ts)
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def utc_month_start(ts: Column | str) -> Column:
    """The first day (UTC) of the month holding a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
