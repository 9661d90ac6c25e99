"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants; ``to_date`` would read them in the session zone, so days
are derived from microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def utc_day_start(day: Column | str) -> Column:
    """The instant a UTC calendar day begins."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Hours from ``earlier`` to ``later`` as a fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def utc_timestamp_text(text: Column | str) -> Column:
    """Read ``YYYY-MM-DD HH:MM:SS`` text as a UTC instant; unreadable text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
