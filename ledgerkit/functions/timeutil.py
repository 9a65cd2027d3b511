"""UTC time helpers that do not depend on the session time zone.

Calendar days and hours are computed from epoch microseconds, so a job gives
the same ``trade_day`` whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def to_datetime(value: str | datetime) -> datetime:
    """Parse an instant given as text or ``datetime``; a value without a zone is UTC."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant(value: str | datetime) -> Column:
    """A timestamp literal for an instant; text without a zone means UTC."""
    return F.lit(to_datetime(value)).cast("timestamp")


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, fractions kept."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))
