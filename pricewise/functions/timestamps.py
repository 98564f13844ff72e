"""Time helpers: job clocks are UTC, in whole seconds, and passed in as literals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Current UTC time in whole seconds, as a naive UTC datetime (the session zone is UTC)."""
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """A timestamp literal for a UTC instant (naive datetimes are taken as UTC), independent
    of the session and host time zones."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def utc_time_on(day: Column, hour: int, minute: int, days_later: int = 0) -> Column:
    """The UTC instant ``hour:minute`` on ``day`` (+ ``days_later``), whatever the session zone."""
    d = F.date_add(day, days_later)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(minute), F.lit(0), F.lit("UTC"))
