"""Local date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def age_in_days(column: str, today: date) -> Column:
    """Return the number of calendar days from a timestamp to `today`, negative for future dates."""
    return F.datediff(F.lit(today.isoformat()).cast("date"), to_calendar_date(column))
