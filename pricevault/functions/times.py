"""Timezone-naive timestamp and date helpers. None of them depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"
IS_OPEN = f"end_date = {OPEN_END}"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_sql(moment: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal. ``lit`` would interpret the value in the system time zone."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def end_date_or_null() -> Column:
    """Return ``end_date``, or null for open versions, since pandas can't represent the year 9999."""
    return F.expr(f"nullif(end_date, {OPEN_END}) AS end_date")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift timestamps that fall in a DST gap."""
    return F.expr(
        f"CAST(CAST({time_col} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({time_col}))"
    )


def first_day_at_or_after(time_col: str, time_of_day: str) -> Column:
    """Return the first day on which ``time_of_day`` is at or after ``time_col``, in days since the Unix epoch."""
    shifted_sql = f"{time_col} - INTERVAL '{time_of_day}' HOUR TO SECOND - INTERVAL '0.000001' SECOND"
    return F.expr(f"unix_date(CAST({shifted_sql} AS date)) + 1")


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Extract the year, quarter, month, day and day of week (0 = Sunday, 6 = Saturday)."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col) - 1,
    }
