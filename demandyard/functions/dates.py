"""Date arithmetic. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def add_months(day: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by time zone settings."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_until(start: Column | str, now: datetime) -> Column:
    """Return the seconds elapsed from ``start`` to ``now``, truncated toward zero."""
    return F.try_subtract(timestamp(now), start).cast("interval second").cast("bigint")


def from_packed_digits(date_column: str, time_column: str) -> Column:
    """Parse a timestamp from integer columns in yyyymmdd and hhmmss format, or return null if either is invalid."""
    return F.expr(
        f"""CASE WHEN {date_column} BETWEEN 10000101 AND 99991231 AND {time_column} >= 0 AND {time_column} % 100 < 60
            THEN try_make_timestamp_ntz(
                {date_column} div 10000, {date_column} div 100 % 100, {date_column} % 100,
                {time_column} div 10000, {time_column} div 100 % 100, {time_column} % 100)
            END"""
    )


def explode_periods(date_column: str, levels: Sequence[str]) -> Column:
    """Explode ``date_column`` into one ``(period_level, period_start)`` row per date hierarchy level.

    The supported levels are ``day``, ``month``, ``quarter``, ``year`` and ``total``, whose start is null.
    """
    start_overrides = {"day": F.col(date_column), "total": F.lit(None).cast("date")}
    periods = [
        F.struct(
            F.lit(level).alias("period_level"),
            start_overrides.get(level, F.trunc(date_column, level)).alias(
                "period_start"
            ),
        )
        for level in levels
    ]
    return F.inline(F.array(*periods))
