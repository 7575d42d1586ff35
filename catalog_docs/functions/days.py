"""Run-day handling: validation, neighbours and scheduled publish times."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def validate_day(day: str) -> str:
    """Return ``day`` if it is a real calendar day written ``yyyy-MM-dd``, else raise ``ValueError``.

    The day ends up in a directory name, so it is checked before any path is built.
    """
    if not isinstance(day, str) or not _ISO_DAY.fullmatch(day):
        raise ValueError(f"run day must be an ISO date yyyy-MM-dd, got {day!r}")
    try:
        dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"run day is not a calendar date: {day!r}") from exc
    return day


def shift_day(day: str, days: int) -> str:
    """The ISO day ``days`` calendar days after ``day`` (negative for before)."""
    return (dt.date.fromisoformat(validate_day(day)) + dt.timedelta(days=days)).isoformat()


def previous_day(day: str) -> str:
    """The calendar day before ``day``."""
    return shift_day(day, -1)


def publish_time(day: str, delay_hours: float = 6) -> dt.datetime:
    """Scheduled publish time of ``day``: midnight after the day plus ``delay_hours``."""
    start = dt.datetime.fromisoformat(validate_day(day))
    return start + dt.timedelta(days=1, hours=delay_hours)


def today(spark) -> str:
    """Today in the session time zone, as ``yyyy-MM-dd``."""
    return spark.range(1).selectExpr("date_format(current_date(), 'yyyy-MM-dd') AS d").first()["d"]


def wall_clock(moment) -> Column:
    """A ``timestamp_ntz`` literal for ``moment`` (a naive datetime or ISO text), free of any time zone."""
    text = moment.isoformat(sep=" ") if isinstance(moment, dt.datetime) else str(moment)
    return F.lit(text).cast("timestamp_ntz")
