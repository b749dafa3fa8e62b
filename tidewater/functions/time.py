"""Time helpers on naive local time (``timestamp_ntz``).

Bounds are built as ``timestamp_ntz`` literals from text, so they never pass
through the session time zone and a comparison against a raw column pushes
down to the file scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def ntz(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, a date or ISO text."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def parse_partition(partition_date: str) -> date:
    """``yyyyMMdd`` text to a date."""
    return datetime.strptime(partition_date, "%Y%m%d").date()


def format_partition(day: date) -> str:
    """A date as ``yyyyMMdd`` text."""
    return day.strftime("%Y%m%d")


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def day_bounds(partition_date: str) -> tuple[datetime, datetime]:
    """Midnight starting and midnight ending the partition's day."""
    start = midnight(parse_partition(partition_date))
    return start, start + timedelta(days=1)


def epoch_millis(value: datetime) -> int:
    """Milliseconds since 1970-01-01 on the same naive clock, whole seconds."""
    return int((value.replace(microsecond=0) - _EPOCH).total_seconds()) * 1000


def days_between(start: date, end: date) -> list[date]:
    """Every day in ``[start, end)``."""
    return [start + timedelta(days=i) for i in range((end - start).days)]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with fractions; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
