"""Load windows on an update column and on the load partition.

A window keeps rows whose update value lies between two bounds. ``closed``
selects which ends are inclusive: ``left`` (default), ``right``, ``both`` or
``neither``. A NULL update value never passes. Bounds are literals compared
with the raw column, so the predicate pushes down to the source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_millis, ntz
from ..spec import RunContext

CLOSINGS = ("left", "right", "both", "neither")

def between(column: Column, lower=None, upper=None, closed: str = "left") -> Column:
    """Predicate ``lower <op> column <op> upper``; a missing bound is open."""
    if closed not in CLOSINGS:
        raise ValueError(f"closed must be one of {CLOSINGS}")
    cond = column.isNotNull()
    if lower is not None:
        cond = cond & ((column >= lower) if closed in ("left", "both") else (column > lower))
    if upper is not None:
        cond = cond & ((column <= upper) if closed in ("right", "both") else (column < upper))
    return cond


def time_window(df: DataFrame, column: str, lower: datetime | None, upper: datetime | None,
                closed: str = "left") -> DataFrame:
    lo = ntz(lower) if lower is not None else None
    hi = ntz(upper) if upper is not None else None
    return df.where(between(F.col(column), lo, hi, closed))


def full_window(df: DataFrame, column: str, ctx: RunContext, closed: str = "left") -> DataFrame:
    """Rows updated before the midnight that ends the partition day."""
    upper_closed = "right" if closed in ("right", "both") else "left"
    return time_window(df, column, None, ctx.day_end, upper_closed)


def daily_window(df: DataFrame, column: str, ctx: RunContext, closed: str = "left") -> DataFrame:
    """Rows updated on the partition day: ``[D0, D1)`` by default."""
    return time_window(df, column, ctx.day_start, ctx.day_end, closed)


def range_window(df: DataFrame, column: str, start: datetime | None, end: datetime | None,
                 closed: str = "left") -> DataFrame:
    """Rows updated between ``start`` and ``end``; both are required."""
    if start is None or end is None:
        raise ValueError("a range window needs both a start and an end")
    return time_window(df, column, start, end, closed)


def run_bounds(ctx: RunContext) -> tuple[datetime | None, datetime]:
    """``(lower, upper)`` of the run's window: open-ended for a full load."""
    if ctx.mode == "all":
        return None, ctx.day_end
    if ctx.daily:
        return ctx.day_start, ctx.day_end
    if ctx.start is None or ctx.end is None:
        raise ValueError("a range run needs both a start and an end")
    return ctx.start, ctx.end


def run_window(df: DataFrame, column: str, ctx: RunContext, closed: str = "left") -> DataFrame:
    """The window of the run's mode on a timestamp column."""
    lower, upper = run_bounds(ctx)
    return time_window(df, column, lower, upper, closed)


def run_window_predicate(column: str, ctx: RunContext, closed: str = "left", epoch_ms: bool = False) -> Column:
    lower, upper = run_bounds(ctx)
    if epoch_ms:
        lo = F.lit(epoch_millis(lower)) if lower is not None else None
        return between(F.col(column), lo, F.lit(epoch_millis(upper)), closed)
    return between(F.col(column), ntz(lower) if lower is not None else None, ntz(upper), closed)


def epoch_window(df: DataFrame, column: str, ctx: RunContext, closed: str = "left") -> DataFrame:
    """The run's window on a column of epoch milliseconds.

    The bounds are converted to whole-second milliseconds and compared with
    the raw column, so the column itself is never converted per row.
    """
    return df.where(run_window_predicate(column, ctx, closed, epoch_ms=True))


def partition_window(df: DataFrame, ctx: RunContext, column: str = "partition_date") -> DataFrame:
    """Load partitions of a run, compared as ``yyyyMMdd`` strings.

    ``all``: ``p <= P``; ``update``: ``p = P``; ``other``: ``S < p <= E``.
    """
    p = F.col(column)
    if ctx.mode == "all":
        return df.where(p <= F.lit(ctx.partition_date))
    if ctx.daily:
        return df.where(p == F.lit(ctx.partition_date))
    if ctx.start is None or ctx.end is None:
        raise ValueError("a range run needs both a start and an end")
    start, end = ctx.start.strftime("%Y%m%d"), ctx.end.strftime("%Y%m%d")
    return df.where((p > F.lit(start)) & (p <= F.lit(end)))
