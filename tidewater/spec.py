"""Run and task settings as frozen dataclasses with an explicit clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from .functions.time import day_bounds, format_partition, midnight

MODES = ("all", "update", "other", "retry", "action")


@dataclass(frozen=True)
class RunContext:
    """One run of a load.

    ``mode`` is ``all`` (full), ``update`` (daily), ``other`` (range), or
    ``retry`` or ``action`` for a daily load started again or by hand.
    ``partition_date`` is the ``yyyyMMdd`` load partition; the daily window
    follows it, not the wall clock, so a backfill loads the right day.
    ``clock`` is the run's load time, stamped on rows as the sync time.
    """

    mode: str
    partition_date: str
    clock: datetime | None = None
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")

    @property
    def daily(self) -> bool:
        """Whether the run loads its partition day; a load started again may
        carry the window it had."""
        return self.mode == "update" or self.mode in ("retry", "action") and (self.start is None or self.end is None)

    @property
    def day_start(self) -> datetime:
        return day_bounds(self.partition_date)[0]

    @property
    def day_end(self) -> datetime:
        return day_bounds(self.partition_date)[1]

    @property
    def run_clock(self) -> datetime:
        """The clock, defaulting to two hours after the partition day ends."""
        return self.clock or self.day_end + timedelta(hours=2)

    @classmethod
    def daily_for(cls, clock: datetime) -> "RunContext":
        """The usual daily run at ``clock``: load yesterday's partition."""
        yesterday = midnight(clock.date()) - timedelta(days=1)
        return cls("update", format_partition(yesterday.date()), clock=clock)


@dataclass(frozen=True)
class ShardRule:
    """How one logical table is spread over physical tables.

    Numbered ranges are inclusive. ``custom_*_suffixes`` carry their own
    separator (``_0``, ``_other``). A date-suffixed table overrides the other
    rules.
    """

    db: str
    table: str
    db_split: bool = False
    db_start: int = 0
    db_end: int = 0
    db_other: bool = False
    tb_split: bool = False
    tb_start: int = 0
    tb_end: int = 0
    tb_other: bool = False
    custom_db_suffixes: tuple[str, ...] = ()
    custom_tb_suffixes: tuple[str, ...] = ()
    time_suffix: bool = False
    time_format: str = "%Y%m%d"
    time_start: object = None
    time_end: object = None
    time_frequency: int = 1
