"""UTC date ranges processed by the scheduled jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

LAG_DAYS = 10
HISTORY_DAYS = 14


@dataclass(frozen=True)
class DayRange:
    """A range of UTC dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before its start on {self.start}"
            )

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    @classmethod
    def lagged_day(cls, run_date: date, lag_days: int = LAG_DAYS) -> DayRange:
        """Return the single-day range for a daily run. The lag allows for late-arriving records."""
        day = run_date - timedelta(days=lag_days)
        return cls(day, day)

    @classmethod
    def before(cls, run_date: date, lookback_days: int = HISTORY_DAYS) -> DayRange:
        """Return the lookback window for a weekly run, ending the day before ``run_date``."""
        return cls(
            run_date - timedelta(days=lookback_days), run_date - timedelta(days=1)
        )
