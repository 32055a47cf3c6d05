"""Date boundaries for a run. All are derived from ``as_of``, never from the system clock."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


def subtract_years(day: date, years: int) -> date:
    """Return the same calendar day ``years`` earlier; 29 February maps to the 28th in non-leap years."""
    year = day.year - years
    return day.replace(
        year=year, day=min(day.day, calendar.monthrange(year, day.month)[1])
    )


@dataclass(frozen=True)
class RunDates:
    """A run reads bars from ``history_start`` through ``as_of`` and retains facts from ``cutoff``.

    The years between the history start and the cutoff are only a warm-up period for long windows.
    """

    as_of: date
    history_years: int = 24
    retention_years: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.retention_years <= self.history_years:
            raise ValueError("retention_years must lie between 0 and history_years")

    @property
    def history_start(self) -> date:
        return subtract_years(self.as_of, self.history_years)

    @property
    def cutoff(self) -> date:
        return subtract_years(self.as_of, self.retention_years)

    @property
    def year_ago(self) -> date:
        return subtract_years(self.as_of, 1)

    @property
    def year_start(self) -> date:
        return date(self.as_of.year, 1, 1)


# Default run date for the built-in queries.
DEFAULT_DATES = RunDates(date(2025, 6, 27))
