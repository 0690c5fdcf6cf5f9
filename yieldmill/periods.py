"""Reporting periods, and which of them a run on a given date should load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

ROC_OFFSET = 1911

# First day of each filing season as (month, day), latest first. January to March count as season 2.
FILING_SEASONS = (((11, 15), 4), ((8, 15), 3), ((5, 16), 2), ((4, 1), 1), ((1, 1), 2))


@dataclass(frozen=True, order=True)
class Period:
    """A quarter of a year in the ROC calendar (Gregorian year minus 1911)."""

    year: int
    quarter: int

    @property
    def index(self) -> int:
        """A sequential index in which consecutive quarters differ by one."""
        return self.year * 4 + self.quarter - 1

    @property
    def code(self) -> int:
        """A human-readable sort key: 113 Q3 is 1133."""
        return self.year * 10 + self.quarter

    @property
    def first_day(self) -> date:
        return date(self.year + ROC_OFFSET, self.quarter * 3 - 2, 1)

    @classmethod
    def last_finished(cls, as_of: date) -> Period:
        """Return the calendar quarter before the one containing `as_of`."""
        year, quarter = divmod(
            (as_of.year - ROC_OFFSET) * 4 + (as_of.month - 1) // 3 - 1, 4
        )
        return cls(year, quarter + 1)

    @classmethod
    def in_season(cls, as_of: date) -> Period:
        """Return the latest period to load statements for, based on the filing season of `as_of`."""
        season = next(
            season
            for start, season in FILING_SEASONS
            if (as_of.month, as_of.day) >= start
        )
        return cls(as_of.year - ROC_OFFSET, season)


# The earliest period for which statements are loaded.
FIRST_PERIOD = Period(103, 1)

# Default business date for the predefined queries. Jobs never derive it from the system clock.
DEFAULT_RUN_DATE = date(2024, 11, 29)


def backfill_cutoff(run_date: date) -> Period:
    """Return the last period to backfill: the quarter before the one covered by the regular load."""
    year, quarter = divmod(Period.last_finished(run_date).index - 1, 4)
    return Period(year, quarter + 1)
