"""Purchase date ranges and calendar month arithmetic."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


def to_month_index(day: date) -> int:
    """Convert a date to a month index, where consecutive calendar months differ by one."""
    return day.year * 12 + day.month - 1


def month_start(month_index: int) -> date:
    """Return the first day of a month, given its index from :func:`to_month_index`."""
    return date(month_index // 12, month_index % 12 + 1, 1)


def month_end(month_index: int) -> date:
    """Return the last day of a month, given its index from :func:`to_month_index`."""
    first_day = month_start(month_index)
    return first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


def format_month(month_index: int) -> str:
    """Format an index from :func:`to_month_index` as ``YYYY-MM``, such as ``2017-03``."""
    return f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    last_day = month_end(to_month_index(day) + months)
    return last_day.replace(day=min(day.day, last_day.day))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``; empty if ``end`` is before ``start``."""

    start: date
    end: date

    @classmethod
    def of_months(cls, first_month: int, last_month: int) -> Period:
        """Create a period of whole calendar months, given indices from :func:`to_month_index`."""
        return cls(month_start(first_month), month_end(last_month))

    @property
    def months(self) -> range:
        """The indices of the months that overlap the period."""
        first_month = to_month_index(self.start)
        return range(
            first_month,
            to_month_index(self.end) + 1 if self.start <= self.end else first_month,
        )

    def whole_months(self, earlier: int = 0) -> Period:
        """Expand the period to whole months, with a lookback of ``earlier`` extra months."""
        return Period.of_months(self.months.start - earlier, self.months.stop - 1)

    def shifted(self, months: int) -> Period:
        """Shift both dates by whole months; a negative value shifts them backwards."""
        return Period(add_months(self.start, months), add_months(self.end, months))

    def overlap(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        return Period(max(self.start, other.start), min(self.end, other.end))

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"
