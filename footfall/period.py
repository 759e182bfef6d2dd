"""The date range that a job reads and overwrites."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DASHED_DATE_FORMAT = "%Y-%m-%d"
COMPACT_DATE_FORMAT = "%Y%m%d"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. A bound of ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.is_closed and self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def day_before(cls, run_date: date) -> Period:
        """Return the day before ``run_date``, which is the reporting period of a nightly run."""
        return cls.day(run_date - timedelta(days=1))

    @property
    def is_closed(self) -> bool:
        return self.start is not None and self.end is not None

    def whole_weeks(self) -> Period:
        """Return this period extended to start on a Monday and end on a Sunday."""
        return Period(
            self.start and self.start - timedelta(days=self.start.weekday()),
            self.end and self.end + timedelta(days=6 - self.end.weekday()),
        )

    def with_lead_in(self, days: int) -> Period:
        """Return this period extended by a lookback of the given number of days."""
        return Period(self.start and self.start - timedelta(days=days), self.end)

    def days(self) -> list[date]:
        if not self.is_closed:
            raise ValueError("An open period cannot list its days")
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def contains(self, date_col: str, date_format: str = DASHED_DATE_FORMAT) -> Column:
        """Return a predicate that checks whether a date string column falls within this period.

        The bounds are formatted instead of parsing the column, which allows partition pruning and database pushdown.
        """
        condition = F.lit(True)
        if self.start:
            condition &= F.col(date_col) >= self.start.strftime(date_format)
        if self.end:
            condition &= F.col(date_col) <= self.end.strftime(date_format)
        return condition


ALL_DAYS = Period()
