"""Reporting periods and run dates."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTIAL_DATE_PATTERN = re.compile(r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?")


def timestamp_literal(value: date | datetime) -> str:
    """Format a datetime, or a date at midnight, as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def parse_run_date(value: str | date) -> date:
    """Parse a run date from a date object or a ``yyyyMMdd`` string."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    error_message = f"{value!r} is not a date in the form yyyyMMdd"
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{8}", value):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(error_message) from error


@dataclass(frozen=True)
class Period:
    """A set of calendar days, stored as inclusive date ranges."""

    ranges: tuple[tuple[date, date], ...]

    def __post_init__(self) -> None:
        if not self.ranges:
            raise ValueError("a period needs at least one day")
        for start, end in self.ranges:
            if end < start:
                raise ValueError(
                    f"the period from {start} to {end} ends before it starts"
                )

    @classmethod
    def between(cls, start: date, end: date) -> Period:
        """Create a period from ``start`` to ``end``, inclusive."""
        return cls(((start, end),))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse years, months, days and ranges of them, such as ``2022-01..2024-06`` or ``2023,2024-02-29``."""
        ranges = []
        for part in text.split(","):
            start, separator, end = part.strip().partition("..")
            ranges.append(
                (
                    _parse_date_range(start)[0],
                    _parse_date_range(end if separator else start)[1],
                )
            )
        return cls(tuple(ranges))

    def days(self) -> list[date]:
        """Return the distinct dates in the period, in ascending order."""
        return sorted(
            {
                start + timedelta(n)
                for start, end in self.ranges
                for n in range((end - start).days + 1)
            }
        )

    def covers(self, column: str) -> Column:
        """Build a filter for timestamps in the period. The column is not cast, which allows predicate pushdown."""
        return F.expr(
            " OR ".join(
                f"({column} >= {timestamp_literal(start)} AND {column} < {timestamp_literal(end)} + INTERVAL 1 DAY)"
                for start, end in self.ranges
            )
        )


def _parse_date_range(text: str) -> tuple[date, date]:
    """Parse a year, month or day into inclusive start and end dates."""
    match = _PARTIAL_DATE_PATTERN.fullmatch(text)
    if match is None:
        raise ValueError(
            f"{text!r} is not a year, a month (yyyy-MM) or a day (yyyy-MM-dd)"
        )
    year, month, day = (None if part is None else int(part) for part in match.groups())
    if month is None:
        return date(year, 1, 1), date(year, 12, 31)
    if day is None:
        return date(year, month, 1), date(
            year, month, calendar.monthrange(year, month)[1]
        )
    return date(year, month, day), date(year, month, day)
