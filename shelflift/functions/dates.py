"""Date ranges and date expressions."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_format,
    datediff,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range {self} ends before it starts")

    @classmethod
    def single(cls, day: date) -> Self:
        return cls(day, day)

    @classmethod
    def merged(cls, ranges: Iterable[Self]) -> list[Self]:
        """Merge overlapping and adjacent ranges, and return them sorted by start date."""
        result = []
        for days in sorted(ranges, key=lambda days: days.first):
            if result and days.first - result[-1].last <= timedelta(1):
                result[-1] = cls(result[-1].first, max(result[-1].last, days.last))
            else:
                result.append(days)
        return result

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def split(self, max_days: int) -> list["DayRange"]:
        """Split into consecutive ranges of at most ``max_days`` days."""
        if max_days < 1:
            raise ValueError("a range must be split into parts of at least one day")
        days = list(self)
        return [
            DayRange(days[i], days[i : i + max_days][-1])
            for i in range(0, len(days), max_days)
        ]

    def overlap(self, other: "DayRange") -> "DayRange | None":
        first = max(self.first, other.first)
        last = min(self.last, other.last)
        return DayRange(first, last) if first <= last else None

    def starting_earlier(self, days: int) -> "DayRange":
        return DayRange(self.first - timedelta(days), self.last)

    def holds(self, day: str) -> Column:
        """Check whether the date column is in range."""
        return col(day).between(self.first, self.last)

    def holds_time(self, ts_col: str) -> Column:
        """Check whether the timestamp column is in range. Comparing the raw column allows predicate pushdown."""
        return (col(ts_col) >= timestamp_ntz_lit(self.first)) & (
            col(ts_col) < timestamp_ntz_lit(self.last + timedelta(1))
        )

    def as_array(self) -> Column:
        return sequence(lit(self.first), lit(self.last))


# Default holiday calendar: public holidays in the retail chain's region.
HOLIDAYS = (
    date(2024, 1, 1),
    date(2024, 3, 29),
    date(2024, 7, 1),
    date(2024, 12, 25),
    date(2025, 1, 1),
    date(2025, 4, 18),
)

# A trailing metric covers its report date and this many preceding days.
LOOKBACK_DAYS = 7

_FRIDAY = 4


def optional_isin(column: str, values: Collection | None) -> Column:
    """Check whether the column is in ``values``. Passing None matches all rows."""
    if values is None:
        return lit(True)
    if isinstance(values, DayRange):
        return values.holds(column)
    return col(column).isin(list(values))


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by the session and system time zones."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_sequence(start: Column, end: Column, bounds: DayRange | None = None) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, clipped to ``bounds``. It may be empty."""
    if bounds is not None:
        start = greatest(start, lit(bounds.first))
        end = least(end, lit(bounds.last))
    return when(start <= end, sequence(start, end)).otherwise(array())


def report_days(day: str, lookback: int, bounds: DayRange | None = None) -> Column:
    """Return an array of the report dates whose trailing window includes the date column."""
    if lookback < 0:
        raise ValueError("the look-back length must not be negative")
    return date_sequence(col(day), date_add(day, lookback), bounds)


def day_count(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end`` inclusive."""
    return (datediff(end, start) + 1).cast("bigint")


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(to_date(column), "month")


def partition_id(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, such as 20250320."""
    return date_format(day, "yyyyMMdd")


def day_type(day: str, holidays: Collection[date] = HOLIDAYS) -> Column:
    """Classify a date by trading day type. Monday through Thursday count as weekdays even on a holiday."""
    weekday = F.weekday(day)
    return (
        when(weekday < _FRIDAY, "weekday")
        .when(optional_isin(day, holidays), "holiday")
        .when(weekday > _FRIDAY, "weekend")
        .otherwise("friday")
    )
