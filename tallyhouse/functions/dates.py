"""Date windows and arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert these through the session time zone, which shifts them
around daylight-saving transitions. The expressions here are independent of the time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, floor, lit, make_dt_interval

Day = date | str


def parse_day(day: Day) -> date:
    """Parse a date, scheduler datetime or ISO string; other strings raise ``ValueError``."""
    if isinstance(day, datetime):
        return day.date()
    return day if isinstance(day, date) else date.fromisoformat(day)


def day_literal(day: date | None) -> Column:
    """Build a date literal. Plain ``lit`` fails on placeholder years before 1000 in source data."""
    return lit(day and day.isoformat()).cast("date")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"The window starts after it ends: {self}")

    @classmethod
    def of(cls, start: Day, end: Day | None = None) -> DateWindow:
        """Create a window from ``start`` to ``end``, which defaults to ``start``."""
        return cls(parse_day(start), parse_day(end or start))

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.start <= day <= self.end

    def days(self) -> list[date]:
        """Return all dates in the window in ascending order."""
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def covers(self, day: str) -> Column:
        """Return whether the date column ``day`` is in the window, or null for a null date."""
        return col(day).between(day_literal(self.start), day_literal(self.end))

    def calendar(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Build a date spine with one row per day in the window."""
        offsets = spark.range(len(self.days()), numPartitions=1)
        return offsets.select(
            (day_literal(self.start) + col("id").cast("int")).alias(col_name)
        )


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(timestamp_col).cast("date")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    elapsed = col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")
    return call_function("div", elapsed, lit(timedelta(microseconds=1)))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, rounded toward negative infinity."""
    return floor((col(end_col) - col(start_col)).cast("decimal(20,6)")).cast("long")
