"""Reporting periods. Jobs take the run date as a parameter and never read the system clock."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Daily reports are sent at 11:00 UTC on the day after the reporting date.
REPORT_DELAY = DAY + timedelta(hours=11)


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports very early years from misconfigured clocks."""
    return expr(f"DATE '{day.isoformat()}'")


def time_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal for any year."""
    return expr(f"TIMESTAMP '{as_utc(timestamp).isoformat()}'")


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of_days(cls, first: date | None = None, last: date | None = None) -> "Period":
        """Create a period covering the UTC days from ``first`` to ``last``, inclusive."""
        end = midnight(last + DAY) if last and last < date.max else None
        return cls(midnight(first) if first else None, end)

    @property
    def first_day(self) -> date:
        return as_utc(self.start).date()

    @property
    def last_day(self) -> date:
        return (as_utc(self.end) - timedelta.resolution).date()

    def days(self) -> list[date]:
        """Return every UTC day that overlaps the period, in order."""
        return [
            self.first_day + DAY * i
            for i in range((self.last_day - self.first_day).days + 1)
        ]

    def holds(self, timestamp_col: str) -> Column:
        """Return a filter for timestamps within the period that supports predicate pushdown."""
        start_filter = (
            col(timestamp_col) >= time_literal(self.start) if self.start else lit(True)
        )
        end_filter = (
            col(timestamp_col) < time_literal(self.end) if self.end else lit(True)
        )
        return start_filter & end_filter

    def touches(self, day: str) -> Column:
        """Return a filter on the date column ``day`` for dates that overlap the period."""
        start_filter = (
            col(day) >= date_literal(self.first_day) if self.start else lit(True)
        )
        end_filter = col(day) <= date_literal(self.last_day) if self.end else lit(True)
        return start_filter & end_filter


def yesterday(run_date: date) -> Period:
    """Return the period covering the day before ``run_date``."""
    return Period.of_days(run_date - DAY, run_date - DAY)


def last_week(run_date: date) -> Period:
    """Return the period covering the seven days before ``run_date``."""
    return Period.of_days(run_date - WEEK, run_date - DAY)


def before(day: date) -> Period:
    """Return the period covering all time before the start of ``day``."""
    return Period(end=midnight(day))


def poll_window(poll_time: datetime) -> Period:
    """Return the alert lookback window: the start of yesterday through the last complete 15-minute bucket."""
    now = as_utc(poll_time)
    today = midnight(now.date())
    return Period(today - DAY, now - (now - today) % QUARTER_HOUR)
