"""Date expressions. Timestamps are wall-clock times (TIMESTAMP_NTZ), so time zones do not apply."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


@dataclass(frozen=True)
class Period:
    """Inclusive date range covered by a warehouse or report."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def months(self) -> list[int]:
        """Sorted yyyyMM keys of the months that overlap the period."""
        days = (self.start + timedelta(offset) for offset in range(self.days))
        return sorted({day.year * 100 + day.month for day in days})

    @property
    def first_day(self) -> Column:
        return F.expr(f"DATE '{self.start}'")

    @property
    def last_day(self) -> Column:
        return F.expr(f"DATE '{self.end}'")

    def contains(self, timestamp_col: str = "transaction_date") -> Column:
        """Check whether a timestamp falls within the period; null for a null timestamp."""
        return F.col(timestamp_col).between(
            F.expr(f"TIMESTAMP_NTZ '{self.start} 00:00:00'"),
            F.expr(f"TIMESTAMP_NTZ '{self.end} 23:59:59.999999'"),
        )

    def contains_key(self, key_col: str = "date_sk") -> Column:
        """Check whether a yyyyMMdd date key falls within the period."""
        return F.col(key_col).between(
            *(int(f"{day:%Y%m%d}") for day in (self.start, self.end))
        )


REPORTING_PERIOD = Period.year(2024)


def to_calendar_date(timestamp_col: str = "transaction_date") -> Column:
    """Cast a timestamp to its calendar date."""
    return F.col(timestamp_col).cast("date")


def month_key(date_col: str = "transaction_date") -> Column:
    """Convert a date or timestamp to an integer yyyyMM month key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: str = "transaction_date") -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_key_to_month_key(key_col: str = "date_sk") -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return F.floor(F.col(key_col) / 100).cast("int")


def date_key_to_date(key_col: str = "date_sk") -> Column:
    """Convert a yyyyMMdd date key to a date."""
    year = F.floor(F.col(key_col) / 10_000).cast("int")
    return F.make_date(year, date_key_to_month_key(key_col) % 100, F.col(key_col) % 100)


def is_weekend(date_col: str) -> Column:
    """Check whether a date falls on a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def wall_clock_micros(timestamp_col: str = "transaction_date") -> Column:
    """Return wall-clock microseconds since 1970-01-01, treating every day as 24 hours."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")
