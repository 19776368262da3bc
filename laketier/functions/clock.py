"""Timestamp helpers and UTC date arithmetic that are independent of the session time zone."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

Clock = Callable[[], datetime]

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Preserve microsecond precision in to_json and from_json; the default is milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass
class ManualClock:
    """A clock that returns a manually set time, for rerunning a job as of a given timestamp."""

    now: datetime

    def __call__(self) -> datetime:
        return self.now


def utc_midnight(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. ``moment`` must be timezone-aware."""
    return timestamp_micros(lit(to_micros(moment - EPOCH)))


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(utc_day_number(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_number(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Bucket timestamps by ascending ``cutoffs``: 1 before the first, 2 before the second, etc."""
    return sum(
        ((col(timestamp_col) >= instant(cutoff)).cast("int") for cutoff in cutoffs),
        lit(1),
    )
