"""SQL expression builders for timestamps and time zone conversions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from skyledger.functions.columns import quoted

DEFAULT_ZONE = "Asia/Ho_Chi_Minh"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Epoch seconds that fall in the years 1 to 9999 in every time zone.
_MIN_EPOCH_SECONDS = -62_135_510_400
_MAX_EPOCH_SECONDS = 253_402_214_399


def epoch_to_timestamp(epoch_seconds: str) -> str:
    """Convert epoch seconds to a timestamp, or null if outside the supported date range."""
    in_range = f"{epoch_seconds} >= {_MIN_EPOCH_SECONDS} AND {epoch_seconds} <= {_MAX_EPOCH_SECONDS}"
    return f"timestamp_seconds(if({in_range}, {epoch_seconds}, NULL))"


def period_index(timestamp: str, seconds: int) -> str:
    """Return the number of whole periods of length `seconds` between the epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestamp_seconds({period_index(timestamp, HOUR)} * {HOUR})"


def micros_between(start: str, end: str) -> str:
    """Return elapsed microseconds. Subtracting timestamps would be affected by DST in the session time zone."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def add_seconds(timestamp: str, seconds: int) -> str:
    """Add elapsed seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {seconds * MICROS_PER_SECOND})"


def local_date(timestamp: str, zone: str = DEFAULT_ZONE) -> str:
    """Return the date of a timestamp in the given time zone."""
    return f"date_from_unix_date(int({period_index(_from_utc(timestamp, zone), DAY)}))"


def local_hour(timestamp: str, zone: str = DEFAULT_ZONE) -> str:
    """Return the hour (0 to 23) of a timestamp in the given time zone."""
    return f"int(pmod({period_index(_from_utc(timestamp, zone), HOUR)}, 24))"


def local_period_start(timestamp: str, seconds: int, zone: str = DEFAULT_ZONE) -> str:
    """Truncate a timestamp to the start of its period of length `seconds`, aligned to local time."""
    return _to_utc(
        f"timestamp_seconds({period_index(_from_utc(timestamp, zone), seconds)} * {seconds})",
        zone,
    )


def day_start(day: str, zone: str = DEFAULT_ZONE) -> str:
    """Return the timestamp at which a date starts in the given time zone."""
    return _to_utc(f"timestamp_seconds(unix_date({day}) * {DAY}L)", zone)


def to_local_time(timestamp: str, zone: str = DEFAULT_ZONE) -> str:
    """Convert a timestamp to local time (TIMESTAMP_NTZ) in the given time zone."""
    since_epoch = (
        f"unix_micros({_from_utc(timestamp, zone)}) * INTERVAL '0.000001' SECOND"
    )
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch})"


def from_local_time(local_time: str, zone: str = DEFAULT_ZONE) -> str:
    """Convert local time (TIMESTAMP_NTZ) in the given time zone to a timestamp."""
    return f"CAST(concat(string({local_time}), ' ', {quoted(zone)}) AS timestamp)"


def _from_utc(timestamp: str, zone: str) -> str:
    return f"from_utc_timestamp({timestamp}, {quoted(zone)})"


def _to_utc(timestamp: str, zone: str) -> str:
    return f"to_utc_timestamp({timestamp}, {quoted(zone)})"


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def today(zone: str = DEFAULT_ZONE) -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(zone)).date()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, or the specific dates in `only`. Omitting a bound leaves that end unbounded."""

    first: date = date.min
    last: date = date.max
    only: tuple[date, ...] = ()

    def __contains__(self, day: date) -> bool:
        return day in self.only if self.only else self.first <= day <= self.last

    def hold(self, day: str) -> str:
        """Build a predicate that checks whether a date expression is one of the selected dates."""
        if self.only:
            return f"({day} IN ({', '.join(map(date_literal, self.only))}))"
        return f"({day} >= {date_literal(self.first)} AND {day} <= {date_literal(self.last)})"

    def hold_instant(self, timestamp: str, zone: str = DEFAULT_ZONE) -> str:
        """Build a timestamp range predicate. Unlike a filter on the derived date, it supports predicate pushdown."""
        start = day_start(date_literal(self.first), zone)
        end = day_start(f"date_add({date_literal(self.last)}, 1)", zone)
        return f"({timestamp} >= {start} AND {timestamp} < {end})"


EMPTY_DATE_RANGE = DateRange(date(1970, 1, 2), date(1970, 1, 1))
