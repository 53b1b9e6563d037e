"""Time arithmetic in UTC that does not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK_INTERVAL = timedelta(seconds=10)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC; naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    duration = to_utc(value) - _EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def to_millis(value: datetime | timedelta) -> int:
    """Convert a duration to milliseconds, or a datetime to epoch milliseconds."""
    return to_micros(value) // 1000


def from_millis(epoch_millis: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return _EPOCH + timedelta(milliseconds=epoch_millis)


def period_index(timestamp: str, interval: timedelta) -> Column:
    """Return the epoch-based index of the period containing the SQL expression ``timestamp``."""
    micros_expr = f"unix_micros({timestamp})"
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {to_micros(interval)})) div {to_micros(interval)}"
    )


def period_start(timestamp: str, interval: timedelta) -> Column:
    """Floor the SQL expression ``timestamp`` to a multiple of ``interval``."""
    return F.timestamp_micros(period_index(timestamp, interval) * to_micros(interval))


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of the SQL expression ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
