"""UTC calendar arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index, counted from the epoch, of the fixed period containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period identified by :func:`period_index`."""
    return timestamp_micros(index.cast("BIGINT") * to_micros(period))


def day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return period_start(unix_date(lit(day)), DAY)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
