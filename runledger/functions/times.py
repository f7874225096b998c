"""UTC time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

from runledger.functions.numbers import floor_div

MILLIS_PER_SECOND = 1_000
MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(dt)))


def epoch_hour(ts: Column | str) -> Column:
    return floor_div(unix_micros(ts), MICROS_PER_HOUR)


def epoch_day(ts: Column | str) -> Column:
    return floor_div(unix_micros(ts), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(epoch_day(ts))


def format_utc(ts: Column | str, pattern: str) -> Column:
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return date_format(utc_ntz, pattern)
