"""Timestamp arithmetic that stays exact (microseconds) and JVM-side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ts_lit(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or an ISO string."""
    return F.timestamp_micros(F.lit(to_micros(value)))


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value: dt.datetime | str) -> int:
    """Exact microseconds since the epoch (no float rounding); naive values are UTC."""
    return (parse_ts(value) - _EPOCH) // dt.timedelta(microseconds=1)


def from_micros(micros: int) -> dt.datetime:
    """A UTC datetime from microseconds since the epoch."""
    return _EPOCH + dt.timedelta(microseconds=micros)


def latest_instant(df: DataFrame, col: str) -> dt.datetime | None:
    """The latest value of a timestamp column as a UTC datetime (one-row aggregate), read as
    microseconds so the Python process time zone plays no part."""
    micros = df.agg(F.max(F.unix_micros(col))).first()[0]
    return None if micros is None else from_micros(micros)


def parse_ts(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO timestamp; a value without zone is taken as UTC."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def micros_between(later: Column, earlier: Column) -> Column:
    """later - earlier in microseconds (bigint)."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_SECOND))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days in (later - earlier), truncated toward zero."""
    return (micros_between(later, earlier) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_midnight(ts: Column) -> Column:
    """The UTC midnight that starts the day of ``ts`` (session time zone must be UTC)."""
    return F.to_timestamp(F.to_date(ts))


def sql_ts(value: dt.datetime | str) -> str:
    """A DuckDB TIMESTAMPTZ literal for reference SQL."""
    v = parse_ts(value).astimezone(dt.timezone.utc)
    return f"TIMESTAMPTZ '{v.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"
