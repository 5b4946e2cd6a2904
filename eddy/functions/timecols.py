"""Epoch-aligned time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"us": 1, "ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def duration_us(value: int | float, unit: str = "ms") -> int:
    """A duration in microseconds, from a value and a unit among us, ms, s, min, h, d."""
    return int(value * MICROS[unit])


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def millis_to_micros(ms: Column | str) -> Column:
    return (F.col(ms) if isinstance(ms, str) else ms) * F.lit(1000)


def floor_to(us: Column, width_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned interval of ``width_us`` holding ``us``."""
    return us - F.pmod(us - F.lit(offset_us), F.lit(width_us))


def as_timestamp(us: Column) -> Column:
    return F.timestamp_micros(us)


def bucket_of(us: Column, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` holding ``us``."""
    return F.floor(us / F.lit(width_us)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS["d"])).cast("int"))
