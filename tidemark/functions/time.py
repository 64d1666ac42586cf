"""Bucket and calendar arithmetic on timestamps, in microseconds since the epoch (UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def bucket_start_micros(ts: Column, width_micros: int) -> Column:
    us = micros(ts)
    return us - F.pmod(us, F.lit(width_micros))


def bucket_end(ts: Column, width_micros: int) -> Column:
    """End of the epoch-aligned bucket ``[start, start + width)`` holding ``ts``.

    A time exactly on a boundary opens the next bucket, so it is labelled one
    width later.
    """
    return from_micros(bucket_start_micros(ts, width_micros) + F.lit(width_micros))


def grid_ceiling(ts: Column, width_micros: int) -> Column:
    """Smallest bucket boundary at or after ``ts`` (``ts`` itself when on a boundary)."""
    us = micros(ts)
    return from_micros(us + F.pmod(-us, F.lit(width_micros)))


def day_bin(ts: Column, bin_micros: int = DAY_MICROS) -> Column:
    """Coarse time bin number used to split range joins and running sums (exact floor division)."""
    us = micros(ts)
    return ((us - F.pmod(us, F.lit(bin_micros))) / F.lit(bin_micros)).cast("bigint")


def utc_from_micros(us: int | None) -> dt.datetime | None:
    """An aware UTC datetime from microseconds since the epoch."""
    if us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def max_time(df, column: str = "timestamp") -> dt.datetime | None:
    """Greatest value of a timestamp column as an aware UTC datetime (a driver-side scalar).

    Computed from epoch microseconds, so it does not depend on the driver's
    local time zone.
    """
    return utc_from_micros(df.agg(F.max(F.unix_micros(F.col(column)))).first()[0])


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    us = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(us))


def is_market_open(ts: Column) -> Column:
    """Monday to Friday, 09:30:00 through 16:00:00 inclusive, in UTC."""
    seconds_of_day = F.pmod(micros(ts), F.lit(DAY_MICROS))
    open_us = (9 * 3600 + 30 * 60) * 1_000_000
    close_us = 16 * 3600 * 1_000_000
    return (utc_weekday(ts) < 5) & (seconds_of_day >= open_us) & (seconds_of_day <= close_us)


def utc_weekday(ts: Column) -> Column:
    """Day of the week in UTC, 0 = Monday, whatever the session time zone (1970-01-01 was a Thursday)."""
    days = (micros(ts) - F.pmod(micros(ts), F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.pmod(days.cast("bigint") + F.lit(3), F.lit(7))
