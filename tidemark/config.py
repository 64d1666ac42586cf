"""Granularities and fixed parameters of a valuation run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Granularity:
    """A bucket width with an optional cache retention.

    ``suffix`` names the granularity in query and cache names, ``width`` is the
    bucket width in seconds and ``retention`` (seconds or ``None`` for
    unlimited) bounds how far back timelines and caches reach from ``now``.
    """

    suffix: str
    width: int
    retention: int | None

    @property
    def width_micros(self) -> int:
        return self.width * 1_000_000

    def window_start(self, now: dt.datetime) -> dt.datetime | None:
        """First bucket time inside the retention window, or None if unlimited."""
        if self.retention is None:
            return None
        return now - dt.timedelta(seconds=self.retention)


# The three configured granularities: 15 minutes kept 7 days, 1 hour kept
# 30 days, 1 day kept forever.
DEFAULT_GRANULARITIES = (
    Granularity("15min", 900, 604800),
    Granularity("1h", 3600, 2592000),
    Granularity("1d", 86400, None),
)


def granularities_from(table: DataFrame) -> tuple[Granularity, ...]:
    """Read the granularity configuration table (a handful of rows)."""
    rows = table.select("suffix", "width_seconds", "retention_seconds").collect()
    out = [Granularity(r.suffix, int(r.width_seconds), None if r.retention_seconds is None else int(r.retention_seconds)) for r in rows]
    return tuple(sorted(out, key=lambda g: g.width))


def granularity(suffix: str, configured: tuple[Granularity, ...] = DEFAULT_GRANULARITIES) -> Granularity:
    for g in configured:
        if g.suffix == suffix:
            return g
    raise KeyError(f"unknown granularity {suffix!r}")


def utc(*args: int) -> dt.datetime:
    """A timezone-aware UTC datetime, e.g. ``utc(2025, 4, 1)``."""
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
