"""Shared fixtures: one local Spark session and builders for small input frames."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tidemark.session import build_session
from tidemark.types import LEDGER_SCHEMA, TICK_SCHEMA

DAY = dt.date(2025, 3, 3)  # a Monday


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoint")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def at(hhmm: str, day: dt.date = DAY) -> dt.datetime:
    """A UTC time on the test day, e.g. at('12:30') or at('12:30:15')."""
    parts = [int(p) for p in hhmm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return dt.datetime(day.year, day.month, day.day, *parts, tzinfo=dt.timezone.utc)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def tick_frame(spark: SparkSession, rows):
    """Ticks from ``(product, time, price[, received_at])`` tuples."""
    out = []
    for r in rows:
        product, ts, price = r[:3]
        received = r[3] if len(r) > 3 else ts
        out.append((product, ts, d(price), received))
    return spark.createDataFrame(out, TICK_SCHEMA)


def trade_frame(spark: SparkSession, rows):
    """Trades from ``(id, user, product, time, units, price, money[, received_at])`` tuples."""
    out = []
    for r in rows:
        tid, user, product, ts, units, price, money = r[:7]
        received = r[7] if len(r) > 7 else ts
        out.append((tid, user, product, ts, d(units), d(price), d(money), received))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def simple_trades(spark: SparkSession, ticks: list, rows: list):
    """Trades spelled ``(user, product, time, units)`` at the latest tick price, no fee."""
    out = []
    for i, (user, product, ts, units) in enumerate(rows):
        price = max((t for t in ticks if t[0] == product and t[1] <= ts), key=lambda t: t[1])[2]
        out.append((f"t{i}", user, product, ts, units, price, Decimal(str(units)) * Decimal(str(price))))
    return trade_frame(spark, out)
