"""SQL table functions and the three-tier realtime timeline, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import at, tick_frame, trade_frame
from tidemark.config import granularity
from tidemark.operators import ledger as L
from tidemark.operators.ledger import cumulative_cashflow_between
from tidemark.plans.sql_functions import register_sql_functions
from tidemark.session import run_folder

G15 = granularity("15min")


def _data(spark):
    rnd = random.Random(4)
    ticks = tick_frame(spark, [(p, at("09:00") + dt.timedelta(minutes=4 * k + (p == "B")), 50 + k % 17) for p in "AB" for k in range(600)])
    trades = trade_frame(
        spark,
        [(f"t{i}", rnd.choice(["u1", "u2"]), rnd.choice("AB"), at("09:00") + dt.timedelta(minutes=9 * i + 1), rnd.choice([3, -1]), 50, 151) for i in range(200)],
    )
    return ticks, trades


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_totals_function_filters_trades_before_summing(spark):
    """Bounds and keys give what the operator gives, and reach the scan of a stored ledger."""
    day = dt.timedelta(days=1)
    rows = [(f"t{i}", f"u{i % 2}", "A", at("10:00") + (i // 3) * day, (-1) ** (i // 2) * i, 3, i) for i in range(1, 24)]
    place = f"{run_folder(spark, 'test-sql')}/ledger"
    trade_frame(spark, rows).write.parquet(place)
    trades = spark.read.parquet(place)
    register_sql_functions(spark, tick_frame(spark, [("A", at("10:00"), 1)]), trades, (granularity("1d"),), at("23:00"))
    after, before = at("10:00") + 2 * day, at("10:00") + 5 * day
    text = "SELECT * FROM cumulative_cashflow(p_user_id => 'u1', p_after => TIMESTAMP '{:%F %T}', p_before => TIMESTAMP '{:%F %T}')"
    found = spark.sql(text.format(after, before))
    want = cumulative_cashflow_between(trades, after, before, "u1")
    assert sorted(found.collect()) == sorted(want.collect()) and want.count() > 1
    assert found.schema == want.schema
    assert sorted(spark.sql("SELECT * FROM cumulative_cashflow()").collect()) == sorted(cumulative_cashflow_between(trades).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("LessThanOrEqual(timestamp" in line and "EqualTo(user_id,u1)" in line for line in scans)
