"""Worked valuation cases, with every figure calculated by hand.

One made-up trader buys and sells tin and buys oak in 15-minute buckets; each trade costs a fee of 1.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, d, tick_frame, trade_frame
from tidemark.config import granularity
from tidemark.operators.ledger import cumulative_cashflow, fees_paid, trade_economics
from tidemark.operators.metrics import with_position_metrics
from tidemark.operators.prices import price_buckets
from tidemark.operators.requests import trade_autofill
from tidemark.operators.timelines import position_metrics
from tidemark.types import TOTALS

QUARTER = granularity("15min")
NOW = at("23:00")
TICKS = [("tin", at("09:40"), 4), ("tin", at("09:52"), 5), ("tin", at("10:20"), 8), ("oak", at("09:44"), 20), ("oak", at("10:31"), 18)]
TRADES = [
    ("buy", "mira", "tin", at("09:41"), 6, 4, 25),
    ("sell", "mira", "tin", at("10:05"), -2, 5, -9),
    ("oak", "mira", "oak", at("10:05"), 1, 20, 21),
]


def clock(row):
    return row.timestamp.strftime("%H:%M")


def test_buckets_end_with_their_last_price(spark):
    found = {(r.product_id, clock(r)): r.price for r in price_buckets(tick_frame(spark, TICKS), QUARTER).collect()}
    assert found == {("tin", "09:45"): d(4), ("tin", "10:00"): d(5), ("tin", "10:30"): d(8), ("oak", "09:45"): d(20), ("oak", "10:45"): d(18)}


def test_totals_grow_with_each_trade(spark):
    rows = cumulative_cashflow(trade_frame(spark, TRADES)).where("product_id = 'tin'").collect()
    found = {clock(r): [r[c] for c in ("buy_units", "sell_units", "buy_cost", "sell_proceeds", "deposits", "withdrawals")] for r in rows}
    assert found == {"09:41": [6, 0, 24, 0, 25, 0], "10:05": [6, 2, 24, 10, 25, 9]}


def test_positions_are_valued_from_their_first_trade(spark):
    rows = position_metrics(tick_frame(spark, TICKS), trade_frame(spark, TRADES), QUARTER, NOW).collect()
    names = ("units", "market_value", "cost_basis", "unrealized_returns", "net_investment", "fees")
    assert {(r.product_id, clock(r)): [r[n] for n in names] for r in rows} == {
        ("tin", "09:45"): [6, 24, 24, 0, 25, 1],
        ("tin", "10:00"): [6, 30, 24, 6, 25, 1],
        ("tin", "10:30"): [4, 32, 16, 16, 16, 0],
        ("oak", "10:45"): [1, 18, 20, -2, 21, 1],
    }


@pytest.mark.parametrize("cost", ["90000000000000", "16200000000000.000001"])
def test_very_large_totals_are_valued(spark, cost):
    totals = dict.fromkeys(TOTALS, d(0)) | {"buy_units": d(2), "sell_units": d(1), "buy_cost": d(cost), "deposits": d(cost)}
    kinds = ", ".join(f"{c} decimal(20,6)" for c in totals)
    frame = spark.createDataFrame([("mira", "tin", at("10:00"), *totals.values(), d("70000000000000.5"))], f"user_id string, product_id string, timestamp timestamp, {kinds}, price decimal(20,6)")
    row = with_position_metrics(frame).first()
    assert row.market_value == d("70000000000000.5")
    assert row.cost_basis == (d(cost) / 2).quantize(d("0.000001"), "ROUND_HALF_UP")


def test_very_many_units_at_a_tiny_price(spark):
    units, price = Decimal("1500000000000"), Decimal("0.00001")
    trades = trade_frame(spark, [("a", "mira", "dust", at("10:00"), units, price, 15_000_001), ("b", "mira", "dust", at("11:00"), -units, price, -14_999_998)])
    total = cumulative_cashflow(trades).orderBy("timestamp").collect()[-1]
    assert (total.buy_units, total.sell_units, total.buy_cost, total.sell_proceeds) == (units, units, 15_000_000, 15_000_000)
    assert [(r.execution_money, r.fee) for r in trade_economics(trades).orderBy("timestamp").collect()] == [(15_000_000, 1), (-15_000_000, 2)]
    assert fees_paid(trades).first().fees_paid == 3
    names = spark.createDataFrame([("mira", "mira", "dust", "dust")], "user_id string, user_name string, product_id string, product_name string")
    request = spark.createDataFrame([("r", "mira", "dust", at("10:30"), units, None)], "request_id string, user_name string, product_name string, timestamp timestamp, units decimal(20,6), money decimal(20,6)")
    filled = trade_autofill(request, names.select("user_id", F.col("user_name").alias("name")), names.select("product_id", F.col("product_name").alias("name")), tick_frame(spark, [("dust", at("10:00"), price)]))
    assert filled.first().user_money == 15_000_000
