"""Valuation metrics derived from the six rounded totals and a price.

units = buy_units - sell_units, net_investment = deposits - withdrawals,
fees = deposits - buy_cost + withdrawals - sell_proceeds, market_value =
units * price, avg_buy_cost = buy_cost / buy_units, cost_basis = units *
buy_cost / buy_units and unrealized_returns = market_value - cost_basis.  The
last three are NULL while buy_units is 0.  Each value is computed exactly from
the six-decimal inputs and rounded once; unrealized_returns subtracts the
rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.decimals import product_money, product_ratio_money, ratio_money
from tidemark.types import MONEY, POSITION_COLUMNS


def holding_metrics() -> dict[str, Column]:
    c = F.col
    return {
        "units": (c("buy_units") - c("sell_units")).cast(MONEY),
        "net_investment": (c("deposits") - c("withdrawals")).cast(MONEY),
        "fees": (c("deposits") - c("buy_cost") + c("withdrawals") - c("sell_proceeds")).cast(MONEY),
    }


def valuation_metrics() -> dict[str, Column]:
    c = F.col
    units = (c("buy_units") - c("sell_units")).cast(MONEY)
    return {
        "market_value": product_money(units, c("price")),
        "avg_buy_cost": ratio_money(c("buy_cost"), c("buy_units")),
        "cost_basis": product_ratio_money(units, c("buy_cost"), c("buy_units")),
    }


def with_metrics(df: DataFrame) -> DataFrame:
    """Add all metric columns; the price is given."""
    # The last one is added on its own, so that Spark computes its two terms once.
    returns = (F.col("market_value") - F.col("cost_basis")).cast(MONEY)
    return df.withColumns(holding_metrics() | valuation_metrics()).withColumn("unrealized_returns", returns)


def with_position_metrics(df: DataFrame) -> DataFrame:
    """Add the metric columns and return the 17 position columns in order.

    ``df`` needs user_id, product_id, timestamp, the six totals and price.
    """
    return with_metrics(df).select(*POSITION_COLUMNS)
