"""SQL surface: the valuation queries as SQL table functions with optional arguments.

``register_sql_functions`` publishes the stored ticks and trades as temporary
views and defines, per configured granularity, temporary SQL table functions
whose arguments default to NULL ("all"):

* ``cumulative_cashflow(p_user_id, p_product_id, p_after, p_before)``
  keeps ``p_after < timestamp <= p_before``;
* ``position_timeline_<g>(p_user_id, p_product_id, p_after, p_before)``
  keeps ``p_after <= timestamp < p_before``;
* ``position_metrics_<g>(p_user_id, p_product_id)``,
  ``portfolio_timeline_<g>(p_user_id)``, ``position_latest(p_user_id,
  p_product_id)`` and ``portfolio_latest(p_user_id)``.

A call is planned by Catalyst as one query, in which a NULL argument folds away.
``cumulative_cashflow`` applies its key arguments and ``p_before`` to the trades
before it sums them, so all three reach the scan of a stored ledger.  The other
bodies select from views of the DataFrame plans; there a user or product argument
is pushed through windows and joins to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import Granularity
from tidemark.operators import ledger as L
from tidemark.operators import portfolio as PF
from tidemark.operators import timelines as TL
from tidemark.types import TOTALS

_TOTALS = (
    "user_id STRING, product_id STRING, timestamp TIMESTAMP, buy_units DECIMAL(20,6), sell_units DECIMAL(20,6), "
    "buy_cost DECIMAL(20,6), sell_proceeds DECIMAL(20,6), deposits DECIMAL(20,6), withdrawals DECIMAL(20,6)"
)
_METRICS = (
    _TOTALS
    + ", units DECIMAL(20,6), net_investment DECIMAL(20,6), fees DECIMAL(20,6), price DECIMAL(20,6), "
    "market_value DECIMAL(20,6), avg_buy_cost DECIMAL(20,6), cost_basis DECIMAL(20,6), unrealized_returns DECIMAL(20,6)"
)
_PORTFOLIO = (
    "user_id STRING, timestamp TIMESTAMP, deposits DECIMAL(20,6), withdrawals DECIMAL(20,6), buy_cost DECIMAL(20,6), "
    "sell_proceeds DECIMAL(20,6), buy_units DECIMAL(20,6), sell_units DECIMAL(20,6), net_investment DECIMAL(20,6), "
    "fees DECIMAL(20,6), avg_buy_cost DECIMAL(20,6), market_value DECIMAL(20,6), cost_basis DECIMAL(20,6), "
    "unrealized_returns DECIMAL(20,6)"
)
_INDEX = "user_id STRING, product_id STRING, timestamp TIMESTAMP, cashflow_timestamp TIMESTAMP"

_KEYS = "(p_user_id IS NULL OR user_id = p_user_id) AND (p_product_id IS NULL OR product_id = p_product_id)"
_USER = "(p_user_id IS NULL OR user_id = p_user_id)"
_KEY_ARGS = "p_user_id STRING DEFAULT NULL, p_product_id STRING DEFAULT NULL"
_RANGE_ARGS = _KEY_ARGS + ", p_after TIMESTAMP DEFAULT NULL, p_before TIMESTAMP DEFAULT NULL"


def _running_totals_sql(amounts: str) -> str:
    """Running totals as in ``operators.ledger.cumulative_cashflow``, day by day, with the function's arguments where they save most.

    ``amounts`` holds trades with their six components.
    """
    each = ", ".join(f"SUM({c}) AS {c}" for c in TOTALS)
    before = ", ".join(f"SUM(SUM({c})) OVER (PARTITION BY user_id, product_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_{c}" for c in TOTALS)
    exact = "CAST({} AS DECIMAL(37,12))"
    running = ", ".join(
        f"CAST(ROUND({exact.format(f'COALESCE(before_{c}, 0)')} + {exact.format(f'SUM({c}) OVER so_far')}, 6) AS DECIMAL(20,6)) AS {c}" for c in TOTALS
    )
    return f"""
        WITH moments AS (
            SELECT user_id, product_id, DATE_TRUNC('DAY', timestamp) AS day, timestamp, {each} FROM {amounts}
            WHERE {_KEYS} AND (p_before IS NULL OR timestamp <= p_before)
            GROUP BY user_id, product_id, timestamp
        ), days AS (SELECT user_id, product_id, day, {before} FROM moments GROUP BY user_id, product_id, day)
        SELECT * FROM (
            SELECT user_id, product_id, timestamp, {running} FROM moments JOIN days USING (user_id, product_id, day)
            WINDOW so_far AS (PARTITION BY user_id, product_id, day ORDER BY timestamp)
        ) WHERE p_after IS NULL OR timestamp > p_after"""


def _function(spark: SparkSession, name: str, args: str, returns: str, view: str, where: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS TABLE ({returns}) "
        f"RETURN SELECT * FROM {view} WHERE {where}"
    )


def register_sql_functions(
    spark: SparkSession,
    ticks: DataFrame,
    trades: DataFrame,
    granularities: tuple[Granularity, ...],
    now: dt.datetime,
    prefix: str = "tidemark_",
) -> list[str]:
    """Register the views and table functions; returns the function names."""
    names = []
    L.trade_components(trades).createOrReplaceTempView(f"{prefix}trade_amounts")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION cumulative_cashflow({_RANGE_ARGS}) RETURNS TABLE ({_TOTALS}) "
        f"RETURN {_running_totals_sql(f'{prefix}trade_amounts')}"
    )
    names.append("cumulative_cashflow")
    for g in granularities:
        s = g.suffix
        TL.position_timeline(ticks, trades, g).createOrReplaceTempView(f"{prefix}position_timeline_{s}")
        _function(
            spark, f"position_timeline_{s}", _RANGE_ARGS, _INDEX, f"{prefix}position_timeline_{s}",
            _KEYS + " AND (p_after IS NULL OR timestamp >= p_after) AND (p_before IS NULL OR timestamp < p_before)",
        )
        metrics = TL.position_metrics(ticks, trades, g, now)
        metrics.createOrReplaceTempView(f"{prefix}position_metrics_{s}")
        _function(spark, f"position_metrics_{s}", _KEY_ARGS, _METRICS, f"{prefix}position_metrics_{s}", _KEYS)
        PF.portfolio_timeline(metrics).createOrReplaceTempView(f"{prefix}portfolio_timeline_{s}")
        _function(
            spark, f"portfolio_timeline_{s}", "p_user_id STRING DEFAULT NULL", _PORTFOLIO,
            f"{prefix}portfolio_timeline_{s}", _USER,
        )
        names += [f"position_timeline_{s}", f"position_metrics_{s}", f"portfolio_timeline_{s}"]
    latest = TL.position_latest(ticks, trades)
    latest.createOrReplaceTempView(f"{prefix}position_latest")
    _function(spark, "position_latest", _KEY_ARGS, _METRICS, f"{prefix}position_latest", _KEYS)
    PF.portfolio_latest(latest).createOrReplaceTempView(f"{prefix}portfolio_latest")
    _function(spark, "portfolio_latest", "p_user_id STRING DEFAULT NULL", _PORTFOLIO, f"{prefix}portfolio_latest", _USER)
    names += ["position_latest", "portfolio_latest"]
    return names
