"""Trade-level operators: buy/sell components, same-instant totals, running totals.

Per trade, with u = units_delta, p = execution_price, m = user_money and a
NULL component counted as 0: a buy (u > 0) adds u, u*p and m to buy_units,
buy_cost and deposits; a sell (u < 0) adds -u, -u*p and -m to sell_units,
sell_proceeds and withdrawals.  A zero or NULL u adds nothing but still marks
a trade time.  Sums are exact (12 decimals) and rounded once to six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.decimals import exact_product, ratio_money, round_money
from tidemark.functions.time import DAY_MICROS, day_bin, ts_literal
from tidemark.operators.prefix import ACC, chunked_running_sums
from tidemark.types import MONEY, POSITION, TOTALS


def trade_components(trades: DataFrame) -> DataFrame:
    """Add the six signed components of each trade, exact, as decimal(37,12)."""
    u = F.col("units_delta")
    p = F.coalesce(F.col("execution_price"), F.lit(0).cast(MONEY))
    m = F.coalesce(F.col("user_money"), F.lit(0).cast(MONEY))
    buy = u > 0
    sell = u < 0
    zero = F.lit(0).cast(ACC)

    def side(cond, value):
        return F.when(cond, value.cast(ACC)).otherwise(zero)

    return trades.withColumns(
        {
            "buy_units": side(buy, u),
            "sell_units": side(sell, -u),
            "buy_cost": side(buy, exact_product(u, p)),
            "sell_proceeds": side(sell, -exact_product(u, p)),
            "deposits": side(buy, m),
            "withdrawals": side(sell, -m),
        }
    )


def _rounded_totals() -> list:
    return [round_money(F.col(c)).alias(c) for c in TOTALS]


def same_timestamp_totals(trades: DataFrame) -> DataFrame:
    """Collapse trades sharing user, product and instant; buys and sells never net.

    One row per ``(user_id, product_id, timestamp)``: the trade count and the
    six component sums of the trades at exactly that instant.
    """
    return (
        trade_components(trades)
        .groupBy(*POSITION, "timestamp")
        .agg(F.count(F.lit(1)).alias("trades"), *[F.sum(c).alias(c) for c in TOTALS])
        .select(*POSITION, "timestamp", "trades", *_rounded_totals())
    )


# Exact (unrounded) running totals kept beside the rounded ones in stored caches.
EXACT_TOTALS = [f"exact_{c}" for c in TOTALS]


def sums_by_instant(trades: DataFrame, chunk_micros: int = DAY_MICROS, tasks: int | None = None) -> DataFrame:
    """The component sums of each position and trade time, with the time's ``_chunk``, as ``chunked_running_sums`` takes them.

    Trades are brought together by position and chunk, so that the running sums need no further shuffle of them;
    in so many ``tasks``, if given.
    """
    chunked = trade_components(trades).withColumn("_chunk", day_bin(F.col("timestamp"), chunk_micros))
    return (
        # Both uses of the sums leave out rows without a time; said here, Spark computes the sums once for the two.
        chunked.where(F.col("_chunk").isNotNull())
        .repartition(*([tasks] if tasks else []), *POSITION, "_chunk")
        .groupBy(*POSITION, "_chunk", "timestamp")
        .agg(*[F.sum(c).cast(ACC).alias(c) for c in TOTALS])
    )


def running_totals_exact(trades: DataFrame, chunk_micros: int = DAY_MICROS, tasks: int | None = None) -> DataFrame:
    """Running totals at each distinct trade time of each position, exact, as decimal(38,12).

    The running sum is split by ``chunk_micros`` time chunks so one very
    active position does not run in a single task.
    """
    return chunked_running_sums(sums_by_instant(trades, chunk_micros, tasks), POSITION, "timestamp", TOTALS, "_chunk").drop("_chunk")


def cumulative_cashflow(trades: DataFrame, chunk_micros: int = DAY_MICROS) -> DataFrame:
    """Running totals of every position at each distinct trade time.

    All trades at or before a time count, those at the same instant included.
    Sums are exact and rounded once to six decimals.
    """
    return running_totals_exact(trades, chunk_micros).select(*POSITION, "timestamp", *_rounded_totals())


def cumulative_cashflow_with_exact(trades: DataFrame, chunk_micros: int = DAY_MICROS, tasks: int | None = None) -> DataFrame:
    """``cumulative_cashflow`` plus the exact running sums (``exact_<total>``) for stored caches."""
    return running_totals_exact(trades, chunk_micros, tasks).select(
        *POSITION, "timestamp", *_rounded_totals(), *[F.col(c).alias(f"exact_{c}") for c in TOTALS]
    )


def latest_totals(trades: DataFrame) -> DataFrame:
    """Newest running-total row of every position: its totals over all trades.

    Equal to the newest row of ``cumulative_cashflow`` but computed as one
    grouped sum, which Spark pre-aggregates before the shuffle.
    """
    return (
        trade_components(trades)
        .groupBy(*POSITION)
        .agg(F.max("timestamp").alias("timestamp"), *[F.sum(c).alias(c) for c in TOTALS])
        .select(*POSITION, "timestamp", *_rounded_totals())
    )


def ledger_watermarks(trades: DataFrame) -> DataFrame:
    """First and last trade time and trade count of every position."""
    return trades.groupBy(*POSITION).agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("trades"),
    )


def trade_economics(trades: DataFrame) -> DataFrame:
    """Per trade: money at execution price, the fee, and the price per unit the user paid.

    execution_money = u*p, fee = m - u*p, user_price = m/u (NULL when u is 0);
    NULL when an operand is NULL; exact and rounded once to six decimals.
    """
    u, p, m = F.col("units_delta"), F.col("execution_price"), F.col("user_money")
    money = exact_product(u, p)
    return trades.select(
        *POSITION,
        "timestamp",
        "units_delta",
        round_money(money).alias("execution_money"),
        round_money(m.cast(ACC) - money.cast(ACC)).alias("fee"),
        ratio_money(m, u).alias("user_price"),
    )


def fees_paid(trades: DataFrame) -> DataFrame:
    """True fees of each position (buy and sell fees alike) next to the netted ``fees``.

    fees_paid sums m - u*p over trades with all three values present (NULL
    when there is none); fees = deposits - buy_cost + withdrawals -
    sell_proceeds of the position's latest totals.
    """
    u, p, m = F.col("units_delta"), F.col("execution_price"), F.col("user_money")
    fee = F.when(u.isNotNull() & p.isNotNull() & m.isNotNull(), m.cast(ACC) - exact_product(u, p).cast(ACC))
    per_position = (
        trade_components(trades)
        .withColumn("_fee", fee)
        .groupBy(*POSITION)
        .agg(F.sum("_fee").alias("_fees_paid"), *[F.sum(c).alias(c) for c in TOTALS])
    )
    t = {c: round_money(F.col(c)) for c in TOTALS}
    return per_position.select(
        *POSITION,
        round_money(F.col("_fees_paid")).alias("fees_paid"),
        (t["deposits"] - t["buy_cost"] + t["withdrawals"] - t["sell_proceeds"]).cast(MONEY).alias("fees"),
    )


def oversold_positions(totals: DataFrame) -> DataFrame:
    """Running-total rows where a position has sold more units than it bought."""
    return totals.where(F.col("sell_units") > F.col("buy_units"))


def cumulative_cashflow_between(trades: DataFrame, after=None, before=None, user_id=None, product_id=None) -> DataFrame:
    """Running totals with optional key filters and ``after < timestamp <= before``.

    The key filters and the upper bound are applied to the trades before
    accumulating (nothing later can change earlier totals); the lower bound
    is applied afterwards.
    """
    t = trades
    if user_id is not None:
        t = t.where(F.col("user_id") == F.lit(user_id))
    if product_id is not None:
        t = t.where(F.col("product_id") == F.lit(product_id))
    if before is not None:
        t = t.where(F.col("timestamp") <= ts_literal(before))
    out = cumulative_cashflow(t)
    if after is not None:
        out = out.where(F.col("timestamp") > ts_literal(after))
    return out
