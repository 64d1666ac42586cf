"""Return measures: time-weighted return per position, value-weighted per user, simple ROI.

Time-weighted return chains period returns between consecutive timeline rows
of a position, treating the change in net investment as a flow:
``r = (MV - F) / MV_prev - 1`` with ``F = NI - NI_prev``.  The compounded factor
is a running product, computed as ``exp(sum(log|1 + r|))`` with a running count
of negative factors for the sign and of zero factors, so it stays a JVM window
over the (grid-bounded) rows of one position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.portfolio import carried_sums
from tidemark.types import MONEY, POSITION


def time_weighted_return(position_rows: DataFrame) -> DataFrame:
    """Period return, cumulative factor and current return of every position row.

    The first row of a position has no period return and factor 1; a row
    whose previous market value is NULL or 0, or whose own market value or
    net investment is NULL, has no period return and carries the factor.
    """
    w = Window.partitionBy(*POSITION).orderBy("timestamp")
    mv, ni = F.col("market_value"), F.col("net_investment")
    prev_mv, prev_ni = F.lag("market_value").over(w), F.lag("net_investment").over(w)
    gain = (mv - (ni - prev_ni)).cast("double")
    period = F.when(
        prev_mv.isNotNull() & (prev_mv != 0) & mv.isNotNull() & ni.isNotNull() & prev_ni.isNotNull(),
        gain / prev_mv.cast("double") - F.lit(1.0),
    )
    step = F.col("period_return") + F.lit(1.0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_period = position_rows.select(*POSITION, "timestamp", "market_value", period.alias("period_return"))
    factor = (
        with_period.withColumn("_zeros", F.sum(F.when(step == 0, 1).otherwise(0)).over(running))
        .withColumn("_negs", F.sum(F.when(step < 0, 1).otherwise(0)).over(running))
        .withColumn("_logs", F.coalesce(F.sum(F.when(step != 0, F.log(F.abs(step)))).over(running), F.lit(0.0)))
    )
    cumulative = F.when(F.col("_zeros") > 0, F.lit(0.0)).otherwise(
        F.when(F.col("_negs") % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0)) * F.exp("_logs")
    )
    return factor.select(
        *POSITION,
        "timestamp",
        "market_value",
        "period_return",
        cumulative.alias("cumulative_return_factor"),
        (cumulative - F.lit(1.0)).alias("current_return"),
    )


def value_weighted_return(twr_rows: DataFrame) -> DataFrame:
    """Each user's return per timeline time, weighting position returns by market value.

    Each position's latest row at or before a user's timeline time is
    carried; portfolio_return = sum(current_return * market_value) /
    sum(market_value) over carried rows where both are present.
    """
    weighted = twr_rows.select(
        *POSITION,
        "timestamp",
        F.lit(True).alias("_on_grid"),
        "market_value",
        (F.col("current_return") * F.col("market_value").cast("double")).alias("_weighted"),
        F.when(F.col("current_return").isNotNull(), F.col("market_value")).alias("_weight"),
    )
    sums = carried_sums(weighted, ["market_value", "_weighted", "_weight"])
    return sums.select(
        "user_id",
        "timestamp",
        F.col("market_value").cast(MONEY).alias("market_value"),
        F.when(F.col("_weight") != 0, F.col("_weighted") / F.col("_weight").cast("double")).alias("portfolio_return"),
    )


def simple_roi(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Gain in value over money put in: (market_value - net_investment) / net_investment."""
    mv, ni = F.col("market_value"), F.col("net_investment")
    return rows.select(
        *keys,
        "market_value",
        "net_investment",
        F.when(ni != 0, (mv - ni).cast("double") / ni.cast("double")).alias("roi"),
    )


def holdings_report(latest: DataFrame, twr_rows: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Latest valuations with directory names and each position's newest cumulative return factor.

    Names and factor are NULL where there is none; every row of ``latest`` is kept.
    """
    factors = twr_rows.groupBy(*POSITION).agg(F.max_by("cumulative_return_factor", "timestamp").alias("cumulative_return_factor"))
    return (
        latest.join(users.select("user_id", F.col("name").alias("user_name")), "user_id", "left")
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id", "left")
        .join(factors, POSITION, "left")
        .select(*POSITION, "user_name", "product_name", "units", "net_investment", "price", "market_value", "cumulative_return_factor")
    )
