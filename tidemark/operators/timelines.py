"""Position timelines: each position valued at every bucket of its product.

The trades of a position are first reduced to one *state* per bucket
boundary: every trade is assigned the first boundary at or after it, trades
sharing a boundary are summed, and a running sum over the boundaries gives the
totals of all trades up to and including that boundary, together with the
newest trade time (``cashflow_timestamp``).  A bucket ending at ``B`` takes the
state with the greatest boundary ``<= B`` - exactly the totals at the latest
trade at or before ``B``.  The window runs over at most one row per bucket of
a position, however many trades it has.

States meet buckets in an interval join on ``(product_id, day)``: no
products-times-buckets grid is ever built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import Granularity
from tidemark.functions.decimals import round_money
from tidemark.functions.time import grid_ceiling
from tidemark.operators.asof import interval_join
from tidemark.operators.ledger import latest_totals, trade_components
from tidemark.operators.metrics import with_position_metrics
from tidemark.operators.prices import buckets_in_range, last_bucket_before, latest_prices, price_buckets
from tidemark.operators.prefix import ACC
from tidemark.types import POSITION, TOTALS


def position_states(trades: DataFrame, g: Granularity) -> DataFrame:
    """One row per position and bucket boundary that closes at least one trade.

    Columns: user_id, product_id, state_time (the boundary), cashflow_timestamp
    (newest trade at or before it) and the six running totals, rounded.
    """
    per_boundary = (
        trade_components(trades)
        .withColumn("state_time", grid_ceiling(F.col("timestamp"), g.width_micros))
        .groupBy(*POSITION, "state_time")
        .agg(F.max("timestamp").alias("cashflow_timestamp"), *[F.sum(c).cast(ACC).alias(c) for c in TOTALS])
    )
    w = Window.partitionBy(*POSITION).orderBy("state_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_boundary.select(
        *POSITION,
        "state_time",
        F.max("cashflow_timestamp").over(w).alias("cashflow_timestamp"),
        *[round_money(F.sum(c).over(w)).alias(c) for c in TOTALS],
    )


def states_from_totals(totals: DataFrame, g: Granularity) -> DataFrame:
    """Position states read from stored running totals: the newest totals row per bucket boundary.

    Equivalent to ``position_states`` over the trades behind ``totals``, with
    no window at all: a grouped max that Spark pre-aggregates.
    """
    return (
        totals.groupBy(*POSITION, grid_ceiling(F.col("timestamp"), g.width_micros).alias("state_time"))
        .agg(F.max(F.struct("timestamp", *TOTALS)).alias("_l"))
        .select(*POSITION, "state_time", F.col("_l.timestamp").alias("cashflow_timestamp"), *[F.col(f"_l.{c}") for c in TOTALS])
    )


def valued_positions(states: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join states to buckets: one row per position and bucket at or after its first state.

    Output: user_id, product_id, timestamp (bucket end), cashflow_timestamp,
    the six totals and price.
    """
    points = buckets.select("product_id", F.col("timestamp"), "price")
    joined = interval_join(states, points, ["product_id"], ["user_id"], "state_time", "timestamp")
    return joined.select(*POSITION, "timestamp", "cashflow_timestamp", *TOTALS, "price")


def index_rows(states: DataFrame, buckets: DataFrame) -> DataFrame:
    """The rows of ``valued_positions`` as a timeline index, which holds no amounts: user_id, product_id, timestamp, cashflow_timestamp."""
    points = buckets.select("product_id", "timestamp")
    joined = interval_join(states.select(*POSITION, "state_time", "cashflow_timestamp"), points, ["product_id"], ["user_id"], "state_time", "timestamp")
    return joined.select(*POSITION, "timestamp", "cashflow_timestamp")


def position_timeline(
    ticks: DataFrame,
    trades: DataFrame,
    g: Granularity,
    after: dt.datetime | None = None,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Timeline index: for each position and bucket of its product since its first
    trade, the time of the latest running total at or before the bucket end.

    Optional bounds keep ``after <= timestamp < before``; no retention applies.
    """
    buckets = buckets_in_range(ticks, g, after, before)
    return index_rows(position_states(trades, g), buckets)


def position_metrics(
    ticks: DataFrame,
    trades: DataFrame,
    g: Granularity,
    now: dt.datetime,
    user_id: str | None = None,
    product_id: str | None = None,
    after: dt.datetime | None = None,
    before: dt.datetime | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Valuation of every position at each bucket end inside the retention window.

    With ``after`` or ``before``, that range (``after <= timestamp < before``)
    takes the window's place.  Buckets are filtered before the join, so the
    join only touches the range.  Gaps are not filled.  ``in_order`` sorts the
    rows for reading, before their metrics are computed.
    """
    if after is None and before is None:
        after = g.window_start(now)
    if user_id is not None:
        trades = trades.where(F.col("user_id") == F.lit(user_id))
    if product_id is not None:
        trades = trades.where(F.col("product_id") == F.lit(product_id))
        ticks = ticks.where(F.col("product_id") == F.lit(product_id))
    buckets = buckets_in_range(ticks, g, after, before)
    valued = valued_positions(position_states(trades, g), buckets)
    return with_position_metrics(ordered_timeline(valued.drop("cashflow_timestamp")) if in_order else valued)


def opening_positions(ticks: DataFrame, trades: DataFrame, g: Granularity, now: dt.datetime) -> DataFrame:
    """Each position's valuation at its product's last bucket before the retention window.

    Positions whose product has no earlier bucket, or with no trade by then,
    give no row.  Without a retention window there is nothing before it.
    """
    cutoff = g.window_start(now)
    if cutoff is None:
        buckets = price_buckets(ticks, g).limit(0)
    else:
        buckets = last_bucket_before(price_buckets(ticks, g), cutoff)
    return with_position_metrics(valued_positions(position_states(trades, g), buckets))


def position_latest(ticks: DataFrame, trades: DataFrame) -> DataFrame:
    """Current valuation of every position from its newest totals and newest raw tick.

    ``timestamp`` is the later of the two; positions of never-priced products
    drop out.
    """
    totals = latest_totals(trades).withColumnRenamed("timestamp", "_totals_time")
    prices = latest_prices(ticks).withColumnRenamed("timestamp", "_price_time")
    return with_position_metrics(
        totals.join(prices, "product_id").withColumn(
            "timestamp", F.greatest(F.col("_totals_time"), F.col("_price_time"))
        )
    )


def enrich_index(index: DataFrame, totals: DataFrame, buckets: DataFrame) -> DataFrame:
    """Resolve a stored timeline index into valued rows.

    Each index row (user_id, product_id, timestamp, cashflow_timestamp) is
    joined to the running totals at ``cashflow_timestamp`` and to the bucket
    price at ``timestamp``; the 17 position columns are returned.
    """
    valued = index.select(*POSITION, "timestamp", "cashflow_timestamp").join(
        totals.withColumnRenamed("timestamp", "cashflow_timestamp"), [*POSITION, "cashflow_timestamp"]
    ).join(buckets.select("product_id", "timestamp", "price"), ["product_id", "timestamp"])
    return with_position_metrics(valued)


def ordered_timeline(df: DataFrame) -> DataFrame:
    """Timeline rows in reading order: by position (when present) and time.

    Sorting is a final presentation step; leave it out when the rows feed
    further processing.
    """
    keys = [c for c in ("user_id", "product_id") if c in df.columns]
    return df.orderBy(*keys, "timestamp")
