"""Price operators: tumbling last-price buckets, newest prices, gap filling, calendars."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import Granularity
from tidemark.operators.asof import asof_lookup
from tidemark.session import computed_once
from tidemark.types import MONEY
from tidemark.functions.time import DAY_MICROS, bucket_end, day_bin, from_micros, is_market_open, max_time, micros, ts_literal, utc_weekday


def _valid(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("product_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())


def _newest_first_key() -> F.Column:
    """Ordering key whose maximum is the newest tick, and among messages for the
    same instant the first received, then the lowest price (the one ingest keeps)."""
    return F.struct(
        F.col("timestamp").alias("_t"),
        (-F.unix_micros(F.col("received_at"))).alias("_r"),
        (-F.col("price")).alias("_p"),
    )


def price_buckets(ticks: DataFrame, g: Granularity) -> DataFrame:
    """Last price of each product in each epoch-aligned bucket, labelled with the bucket end.

    Buckets cover ``[start, start + width)``; empty buckets give no row.
    ``ticks`` may be stored ticks or raw tick messages (with ``received_at``):
    for messages, validation and the first-received-wins rule are folded into
    the same aggregate, so raw ticks are never shuffled one by one.  Either
    way the aggregate is combined per map task before the shuffle, so a
    product with millisecond ticks costs one row per bucket and task.
    """
    return last_prices(ticks, bucket_end(F.col("timestamp"), g.width_micros).alias("timestamp"))


def last_prices(ticks: DataFrame, period: Column) -> DataFrame:
    """Last price of each product in each ``period``, a named expression over tick times; ``ticks`` as in ``price_buckets``."""
    grouped = _valid(ticks).groupBy("product_id", period)
    if "received_at" not in ticks.columns:
        return grouped.agg(F.max_by("price", "timestamp").alias("price"))
    newest = grouped.agg(F.max(_newest_first_key()).alias("_l"))
    return newest.withColumn("price", (-F.col("_l._p")).cast(MONEY)).drop("_l")


def newest_of(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """The newest tick for each key, with its time as ``tick_timestamp``; of ticks at one instant, the one that ingest keeps."""
    newest = F.struct("tick_timestamp", (-F.unix_micros("received_at")).alias("_r"), (-F.col("price")).alias("_p"))
    found = rows.groupBy(*keys).agg(F.max(newest).alias("_l"))
    tick = [(-F.col("_l._p")).cast(MONEY).alias("price"), "_l.tick_timestamp", from_micros(-F.col("_l._r")).alias("received_at")]
    return found.select(*[c for c in found.columns if c != "_l"], *tick)


def newest_by_bucket(rows: DataFrame, g: Granularity) -> DataFrame:
    """The newest tick of each bucket: ``product_id, timestamp`` (the bucket end) ``, price, tick_timestamp, received_at``.

    ``rows`` are ticks with their own time as ``tick_timestamp``.  The result has
    that form too, so buckets can be folded: applied to stored buckets together
    with those of new ticks, or to finer buckets, this gives what all ticks
    behind them would give, in any order of arrival.
    """
    return newest_of(rows, "product_id", bucket_end(F.col("tick_timestamp"), g.width_micros).alias("timestamp"))


def as_bucket_ticks(messages: DataFrame) -> DataFrame:
    """Valid tick messages in the form that ``newest_by_bucket`` folds."""
    return _valid(messages).select("product_id", "price", F.col("timestamp").alias("tick_timestamp"), "received_at")


def buckets_in_range(ticks: DataFrame, g: Granularity, after=None, before=None) -> DataFrame:
    """Buckets with ``after <= timestamp < before`` (either bound optional).

    A bucket ending at or after ``after`` only holds ticks at or after
    ``after - width``, and one ending before ``before`` only ticks before it,
    so those plain tick-time predicates are applied first: they reach the
    Parquet scan (row-group skipping, partition pruning) and shrink the
    aggregation.  The exact bounds are then applied to the bucket labels.
    """
    if after is not None:
        ticks = ticks.where(F.col("timestamp") >= ts_literal(after - dt.timedelta(seconds=g.width)))
    if before is not None:
        ticks = ticks.where(F.col("timestamp") < ts_literal(before))
    buckets = price_buckets(ticks, g)
    if after is not None:
        buckets = buckets.where(F.col("timestamp") >= ts_literal(after))
    if before is not None:
        buckets = buckets.where(F.col("timestamp") < ts_literal(before))
    return buckets


def late_changes(messages: DataFrame, granularities: Sequence[Granularity], cut: dt.datetime) -> DataFrame:
    """Buckets that tick messages received at or after ``cut`` create or change: ``granularity, product_id, timestamp, old_price, new_price``.

    One pass over the messages keeps, per bucket of the greatest width that
    divides all others, the newest tick received before the cut and of all
    ticks; the buckets of every granularity follow from those.
    """
    step = math.gcd(*(g.width_micros for g in granularities))
    early = F.when(F.col("received_at") < ts_literal(cut), _newest_first_key())
    fine = (
        _valid(messages)
        .groupBy("product_id", bucket_end(F.col("timestamp"), step).alias("_end"))
        .agg(F.max(early).alias("_old"), F.max(_newest_first_key()).alias("_new"))
    )
    ends = F.array(*(F.struct(F.lit(g.suffix).alias("granularity"), bucket_end(F.col("_new._t"), g.width_micros).alias("timestamp")) for g in granularities))
    buckets = fine.select("product_id", "_old", "_new", F.inline(ends)).groupBy("granularity", "product_id", "timestamp").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    prices = buckets.select("granularity", "product_id", "timestamp", *((-F.col(f"_{age}._p")).cast(MONEY).alias(f"{age}_price") for age in ("old", "new")))
    return prices.where(F.col("old_price").isNull() | (F.col("old_price") != F.col("new_price")))


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Newest tick of every product (stored ticks or raw messages, as in ``price_buckets``)."""
    rows = _valid(ticks)
    if "received_at" not in ticks.columns:
        return (
            rows.groupBy("product_id")
            .agg(F.max(F.struct("timestamp", "price")).alias("_l"))
            .select("product_id", "_l.timestamp", "_l.price")
        )
    return (
        rows.groupBy("product_id")
        .agg(F.max(_newest_first_key()).alias("_l"))
        .select("product_id", F.col("_l._t").alias("timestamp"), (-F.col("_l._p")).cast(MONEY).alias("price"))
    )


def quotes_since(ticks: DataFrame, starts: DataFrame, start: str) -> DataFrame:
    """Of each product in ``starts``, the ticks after its ``start`` and the newest one at or before it: ``product_id, timestamp, price``.

    That is all an as-of lookup after ``start`` needs.  ``ticks`` as in
    ``price_buckets``, ``starts`` a small table with a row per product.  Only times are
    compared over the whole history, so older ticks are neither shuffled nor sorted.
    """
    rows = _valid(ticks).join(starts.select("product_id", start), "product_id")
    before = rows.where(F.col("timestamp") <= F.col(start)).groupBy("product_id").agg(F.max("timestamp").alias("timestamp"))
    carried = _valid(ticks).join(computed_once(before), ["product_id", "timestamp"], "left_semi")
    recent = rows.where(F.col("timestamp") > F.col(start)).select(*ticks.columns)
    return last_prices(recent.unionByName(carried), F.col("timestamp"))


def last_bucket_before(buckets: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each product's newest bucket strictly before ``cutoff``."""
    return (
        buckets.where(F.col("timestamp") < ts_literal(cutoff))
        .groupBy("product_id")
        .agg(F.max(F.struct("timestamp", "price")).alias("_l"))
        .select("product_id", "_l.timestamp", "_l.price")
    )


def market_hours_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks on Monday to Friday between 09:30:00 and 16:00:00 inclusive (UTC)."""
    return ticks.where(is_market_open(F.col("timestamp")))


def price_gap_fill(buckets: DataFrame, grid_end: dt.datetime | None = None) -> DataFrame:
    """Dense bucket prices: a product repeats its previous bucket price where it has none.

    The grid is the set of bucket times of all products; each product gets a
    row per grid time from its first bucket to the last grid time, with
    ``is_filled`` marking repeated prices.  Products are matched to grid times
    through a day-bin equi-join, never a cross join.  The buckets are computed
    once and stored, as the plan reads them several times.
    """
    buckets = computed_once(buckets)
    grid = buckets.select("timestamp").distinct().withColumn("_bin", day_bin(F.col("timestamp")))
    firsts = buckets.groupBy("product_id").agg(F.min("timestamp").alias("_first"))
    if grid_end is not None:
        firsts = firsts.withColumn("_end", ts_literal(grid_end))
    else:
        end_us = max_time(buckets)
        if end_us is None:
            return buckets.select("product_id", "timestamp", "price", F.lit(False).alias("is_filled")).limit(0)
        firsts = firsts.withColumn("_end", ts_literal(end_us))
    spans = firsts.withColumn("_bin", F.explode(F.sequence(day_bin(F.col("_first")), day_bin(F.col("_end")))))
    dense = (
        spans.join(grid, "_bin")
        .where((F.col("timestamp") >= F.col("_first")) & (F.col("timestamp") <= F.col("_end")))
        .select("product_id", "timestamp")
    )
    w = Window.partitionBy("product_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dense.join(buckets.select("product_id", "timestamp", "price"), ["product_id", "timestamp"], "left")
        .select(
            "product_id",
            "timestamp",
            F.last("price", ignorenulls=True).over(w).alias("price"),
            F.col("price").isNull().alias("is_filled"),
        )
    )


def trading_calendar(spark: SparkSession, first_day: dt.date, last_day: dt.date, step_minutes: int = 15) -> DataFrame:
    """Expected tick times: on each weekday, from 16:00 back in steps while at or after 09:30 (UTC)."""
    open_s, close_s = 9 * 3600 + 30 * 60, 16 * 3600
    steps = (close_s - open_s) // (step_minutes * 60)
    n_days = (last_day - first_day).days + 1
    start_us = int(dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    days = spark.range(n_days).select(
        (F.lit(start_us) + F.col("id") * F.lit(DAY_MICROS)).alias("_day_us")
    )
    slots = days.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps)))).select(
        from_micros(F.col("_day_us") + F.lit(close_s * 1_000_000) - F.col("_k").cast("bigint") * F.lit(step_minutes * 60_000_000)).alias("slot")
    )
    return slots.where(utc_weekday(F.col("slot")) < 5)


def tick_gaps(
    ticks: DataFrame,
    calendar: DataFrame,
    tolerance_micros: int = 1_000_000,
    step_micros: int = 900_000_000,
) -> DataFrame:
    """Calendar slots a product misses: no tick within the tolerance of the slot.

    Only slots between the product's first and last tick count.  Raw
    messages work as well as stored ticks: only valid tick times matter.  Slots are
    epoch-aligned multiples of ``step_micros``; each tick marks the slot it
    rounds to when it lies within the tolerance.  All joins are equi-joins on
    product and day.
    """
    ticks = _valid(ticks)
    spans = ticks.groupBy("product_id").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    spans = spans.withColumn("_day", F.explode(F.sequence(day_bin(F.col("_first")), day_bin(F.col("_last")))))
    cal = calendar.withColumn("_day", day_bin(F.col("slot")))
    expected = (
        spans.join(cal, "_day")
        .where((F.col("slot") >= F.col("_first")) & (F.col("slot") <= F.col("_last")))
        .select("product_id", "slot")
    )
    us = micros(F.col("timestamp"))
    nearest = us - F.pmod(us, F.lit(step_micros))
    nearest = F.when(F.pmod(us, F.lit(step_micros)) * 2 >= step_micros, nearest + F.lit(step_micros)).otherwise(nearest)
    covered = (
        ticks.select("product_id", nearest.alias("_slot_us"), us.alias("_us"))
        .where(F.abs(F.col("_us") - F.col("_slot_us")) <= tolerance_micros)
        .select("product_id", from_micros(F.col("_slot_us")).alias("slot"))
        .distinct()
    )
    return expected.join(covered, ["product_id", "slot"], "left_anti")


def with_market_price(rows: DataFrame, ticks: DataFrame, price: str, quoted: str | None = None) -> DataFrame:
    """Add to each row the ``price`` of its product's newest tick at or before its ``timestamp``, and as ``quoted`` that tick's time.

    ``ticks`` may be stored ticks or raw tick messages, as in ``price_buckets``.  Both are NULL without such a tick.
    """
    received = [(-F.unix_micros("received_at")).alias("_received")] if "received_at" in ticks.columns else []
    quotes = _valid(ticks).select("product_id", F.col("timestamp").alias("_quoted"), *received, (-F.col("price")).alias("_negative"))
    found = asof_lookup(rows, quotes, ["product_id"], "timestamp", "_quoted", [c for c in quotes.columns if c != "product_id"])
    time = [F.col("_quoted").alias(quoted)] if quoted else []
    return found.select(*rows.columns, *time, (-F.col("_negative")).cast(MONEY).alias(price))


def price_at_trade(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every trade with the newest tick of its product at or before the trade time.

    ``market_timestamp`` and ``market_price`` are NULL when no such tick exists.
    """
    return with_market_price(trades.select("user_id", "product_id", "timestamp", "units_delta"), ticks, "market_price", "market_timestamp")
