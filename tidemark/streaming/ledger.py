"""Streams of trades: ledger ingest with running-totals repair, and latest valuations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import Granularity
from tidemark.functions.decimals import round_money
from tidemark.operators.ledger import trade_components
from tidemark.operators.prefix import ACC
from tidemark.operators.metrics import with_position_metrics
from tidemark.operators.prices import latest_prices
from tidemark.plans import caches as C
from tidemark.session import computed_once
from tidemark.sources import ledger as LG
from tidemark.sources.ingest import TRADE_SPLIT, ingest_ticks, ingest_trades, stored_trade_rows
from tidemark.sources.store import TableStore
from tidemark.streaming.common import run_batches
from tidemark.types import LEDGER_SCHEMA, POSITION, POSITION_COLUMNS, SOURCE_ROW, TOTALS

TOTALS_DDL = (
    "user_id string, product_id string, timestamp timestamp, buy_units decimal(20,6), sell_units decimal(20,6), "
    "buy_cost decimal(20,6), sell_proceeds decimal(20,6), deposits decimal(20,6), withdrawals decimal(20,6), "
    "exact_buy_units decimal(38,12), exact_sell_units decimal(38,12), exact_buy_cost decimal(38,12), "
    "exact_sell_proceeds decimal(38,12), exact_deposits decimal(38,12), exact_withdrawals decimal(38,12)"
)


def repair_handler(
    store: TableStore, ticks: DataFrame | None = None, granularities: tuple[Granularity, ...] = (), now: dt.datetime | None = None
):
    """Append the batch to the ledger, then bring the totals of every touched position up to date.

    Touched positions are recomputed from the earliest trade time of the
    batch, whether or not its trades were new, so a replay is harmless.  Only
    the slices that hold them are rewritten.  With ``ticks``, ``granularities``
    and ``now``, the timeline indexes (``timeline_<suffix>``) are built with
    the first batch and repaired the same way with each later one.
    """
    newest = {g.suffix: C.newest_bucket(ticks, g) for g in granularities}

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_trades(store, batch)
        touched = computed_once(LG.stored_trades(batch).groupBy(*POSITION).agg(F.min("timestamp").alias("timestamp")))
        trades = stored_trade_rows(store)
        store.update("totals", touched, lambda cache: C.bring_totals_up_to_date(cache, trades, touched))
        for g in granularities:
            name, end = f"timeline_{g.suffix}", newest[g.suffix]
            if not store.exists(name):
                store.write(name, C.timeline_index(trades, ticks, g, now), split_by=POSITION)
            elif end is not None:
                upto = end - dt.timedelta(microseconds=1)
                store.update(name, touched, lambda index, g=g, upto=upto: C.repair_timeline(index, trades, ticks, g, touched, upto, now))

    return handle


def start_cashflow_repair(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True, **kw):
    """Keep the ledger and its running-totals cache correct as trades stream in out of order."""
    store.create("totals", TOTALS_DDL, POSITION)
    return run_batches(stream, store, "ledger", repair_handler(store, **kw), checkpoint, available_now)


# Common shape of the two message kinds for the latest-valuation stream.
MESSAGE_COLUMNS = [
    "kind", "id", "user_id", "product_id", "timestamp", "units_delta", "execution_price", "user_money", "price", "received_at",
]


def as_messages(trades: DataFrame | None = None, ticks: DataFrame | None = None) -> DataFrame:
    """Union trade and tick streams into one stream of tagged messages; trades keep their ``source_row`` if they have one."""
    parts = []
    source = [SOURCE_ROW] if trades is not None and SOURCE_ROW in trades.columns else []
    if trades is not None:
        parts.append(trades.select(F.lit("trade").alias("kind"), *LEDGER_SCHEMA.fieldNames(), F.lit(None).cast("decimal(20,6)").alias("price"), *source))
    if ticks is not None:
        parts.append(
            ticks.select(
                F.lit("tick").alias("kind"),
                F.lit(None).cast("string").alias("id"),
                F.lit(None).cast("string").alias("user_id"),
                "product_id",
                "timestamp",
                *[F.lit(None).cast("decimal(20,6)").alias(c) for c in ("units_delta", "execution_price", "user_money")],
                "price",
                "received_at",
                *[F.lit(None).cast("string").alias(c) for c in source],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*MESSAGE_COLUMNS, *source)


_SUMS_DDL = (
    "user_id string, product_id string, timestamp timestamp, "
    + ", ".join(f"{c} decimal(38,12)" for c in ("buy_units", "sell_units", "buy_cost", "sell_proceeds", "deposits", "withdrawals"))
    + ", last_batch bigint"
)
_PRICES_DDL = "product_id string, timestamp timestamp, price decimal(20,6)"


def _add_batch_sums(current: DataFrame, new_trades: DataFrame, batch_id: int) -> DataFrame:
    """Per-position exact sums with one batch of new trades folded in (a pre-aggregated merge)."""
    batch = (
        trade_components(new_trades)
        .groupBy(*POSITION)
        .agg(F.max("timestamp").alias("timestamp"), *[F.sum(c).cast(ACC).alias(c) for c in TOTALS])
        .select(*POSITION, "timestamp", *TOTALS, F.lit(batch_id).cast("bigint").alias("last_batch"))
    )
    both = current.unionByName(batch)
    return both.groupBy(*POSITION).agg(
        F.max("timestamp").alias("timestamp"),
        *[F.sum(c).cast(ACC).alias(c) for c in TOTALS],
        F.max("last_batch").alias("last_batch"),
    )


def latest_handler(store: TableStore):
    """Fold a batch of trades and ticks into per-position sums and per-product latest prices,
    then rewrite the latest valuation of every touched position.

    The ledger is read to tell new trades from replays; valuations come from
    the sums alone.  Sums record the last batch they include, so
    a replayed batch is not added twice; latest prices merge by newest tick,
    which is naturally repeat-safe.  Only the slices that hold touched positions
    and products are rewritten.
    """
    store.create("position_sums", _SUMS_DDL, POSITION)
    store.create("latest_prices", _PRICES_DDL, ["product_id"])
    store.create("latest_positions", _LATEST_DDL, POSITION)
    store.create("ledger", LEDGER_SCHEMA, TRADE_SPLIT)

    def with_newer(stored: DataFrame, offered: DataFrame) -> DataFrame:
        """The newest tick of each product; a correction of it doesn't replace the price that came first."""
        both = stored.withColumn("_stored", F.lit(1)).unionByName(offered.select(*stored.columns, F.lit(0).alias("_stored")))
        newest = both.groupBy("product_id").agg(F.max_by(F.struct("timestamp", "price"), F.struct("timestamp", "_stored")).alias("_tick"))
        return newest.select("product_id", "_tick.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        source = [c for c in batch.columns if c == SOURCE_ROW]
        trades_in = batch.where(F.col("kind") == "trade").select(*LEDGER_SCHEMA.fieldNames(), *source)
        ticks_in = batch.where(F.col("kind") == "tick").select("product_id", "timestamp", "price", "received_at")
        offered = computed_once(LG.stored_trades(trades_in))
        new_trades = LG.new_trades(offered, store.read_slices("ledger", offered))
        done = store.read("position_sums").agg(F.max("last_batch")).first()[0]
        if done is None or done < batch_id:
            store.update("position_sums", new_trades, lambda sums: _add_batch_sums(sums, new_trades, batch_id))
        ingest_trades(store, trades_in)
        ingest_ticks(store, ticks_in)
        batch_prices = computed_once(latest_prices(ticks_in))
        store.update("latest_prices", batch_prices, lambda prices: with_newer(prices, batch_prices))
        sums, prices = store.read("position_sums"), store.read("latest_prices")
        by_trade = offered.select(*POSITION)
        by_tick = sums.join(batch_prices.select("product_id"), "product_id", "left_semi").select(*POSITION)
        touched = computed_once(by_trade.unionByName(by_tick).distinct())
        totals = sums.join(touched, POSITION, "left_semi").select(
            *POSITION, F.col("timestamp").alias("_totals_time"), *[round_money(F.col(c)).alias(c) for c in TOTALS]
        )
        fresh = with_position_metrics(
            totals.join(prices.withColumnRenamed("timestamp", "_price_time"), "product_id")
            .withColumn("timestamp", F.greatest("_totals_time", "_price_time"))
        )
        fresh = fresh.select(*POSITION_COLUMNS)
        store.update("latest_positions", touched, lambda current: current.join(touched, POSITION, "left_anti").unionByName(fresh))

    return handle


_LATEST_DDL = ", ".join(
    [f"{c} string" for c in POSITION] + ["timestamp timestamp"] + [f"{c} decimal(20,6)" for c in POSITION_COLUMNS[3:]]
)


def start_latest_positions(messages: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Keep every position's current valuation up to date as trades and ticks stream in."""
    return run_batches(messages, store, "latest", latest_handler(store), checkpoint, available_now)
