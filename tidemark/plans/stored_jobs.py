"""Jobs that keep stored tables: ingest, bulk loads, caches, refresh, repair and trim.

Each job keeps its tables in a ``TableStore`` below ``root`` - by default a
fresh folder in the shared checkpoint location (``spark.checkpoint.dir``) -
and returns the stored result read back, so the returned frame reflects what
was actually committed.  Passing the same ``root`` again continues from the
stored state: ingest and refresh then add nothing new.  The "old" state
of the cache jobs is what ingest would have stored from messages received
before ``ARRIVAL_CUT``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ts_literal
from tidemark.operators import timelines as TL
from tidemark.operators.metrics import with_position_metrics
from tidemark.operators.portfolio import portfolio_timeline
from tidemark.operators.prices import buckets_in_range, late_changes, price_buckets
from tidemark.operators.requests import booked_trades, trade_autofill as complete_requests
from tidemark.config import utc
from tidemark.plans import caches as C
from tidemark.plans.bucket_store import refresh_buckets
from tidemark.plans.changes import bring_up_to_date
from tidemark.plans.jobs import ARRIVAL_CUT, NOW, configured
from tidemark.plans.upkeep import apply_corrections, retire_prices
from tidemark.session import computed_once, finer_tasks, run_folder
from tidemark.sources import ledger as LG
from tidemark.sources import ticks as TK
from tidemark.sources import tsv
from tidemark.sources.directory import add_new_names
from tidemark.sources.ingest import append_missing, append_ticks, append_trades, ingest_ticks, ingest_trades, stored_trade_rows
from tidemark.sources.month_table import month_layout, read_month_table
from tidemark.sources.store import TableStore
from tidemark.sources.tables import raw_lines, raw_ticks, raw_trades, read_table
from tidemark.types import LEDGER_COLUMNS, POSITION


def _store(spark: SparkSession, root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, root or run_folder(spark, purpose))


def _arrived_before(raw: DataFrame, cut: dt.datetime) -> DataFrame:
    return raw.where(F.col("received_at") < ts_literal(cut))


# --- ingest -----------------------------------------------------------------

def ingest_price_update(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate raw tick messages and append each product and time's first price once."""
    store = _store(spark, root, "ingest-ticks")
    raw = raw_ticks(spark, folder)
    ingest_ticks(store, raw)
    return store.read("ticks").select("product_id", "timestamp", "price")


def ingest_cashflow(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate raw trade messages, id the id-less, drop replays and append to the ledger."""
    store = _store(spark, root, "ingest-trades")
    raw = raw_trades(spark, folder)
    ingest_trades(store, raw)
    return store.read("ledger").select(*LEDGER_COLUMNS)


def bulk_load_tick_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Parse tab-separated tick files and append valid ticks once per product and time."""
    store = _store(spark, root, "bulk-ticks")
    lines = raw_lines(spark, folder, "tick_lines")
    stored = store.read("ticks", "product_id string, timestamp timestamp, price decimal(20,6), file_name string, line_no bigint")
    parsed = tsv.parse_tick_lines(lines)
    append_missing(store, "ticks_rejected_lines", tsv.rejected_lines(parsed))
    store.append("ticks", tsv.load_tick_lines(lines).join(stored.select("product_id", "timestamp"), ["product_id", "timestamp"], "left_anti"))
    return store.read("ticks")


def bulk_load_cashflow_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Parse tab-separated trade files and append each valid line as a trade with a stable new id."""
    store = _store(spark, root, "bulk-trades")
    lines = raw_lines(spark, folder, "cashflow_lines")
    schema = (
        "id string, user_id string, product_id string, timestamp timestamp, units_delta decimal(20,6), "
        "execution_price decimal(20,6), user_money decimal(20,6), file_name string, line_no bigint"
    )
    ledger = store.read("ledger", schema)
    parsed = tsv.parse_cashflow_lines(lines)
    append_missing(store, "ledger_rejected_lines", tsv.rejected_lines(parsed))
    store.append("ledger", tsv.load_cashflow_lines(lines).join(ledger.select("id"), "id", "left_anti"))
    return store.read("ledger").drop("id")


def write_ticks_by_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write stored ticks as a zstd Parquet table partitioned by month and read it back."""
    store = _store(spark, root, "ticks-by-month")
    store.write("ticks_by_month", month_layout(TK.stored_ticks(raw_ticks(spark, folder))), partition_by=["month"])
    return read_month_table(spark, store.folders("ticks_by_month")[0])


# --- running-totals cache ---------------------------------------------------

def _old_and_all_trades(spark: SparkSession, folder: str):
    """The trades stored before ``ARRIVAL_CUT``, and all with their arrival; both without ids.

    The first received message of an id counts, so what arrived later changes no earlier trade.
    """
    everything = computed_once(LG.stored_trades(raw_trades(spark, folder), keep_arrival=True).drop("id"))
    return _arrived_before(everything, ARRIVAL_CUT).drop("received_at"), everything


def refresh_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extend a totals cache built from earlier trades to the newest trade."""
    old, everything = _old_and_all_trades(spark, folder)
    store = _store(spark, root, "refresh-totals")
    if not store.exists("totals"):
        store.write("totals", C.full_totals(old))
    store.append("totals", C.refresh_totals(store.read("totals"), everything.drop("received_at")))
    return store.read("totals").select(*C.TOTALS_COLUMNS)


def dirty_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions late trades force to recompute, with where each recompute starts."""
    old, everything = _old_and_all_trades(spark, folder)
    w = C.watermark(old)
    late = everything.where(F.col("received_at") >= ts_literal(ARRIVAL_CUT))
    return C.dirty_positions(late, w)


def _repaired(spark: SparkSession, folder: str, root: str | None) -> TableStore:
    """Totals cache and timeline indexes of the earlier trades, repaired after the late ones.

    Only the slices that hold positions with late trades are rewritten.  A
    table's repair becomes visible at once, so a failed one leaves the old table.
    """
    old, everything = _old_and_all_trades(spark, folder)
    late = everything.where(F.col("received_at") >= ts_literal(ARRIVAL_CUT)).drop("received_at")
    trades = everything.drop("received_at")
    ticks = raw_ticks(spark, folder)  # buckets fold tick validation and dedup in
    store = _store(spark, root, "repair")
    if not store.exists("totals"):
        store.write("totals", C.full_totals(old, finer_tasks(spark)), split_by=POSITION)
    upto = C.watermark(store.read("totals"))
    if upto is not None:
        dirty = late.where(F.col("timestamp") <= ts_literal(upto))
        store.update("totals", dirty, lambda cache: C.repair_totals(cache, trades, dirty, upto))
    for g in configured(spark, folder):
        name = f"timeline_{g.suffix}"
        if not store.exists(name):
            store.write(name, C.timeline_index(old, ticks, g, NOW), split_by=POSITION)
        upto = C.watermark(store.read(name))
        if upto is not None:
            dirty = late.where(F.col("timestamp") <= ts_literal(upto))
            store.update(name, dirty, lambda index, g=g, dirty=dirty, upto=upto: C.repair_timeline(index, trades, ticks, g, dirty, upto, NOW))
    return store


def _indexes(store: TableStore, granularities) -> DataFrame:
    """The stored timeline indexes of all granularities in one table."""
    parts = [store.read(f"timeline_{g.suffix}") for g in granularities]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repair_late_trades(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair the totals cache and each granularity's index after late trades; returns the totals."""
    return _repaired(spark, folder, root).read("totals").select(*C.TOTALS_COLUMNS)


def repair_timelines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair the totals cache and each granularity's index after late trades; returns the indexes."""
    return _indexes(_repaired(spark, folder, root), configured(spark, folder))


def trim_caches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the oldest half of the totals cache and of each index, by exact percentile cut."""
    _, everything = _old_and_all_trades(spark, folder)
    trades = everything.drop("received_at")
    store = _store(spark, root, "trim")
    store.write("totals", C.full_totals(trades))
    store.replace("totals", lambda cache: C.trim_to_fraction(cache, 0.5))
    ticks = raw_ticks(spark, folder)  # buckets fold tick validation and dedup in
    for g in configured(spark, folder):
        store.write(f"timeline_{g.suffix}", C.timeline_index(trades, ticks, g, NOW))
        store.replace(f"timeline_{g.suffix}", lambda index: C.trim_to_fraction(index, 0.5))
    return store.read("totals").select(*C.TOTALS_COLUMNS)


# --- timeline index caches --------------------------------------------------

def _refresh_indexes(store: TableStore, trades: DataFrame, ticks: DataFrame, granularities, totals: DataFrame | None = None) -> None:
    """Extend (or cold-start) each granularity's index, then evict rows that left its window.

    Price buckets are stored per granularity.  A bucket that late ticks opened
    behind rows already stored gets its rows too.  With ``totals`` the position states come from the
    stored running totals, so the indexes share the totals cache instead of
    re-reading trades.
    """
    buckets, changed = refresh_buckets(store, ticks, granularities)
    for g in granularities:
        name = f"timeline_{g.suffix}"
        opened = changed[g.suffix].where("old_price IS NULL").select("product_id", "timestamp") if g.suffix in changed else None
        states = TL.states_from_totals(totals, g) if totals is not None else None
        if not store.exists(name):
            store.write(name, C.timeline_index(trades, None, g, NOW, states, buckets[g.suffix]))
        else:
            store.append(name, C.extend_timeline_index(store.read(name), trades, None, g, NOW, states, buckets[g.suffix], opened))
        if C.needs_eviction(store.read(name), g, NOW):
            store.replace(name, lambda index, g=g: C.evict(index, g, NOW))


def refresh_timelines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fill each granularity's index from a cold start, then evict by retention."""
    trades = LG.stored_trades(raw_trades(spark, folder))
    ticks = raw_ticks(spark, folder)  # buckets fold tick validation and dedup in
    store = _store(spark, root, "refresh-timelines")
    gs = configured(spark, folder)
    _refresh_indexes(store, trades, ticks, gs)
    return _indexes(store, gs)


def refresh_all(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the totals cache, then every index; report each cache's extent."""
    trades = LG.stored_trades(raw_trades(spark, folder))
    ticks = raw_ticks(spark, folder)  # buckets fold tick validation and dedup in
    store = _store(spark, root, "refresh-all")
    gs = configured(spark, folder)
    if not store.exists("totals"):
        store.write("totals", C.full_totals(trades))
    else:
        store.append("totals", C.refresh_totals(store.read("totals"), trades))
    _refresh_indexes(store, trades, ticks, gs, totals=store.read("totals"))
    out = C.cache_extent("totals", store.read("totals"))
    for g in gs:
        out = out.unionByName(C.cache_extent(f"timeline_{g.suffix}", store.read(f"timeline_{g.suffix}")))
    return out


# Messages received before it are stored when the sample dataset's changes are published.
PUBLISHED_UPTO = utc(2025, 3, 31)


def publish_valuation_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take in newly arrived ticks and trades, and list every position valuation that they add or change.

    A store that doesn't exist yet is first filled with what arrived before ``PUBLISHED_UPTO``.
    """
    store, gs = _store(spark, root, "publish"), configured(spark, folder)
    ticks, trades = raw_ticks(spark, folder), raw_trades(spark, folder)
    if not store.exists("published"):
        bring_up_to_date(store, _arrived_before(ticks, PUBLISHED_UPTO), _arrived_before(trades, PUBLISHED_UPTO), gs, NOW, tell=False)
    return bring_up_to_date(store, ticks, trades, gs, NOW)


def restate_corrections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply corrected ticks and trades that ingest turned down, and list the daily valuations that this restates."""
    store, gs = _store(spark, root, "corrections"), configured(spark, folder)
    ticks, trades = raw_ticks(spark, folder), raw_trades(spark, folder)
    ingest_ticks(store, ticks)
    ingest_trades(store, trades)
    return apply_corrections(store, ticks, trades, gs, NOW, next(g for g in gs if g.suffix == "1d"))


# When old prices of the sample dataset are retired.
RETIRED_AT = utc(2025, 5, 15, 12)


def retire_old_prices(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Remove raw ticks after 90 days and price buckets after 7 years; returns every price left."""
    store = _store(spark, root, "retired")
    ingest_ticks(store, raw_ticks(spark, folder))
    return retire_prices(store, configured(spark, folder), RETIRED_AT)


def cached_position_metrics_15min(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """15-minute position metrics read through a stored index that holds the older half of the window.

    The index is built and trimmed to its oldest half (exact percentile
    cut); the result resolves cached rows and computes the rest fresh, and
    equals the uncached ``position_metrics_15min``.
    """
    trades = computed_once(LG.stored_trades(raw_trades(spark, folder)).drop("id"))
    ticks = raw_ticks(spark, folder)
    g = next(x for x in configured(spark, folder) if x.suffix == "15min")
    store = _store(spark, root, "cached-metrics")
    store.write("totals", C.full_totals(trades))
    store.write("timeline_15min", C.trim_to_fraction(computed_once(C.timeline_index(trades, ticks, g, NOW)), 0.5))
    index = store.read("timeline_15min").drop("granularity")
    return C.metrics_through_index(index, ticks, trades, g, NOW, store.read("totals"))


# --- price bucket caches ----------------------------------------------------

def _month_before(t: dt.datetime) -> dt.datetime:
    year, month = (t.year, t.month - 1) if t.month > 1 else (t.year - 1, 12)
    return t.replace(year=year, month=month)


def refresh_price_buckets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recompute stored buckets whose windows lie inside [now - 1 month, now - 1 minute].

    The tables are split by product and day, and only slices with changed
    buckets are rewritten; ``dirty_products`` names the products whose prices changed.
    """
    raw = raw_ticks(spark, folder)  # buckets fold tick dedup in
    store = _store(spark, root, "refresh-buckets")
    start, end = _month_before(NOW), NOW - dt.timedelta(minutes=1)
    out = None
    for g in configured(spark, folder):
        name, width = f"buckets_{g.suffix}", dt.timedelta(seconds=g.width)
        if not store.exists(name):
            old = price_buckets(_arrived_before(raw, ARRIVAL_CUT), g)
            store.write(name, old.withColumn("day", F.to_date("timestamp")), split_by=["product_id", "day"])
        fresh = buckets_in_range(raw, g, start + width, end + dt.timedelta(microseconds=1))
        store.write(f"changed_{g.suffix}", C.changed_buckets(store.read(name), fresh).withColumn("day", F.to_date("timestamp")))
        changed = store.read(f"changed_{g.suffix}")
        store.update(name, changed, lambda stored, changed=changed: stored.join(changed, ["product_id", "timestamp"], "left_anti").unionByName(
            changed.select("product_id", "timestamp", F.col("new_price").alias("price"), "day")
        ))
        append_missing(store, "dirty_products", changed.select(F.lit(g.suffix).alias("granularity"), "product_id"))
        part = store.read(name).select(F.lit(g.suffix).alias("granularity"), "product_id", "timestamp", "price")
        out = part if out is None else out.unionByName(part)
    return out


def late_tick_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets that late-arriving ticks create or change, per granularity."""
    return late_changes(raw_ticks(spark, folder), configured(spark, folder), ARRIVAL_CUT)


# --- names, requests and historic files -------------------------------------

def _directories(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "user_directory"), read_table(spark, folder, "product_directory")


def named_lookup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Resolve user and product names of trade requests to ids; new names get new ids and join the stored directories."""
    return add_new_names(_store(spark, root, "names"), *_directories(spark, folder), read_table(spark, folder, "trade_requests"))


def trade_autofill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Complete name-based trade requests at the market price of their time and append the complete ones to the ledger."""
    store = _store(spark, root, "requests")
    ticks = raw_ticks(spark, folder)
    store.write("completed", complete_requests(read_table(spark, folder, "trade_requests"), *_directories(spark, folder), ticks))
    append_trades(store, booked_trades(store.read("completed")))
    return store.read("completed")


def book_trade_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Book trades entered by name, unseen names included, and value the positions they touch.

    ``unbooked`` keeps the requests that couldn't be completed, with their status.
    """
    store = _store(spark, root, "booking")
    requests = read_table(spark, folder, "trade_requests")
    add_new_names(store, *_directories(spark, folder), requests)
    users, products = store.read("user_directory"), store.read("product_directory")
    ticks = raw_ticks(spark, folder)
    store.write("completed", complete_requests(requests, users, products, ticks))
    completed = store.read("completed")
    store.write("unbooked", completed.where(F.col("status") != "ok"))
    ingest_trades(store, raw_trades(spark, folder))
    append_trades(store, booked_trades(completed))
    booked = completed.where(F.col("status") == "ok").groupBy(*POSITION).agg(F.count(F.lit(1)).alias("booked"))
    return (
        TL.position_latest(ticks, stored_trade_rows(store).join(booked, POSITION, "left_semi"))
        .join(booked, POSITION)
        .join(users.withColumnRenamed("name", "user_name"), "user_id")
        .join(products.withColumnRenamed("name", "product_name"), "product_id")
        .select("user_name", "product_name", "booked", "units", "net_investment", "price", "market_value")
    )


def backfill_portfolios(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load historic tick and trade files beside the live feeds and value every user's portfolio daily over both.

    A stored tick wins over a file's; each trade line is a trade of its own.
    Invalid lines are kept with file and line number.
    """
    store = _store(spark, root, "backfill")
    ingest_ticks(store, raw_ticks(spark, folder))
    ingest_trades(store, raw_trades(spark, folder))
    tick_lines, trade_lines = raw_lines(spark, folder, "tick_lines"), raw_lines(spark, folder, "cashflow_lines")
    append_missing(store, "rejected_tick_lines", tsv.rejected_lines(tsv.parse_tick_lines(tick_lines)))
    append_missing(store, "rejected_trade_lines", tsv.rejected_lines(tsv.parse_cashflow_lines(trade_lines)))
    append_ticks(store, tsv.load_tick_lines(tick_lines))
    append_trades(store, tsv.load_cashflow_lines(trade_lines))
    gs = configured(spark, folder)
    buckets, _ = refresh_buckets(store, store.read("ticks"), gs)
    daily = next(g for g in gs if g.suffix == "1d")
    states = TL.position_states(stored_trade_rows(store), daily)
    return portfolio_timeline(with_position_metrics(TL.valued_positions(states, buckets["1d"])))
