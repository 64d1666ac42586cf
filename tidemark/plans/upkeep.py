"""Changes to stored history: corrections that arrived after the first version, and prices that have grown old.

Both work on a store that ingest fills, and keep everything derived from it in step:
price buckets, running totals and timeline indexes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import Granularity
from tidemark.functions.time import bucket_end, from_micros, ts_literal
from tidemark.operators.metrics import with_position_metrics
from tidemark.operators.prices import latest_prices
from tidemark.plans import caches as C
from tidemark.plans.bucket_store import refresh_buckets
from tidemark.plans.changes import affected_valuations
from tidemark.session import computed_once
from tidemark.sources.ledger import stored_trades
from tidemark.sources.store import TableStore
from tidemark.sources.ticks import TICK_KEY, stored_ticks
from tidemark.types import LEDGER_COLUMNS, POSITION, TOTALS

RESTATED = ["price", "units", "fees", "market_value", "unrealized_returns"]


def _last_first(messages: DataFrame) -> DataFrame:
    """Messages with mirrored arrival times: where the first one received wins, the last one now does."""
    return messages.withColumn("received_at", from_micros(-F.unix_micros("received_at")))


def _with_new_price(rows: DataFrame, fixes: DataFrame, time: str) -> DataFrame:
    """``rows`` with the price of the corrected tick that their product and ``time`` name, if there is one."""
    new = fixes.select("product_id", F.col("timestamp").alias(time), F.col("price").alias("_fixed"))
    return rows.join(new, ["product_id", time], "left").withColumn("price", F.coalesce("_fixed", "price")).drop("_fixed")


def apply_corrections(store: TableStore, ticks: DataFrame, trades: DataFrame, granularities: Sequence[Granularity], now: dt.datetime, told: Granularity) -> DataFrame:
    """Put the last received version of each stored tick and trade in place of the first; returns the valuations that this restates.

    ``ticks`` and ``trades`` are the messages that ``store`` has ingested.  All fields of a trade count, so a correction
    may move it to another time or position.  Trades without an id have one version only.  The result
    has a row for each position and bucket of ``told`` whose price or totals differ, with the old and new ``RESTATED``
    amounts, NULL on a side without that row.

    Only slices with corrected rows are rewritten.  Ticks and trades are replaced last, so a
    run that fails before finds the same corrections again.  A second run changes nothing.
    """
    ledger, values = store.read("ledger"), [c for c in LEDGER_COLUMNS if c != "id"]
    first = ledger.select("id", F.struct(*values).alias("_old"), F.col("received_at").alias("_arrival"))
    last = stored_trades(_last_first(trades.where(F.col("id").isNotNull())))
    trade_fixes = computed_once(last.join(first, "id").where(~F.struct(*values).eqNullSafe(F.col("_old"))))
    prices = store.read("ticks").select(*TICK_KEY, F.col("price").alias("_old"))
    # Only where ingest turned a message down can there be a later version.
    contested = store.read("ticks_rejected").select(*TICK_KEY).distinct()
    offered = ticks.join(computed_once(contested), TICK_KEY, "left_semi")
    tick_fixes = computed_once(computed_once(stored_ticks(_last_first(offered))).join(prices, TICK_KEY).where(F.col("price") != F.col("_old")))

    # A corrected trade touches the position that it leaves and the one that it joins.
    places = trade_fixes.select(*POSITION, "timestamp").unionByName(trade_fixes.select(*[f"_old.{c}" for c in (*POSITION, "timestamp")]))
    traded = computed_once(places.groupBy(*POSITION).agg(F.min("timestamp").alias("first_trade")))
    new_rows = trade_fixes.select(*LEDGER_COLUMNS, F.col("_arrival").alias("received_at"))

    def corrected(rows: DataFrame) -> DataFrame:
        return rows.join(trade_fixes.select("id"), "id", "left_anti").unionByName(new_rows)

    theirs = corrected(ledger).drop("received_at").join(traded, POSITION, "left_semi")

    def redone(rows: DataFrame, fresh: DataFrame) -> DataFrame:
        return rows.join(traded, POSITION, "left_anti").unionByName(fresh)

    if not store.exists("totals"):
        store.write("totals", C.full_totals(ledger.drop("received_at")), split_by=POSITION)
    old_totals = store.read("totals")
    old_buckets, _ = refresh_buckets(store, store.read("ticks"), granularities)
    for g in granularities:
        if not store.exists(f"timeline_{g.suffix}"):
            store.write(f"timeline_{g.suffix}", C.timeline_index(ledger, None, g, now, buckets=old_buckets[g.suffix]), split_by=POSITION)

    store.update("totals", traded, lambda rows: redone(rows, C.full_totals(theirs)))
    for g in granularities:
        spots = tick_fixes.select(bucket_end(F.col("timestamp"), g.width_micros).alias("timestamp"))
        store.update(f"buckets_{g.suffix}", spots, lambda rows: _with_new_price(rows, tick_fixes, "tick_timestamp"))
        fresh = C.timeline_index(theirs, None, g, now, buckets=old_buckets[g.suffix])
        store.update(f"timeline_{g.suffix}", traded, lambda rows, fresh=fresh: redone(rows, fresh))

    repriced = tick_fixes.select("product_id", bucket_end(F.col("timestamp"), told.width_micros).alias("timestamp")).distinct()
    new_buckets = store.read(f"buckets_{told.suffix}").select("product_id", "timestamp", "price")
    old = affected_valuations(old_totals, old_buckets[told.suffix], told, now, repriced, traded)
    new = affected_valuations(store.read("totals"), new_buckets, told, now, repriced, traded)
    store.write("restated", _differences(old, new))
    store.update("ticks", tick_fixes, lambda rows: _with_new_price(rows, tick_fixes, "timestamp"))
    # Ids stay, so the new versions belong to the slices of the old ones.
    store.update("ledger", trade_fixes, corrected)
    return store.read("restated")


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Positions and times at which price or totals differ, with both sides' amounts."""
    key = [*POSITION, "timestamp"]
    sides = [with_position_metrics(rows).select(*key, F.struct("price", *TOTALS).alias(f"_{age}"), *[F.col(c).alias(f"{age}_{c}") for c in RESTATED]) for age, rows in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], key, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select(*key, *[f"{age}_{c}" for c in RESTATED for age in ("old", "new")])


def retire_prices(store: TableStore, granularities: Sequence[Granularity], now: dt.datetime, tick_days: int = 90, bucket_years: int = 7) -> DataFrame:
    """Remove stored ticks and price buckets that are older than that; returns every price left.

    Buckets take in all ticks first, and later refreshes leave buckets alone whose ticks are gone.  Each product's
    newest tick stays, so latest prices don't change.  Output: ``source`` (``raw`` or the
    granularity's suffix), ``product_id, timestamp, price``.
    """
    refresh_buckets(store, store.read("ticks"), granularities)
    tick_start = ts_literal(now - dt.timedelta(days=tick_days))
    newest = computed_once(latest_prices(store.read("ticks").drop("received_at")).select(*TICK_KEY))

    def kept(rows: DataFrame) -> DataFrame:
        last = newest.select(*TICK_KEY, F.lit(True).alias("_last"))
        marked = rows.join(F.broadcast(last), TICK_KEY, "left")  # one row for each product
        return marked.where((F.col("timestamp") >= tick_start) | F.col("_last")).select(*rows.columns)

    old = store.read("ticks").where(F.col("timestamp") < tick_start)
    store.update("ticks", old.join(F.broadcast(newest), TICK_KEY, "left_anti"), kept, in_place=True)
    left = store.read("ticks").select(F.lit("raw").alias("source"), *TICK_KEY, "price")
    expired = F.col("timestamp") < ts_literal(now) - F.make_interval(years=F.lit(bucket_years))
    for g in granularities:
        name = f"buckets_{g.suffix}"
        store.update(name, store.read(name).where(expired), lambda rows: rows.where(~expired), in_place=True)
        left = left.unionByName(store.read(name).select(F.lit(g.suffix).alias("source"), *TICK_KEY, "price"))
    return left
